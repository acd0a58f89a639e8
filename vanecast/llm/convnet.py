"""A small convolutional text classifier based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014): hashed word embeddings, filters of several widths, max pooling and a logistic output.

As in that paper's two-channel model, part of each embedding is pretrained and then frozen: the `Evidence`
strengths of the word and of its stem. Without them, max pooling over thousands of words picks up spurious
words, and the model overfits a training set of a few hundred examples.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from vanecast.llm.arrays import (
    LETTER_MASK,
    Words,
    mix_hashes,
    offsets_to_row_indices,
    reduce_rows,
    hash_strings,
    iter_text_slices,
)
from vanecast.llm.evidence import Evidence

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# The first dimensions hold the frozen word and stem evidence; the rest are learned by gradient descent.
DIMENSIONS, FIXED_DIMENSIONS = 8, 2
EMBEDDING_BITS, EVIDENCE_BITS = 16, 19
# Prefix length used as the stem. Most inflected forms of a word share this many leading bytes.
STEM_BYTES = 6
# Non-ASCII word separators, such as curly quotes, dashes, no-break spaces and emoji.
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}]+"
# Scales strengths from [0, 1] to roughly the range of a logit.
EVIDENCE_SCALE = 4.0

MIN_TRAINING_STEPS = 8_000
LEARNING_RATE = 0.02
WEIGHT_INIT_SCALE = 0.2
# Number of padding tokens around each text, so that no convolution window spans two texts.
PADDING = max(KERNEL_WIDTHS) - 1

_KERNEL_MASK = np.repeat(np.arange(max(KERNEL_WIDTHS)), DIMENSIONS)[
    :, None
] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)


@dataclass
class ConvNet:
    """Model weights. Each filter is a column of `filters`, zero-padded to the largest kernel width."""

    evidence: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[int], seed: int = 0) -> "ConvNet":
        """Train by stochastic gradient descent. If either class is missing, the model predicts the base rate."""
        rng = np.random.default_rng(seed)
        model = cls._initial(rng)
        n_positives = sum(labels)
        if n_positives in (0, len(labels)):
            model.output[:], model.output_bias = 0, float(
                np.log((n_positives + 1) / (len(labels) - n_positives + 1))
            )
            return model

        vocabularies, sequences = zip(
            *(
                encoded
                for rows in iter_text_slices(texts)
                for encoded in _encode_per_text(texts[rows])
            )
        )
        evidence = Evidence.fit(vocabularies, labels)
        for buckets in _evidence_buckets(evidence.features):
            np.maximum.at(
                model.evidence, buckets, evidence.strengths.astype(np.float32)
            )

        # Train on leave-one-out evidence, to match how unseen texts are scored at inference time.
        leave_one_out = list(map(evidence.strengths_without, vocabularies, labels))
        n_steps = max(MIN_TRAINING_STEPS, len(labels))
        for step, index in enumerate(rng.permutation(n_steps) % len(labels)):
            word_ids = sequences[index]
            step_size = LEARNING_RATE * (1 - step / n_steps)
            model._descend(
                vocabularies[index][word_ids],
                leave_one_out[index][word_ids],
                labels[index],
                step_size,
            )
        return model

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, without truncation. Null texts are treated as empty."""
        vocabulary, word_ids, offsets = _encode_texts(texts)
        vectors = self._embedded(
            vocabulary, self.evidence.take(_evidence_buckets(vocabulary)).min(axis=0)
        )
        vectors = np.vstack([vectors, np.zeros((1, DIMENSIONS), np.float32)])
        padded_ids = np.full(
            len(word_ids) + PADDING * len(offsets), len(vocabulary), np.int32
        )
        padded_ids[
            np.arange(len(word_ids)) + PADDING * (offsets_to_row_indices(offsets) + 1)
        ] = word_ids

        def convolve(start: int, end: int) -> np.ndarray:
            return (
                self.filters.T
                @ _sliding_windows(
                    vectors.take(padded_ids[start : end + PADDING], axis=0)
                ).T
            )

        pooled = np.full((len(texts), len(self.output)), -np.inf, np.float32)
        reduce_rows(
            np.maximum, pooled, offsets + PADDING * np.arange(len(offsets)), convolve
        )
        features = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return pa.array(_sigmoid(features @ self.output + self.output_bias))

    @classmethod
    def _initial(cls, rng: np.random.Generator) -> "ConvNet":
        """Initialize the weights so that each filter compares its window's mean evidence to its own threshold."""
        widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
        filters = rng.normal(
            0, WEIGHT_INIT_SCALE, (max(KERNEL_WIDTHS), DIMENSIONS, len(widths))
        )
        filters[:, :FIXED_DIMENSIONS] += 1 / widths
        embeddings = rng.normal(
            0, WEIGHT_INIT_SCALE, (1 << EMBEDDING_BITS, DIMENSIONS - FIXED_DIMENSIONS)
        )
        return cls(
            evidence=np.zeros(1 << EVIDENCE_BITS, np.float32),
            embeddings=embeddings.astype(np.float32),
            filters=(filters.reshape(-1, len(widths)) * _KERNEL_MASK).astype(
                np.float32
            ),
            filter_bias=np.tile(
                np.linspace(0, -2, FILTERS_PER_WIDTH, dtype=np.float32),
                len(KERNEL_WIDTHS),
            ),
            output=np.full(len(widths), 0.1, np.float32),
            output_bias=-2.0,
        )

    def _embedded(self, hashes: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        learned = self.embeddings.take(_embedding_buckets(hashes), axis=0)
        return np.hstack([EVIDENCE_SCALE * np.sqrt(strengths), learned])

    def _descend(
        self, hashes: np.ndarray, strengths: np.ndarray, label: int, step_size: float
    ) -> None:
        """Take one SGD step on the log loss of one text. Only each filter's argmax window receives a gradient."""
        inputs = np.zeros((len(hashes) + 2 * PADDING, DIMENSIONS), np.float32)
        inputs[PADDING:-PADDING] = self._embedded(hashes, strengths)
        windows = _sliding_windows(inputs)
        feature_maps = self.filters.T @ windows.T
        max_indices = feature_maps.argmax(axis=1)
        features = np.maximum(
            feature_maps[np.arange(len(max_indices)), max_indices] + self.filter_bias, 0
        )

        error = step_size * float(
            _sigmoid(features @ self.output + self.output_bias) - label
        )
        filter_errors = error * self.output * (features > 0)
        word_errors = (self.filters * filter_errors).T.reshape(-1, DIMENSIONS)[
            :, FIXED_DIMENSIONS:
        ]
        positions = (
            max_indices[:, None] + np.arange(max(KERNEL_WIDTHS)) - PADDING
        ).ravel()
        in_bounds = (positions >= 0) & (positions < len(hashes))

        np.subtract.at(
            self.embeddings,
            _embedding_buckets(hashes[positions[in_bounds]]),
            word_errors[in_bounds],
        )
        self.filters -= windows[max_indices].T * filter_errors * _KERNEL_MASK
        self.filter_bias -= filter_errors
        self.output -= error * features
        self.output_bias -= error


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of word and stem hashes, each word's vocabulary index, and each text's word offsets."""
    words = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        LETTER_MASK,
    )
    encoded = words.strings().dictionary_encode()
    stems = pc.binary_slice(encoded.dictionary, 0, STEM_BYTES)
    vocabulary = np.column_stack(
        [hash_strings(encoded.dictionary), mix_hashes(hash_strings(stems))]
    )
    return vocabulary, encoded.indices.to_numpy(), words.offsets


def _encode_per_text(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode like `_encode_texts`, but with a separate vocabulary for each text."""
    vocabulary, word_ids, offsets = _encode_texts(texts)
    per_text = (
        np.unique(word_ids[start:end], return_inverse=True)
        for start, end in pairwise(offsets)
    )
    return [
        (vocabulary[distinct_ids], local_ids.astype(np.int32))
        for distinct_ids, local_ids in per_text
    ]


def _embedding_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:, 0] >> np.uint64(64 - EMBEDDING_BITS)).view(np.int64)


def _evidence_buckets(hashes: np.ndarray) -> np.ndarray:
    """Return two buckets per hash. Lookups take the minimum, so one collision with a toxic word is harmless."""
    signed = hashes.view(np.int64)
    return np.stack([signed, signed >> EVIDENCE_BITS]) & (1 << EVIDENCE_BITS) - 1


def _sliding_windows(inputs: np.ndarray) -> np.ndarray:
    return sliding_window_view(inputs.ravel(), max(KERNEL_WIDTHS) * DIMENSIONS)[
        ::DIMENSIONS
    ].copy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
