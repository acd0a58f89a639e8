"""A linear text classifier on averaged subword embeddings, based on Joulin et al., "Bag of Tricks for
Efficient Text Classification" (2016).

Subwords are byte n-grams of length two to four within a space-padded word. They are hashed into an
embedding table, mean-pooled per text, and passed through a softmax layer to get class probabilities.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vanecast.llm.arrays import LETTER_MASK, reduce_rows, get_text_buffers

SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 17
DIMENSIONS = 16
# Sentinel bucket for positions where no subword starts.
PADDING_BUCKET = 1 << BUCKET_BITS

MIN_STEPS = 20_000
MAX_STEPS_PER_TEXT = 200
LEARNING_RATE = 1.0
# Training splits every text into spans of these lengths so that the model also handles short texts.
PIECE_BYTES = (16, 64, 256, 1024)

SPACE = ord(" ")
_NON_LETTER_TO_SPACE = (
    np.where(LETTER_MASK, np.arange(256), SPACE).astype(np.uint8).tobytes()
)


@dataclass(frozen=True)
class SubwordClassifier:
    """A classifier with sorted `labels`, one embedding per hash bucket and one output weight column per label."""

    labels: list[str]
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: list[str], seed: int = 0
    ) -> "SubwordClassifier":
        """Train with stochastic gradient descent for one epoch, or more if the dataset is small."""
        rng = np.random.default_rng(seed)
        classes = sorted(set(labels))
        embeddings = np.zeros((PADDING_BUCKET + 1, DIMENSIONS), np.float32)
        output_weights = rng.normal(
            0, DIMENSIONS**-0.5, (DIMENSIONS, len(classes))
        ).astype(np.float32)
        data, offsets = _normalize_texts(texts)
        spans = (
            _pieces(offsets, np.searchsorted(classes, labels), rng) if classes else []
        )

        for step, (start, end, label) in enumerate(spans):
            buckets = _hash_subwords(data, start, end).ravel()
            buckets, counts = np.unique(
                buckets[buckets != PADDING_BUCKET], return_counts=True
            )
            frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
            vectors = embeddings.take(buckets, axis=0)
            mean_embedding = frequencies @ vectors
            gradient = _softmax(mean_embedding @ output_weights)
            gradient[label] -= 1
            gradient *= LEARNING_RATE * (1 - step / len(spans))
            embeddings[buckets] = vectors - frequencies[:, None] * (
                output_weights @ gradient
            )
            output_weights -= mean_embedding[:, None] * gradient
        return cls(classes, embeddings, output_weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with one row per text and one column per label.

        Texts are never truncated. A text without subwords gets a uniform distribution.
        """
        data, offsets = _normalize_texts(texts)
        table, output_weights = self._narrowest_table

        def compute_counts_and_vectors(start: int, end: int) -> np.ndarray:
            buckets = _hash_subwords(data, start, end)
            columns = np.empty((1 + table.shape[1], end - start), np.float32)
            columns[0] = (buckets != PADDING_BUCKET).sum(axis=0, dtype=np.uint8)
            columns[1:] = table.take(buckets, axis=0).sum(axis=0).T
            return columns

        sums = reduce_rows(
            np.add,
            np.zeros((len(texts), 1 + table.shape[1])),
            offsets,
            compute_counts_and_vectors,
        )
        return _softmax(sums[:, 1:] / np.maximum(sums[:, :1], 1) @ output_weights)

    @cached_property
    def _narrowest_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The lookup table to average over subwords, and the projection from that mean to logits.

        The model is linear, so with fewer labels than dimensions it is cheaper to average the logits.
        """
        if len(self.labels) < DIMENSIONS:
            return self.embeddings @ self.output, np.eye(len(self.labels))
        return self.embeddings, self.output


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, prepend a space and replace non-letters with spaces. Return the bytes and offsets."""
    data, offsets = get_text_buffers(
        pc.binary_replace_slice(pc.utf8_lower(texts).fill_null(""), 0, 0, " ")
    )
    return (
        np.frombuffer(
            data.tobytes().translate(_NON_LETTER_TO_SPACE) + b" " * max(SUBWORD_BYTES),
            np.uint8,
        ),
        offsets,
    )


def _hash_subwords(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the hash bucket for each subword length and each start position in [`start`, `end`)."""
    size = end - start
    byte_windows = np.ndarray(size, "<u4", data, start, (1,)).copy()
    is_space = data[start : end + max(SUBWORD_BYTES)] == SPACE
    buckets = np.empty((len(SUBWORD_BYTES), size), np.int64)
    is_invalid = is_space[:size] & is_space[1 : size + 1]
    for row, length in enumerate(SUBWORD_BYTES):
        hashes = (byte_windows & np.uint32((1 << 8 * length) - 1)) * np.uint32(
            0x9E3779B1
        ) >> np.uint32(32 - BUCKET_BITS)
        buckets[row] = np.maximum(hashes, is_invalid * np.uint32(PADDING_BUCKET))
        is_invalid = is_invalid | is_space[length - 1 : size + length - 1]
    return buckets


def _pieces(
    offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> list[list[int]]:
    """Return shuffled training spans (`start, end, label`) that cover every text once per epoch."""
    epochs, total_bytes = [], offsets[-1]
    while sum(map(len, epochs)) < min(MIN_STEPS, MAX_STEPS_PER_TEXT * len(labels)):
        bounds = rng.choice(PIECE_BYTES, total_bytes // min(PIECE_BYTES) + 1).cumsum()
        bounds = np.union1d(bounds[bounds < total_bytes], offsets)
        epochs.append(
            np.column_stack(
                [
                    bounds[:-1],
                    bounds[1:],
                    labels[np.searchsorted(offsets, bounds[1:]) - 1],
                ]
            )
        )
    return rng.permutation(np.vstack(epochs)).tolist()


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
