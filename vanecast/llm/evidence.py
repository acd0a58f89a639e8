"""Attribute positive labels to features with a noisy-OR model fitted by expectation maximisation (EM).

Each feature makes a text positive with some probability, called its strength. Raw counts would give a high
strength to every rare word in a positive text. With noisy-OR, a known toxic word explains away the label,
so the other words in that text receive little responsibility.
"""

from dataclasses import dataclass

import numpy as np

from vanecast.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# Smoothing prior: a pseudo-count of negative texts added to every feature.
PRIOR_TEXTS = 1.0
ITERATIONS = 30
# The probability that a text is positive regardless of its features.
LEAK_PROBABILITY = 1e-3


@dataclass(frozen=True)
class Evidence:
    """Sorted `features` of the positive texts, with total responsibility (`blame`) and text count (`n_texts`)."""

    features: np.ndarray
    blame: np.ndarray
    n_texts: np.ndarray

    @classmethod
    def fit(cls, text_hashes: list[np.ndarray], labels: list[int]) -> "Evidence":
        """Fit the model on the 64-bit feature hashes of each text."""
        positives = [
            np.unique(hashes, return_counts=True)[0]
            for hashes, label in zip(text_hashes, labels)
            if label
        ]
        text_indices = offsets_to_row_indices(
            lengths_to_offsets(list(map(len, positives)))
        )
        # Append a sentinel, absent from every text, that represents all out-of-vocabulary features.
        features = np.append(
            np.unique(np.concatenate(positives), return_counts=True)[0], ~np.uint64(0)
        )
        feature_indices = np.searchsorted(features, np.concatenate(positives))
        evidence = cls(
            features,
            LEAK_PROBABILITY * np.bincount(feature_indices, minlength=len(features)),
            np.zeros(len(features)),
        )
        for hashes in text_hashes:
            evidence.n_texts[evidence._numbers(hashes)] += 1

        for _ in range(ITERATIONS):
            strengths = evidence.strengths[feature_indices]
            positive_probs = _noisy_or_probability(
                np.bincount(text_indices, np.log1p(-strengths), len(positives))
            )
            evidence.blame[:] = np.bincount(
                feature_indices, strengths / positive_probs[text_indices], len(features)
            )
        return evidence

    @property
    def strengths(self) -> np.ndarray:
        """For each feature, the probability that it makes a text positive."""
        return self.blame / (self.n_texts + PRIOR_TEXTS)

    def strengths_without(self, hashes: np.ndarray, label: int) -> np.ndarray:
        """Return leave-one-out strengths for the features of a training text, excluding its own contribution."""
        indices = self._numbers(hashes)
        responsibility = self.blame[indices]
        counts = self.n_texts[indices] + PRIOR_TEXTS
        if label:
            distinct = np.unique(indices, return_index=True)[1]
            responsibility -= (
                responsibility
                / counts
                / _noisy_or_probability(
                    np.log1p(-(responsibility / counts).ravel()[distinct]).sum()
                )
            )
        return np.clip(responsibility / (counts - 1), 0, 1).astype(np.float32)

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.features, hashes)
        return np.where(
            self.features[indices] == hashes, indices, len(self.features) - 1
        )


def _noisy_or_probability(log_prob_inactive: np.ndarray) -> np.ndarray:
    """Return the probability that a text is positive, given the log probability that no feature makes it so."""
    return 1 - (1 - LEAK_PROBABILITY) * np.exp(log_prob_inactive)
