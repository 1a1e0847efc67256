"""Gap-weighted subsequence kernel for words (Lodhi et al. 2002), and a support vector machine built on it.

A word's features are its three-symbol subsequences, including start and end markers. An occurrence's weight decays
with each skipped symbol, so ``stuupid`` and ``stpid`` remain similar to ``stupid``. The kernel of two words is the
cosine similarity of their feature vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np

from tabulark.llm.batches import segment_ids
from tabulark.llm.nystrom import whitening_matrix

MAX_LETTERS = 16
WORD_DTYPE = np.dtype(f"<U{MAX_LETTERS}")

# Letters a to z have dedicated symbols. Other letters map to the remaining symbols by modulo, which avoids collisions
# within an alphabet.
_SYMBOL_BITS, _FIRST_SHARED = 7, 32
_N_FEATURES = 2 ** (3 * _SYMBOL_BITS)
_GAP_BITS = 4
_OCCURRENCES_PER_BATCH = 2**17
_MAX_NEWTON_STEPS = 30


class SparseFeatures(NamedTuple):
    """Sparse unit feature vectors for the words at indices ``rows``."""

    rows: np.ndarray
    bounds: np.ndarray
    subsequences: np.ndarray
    values: np.ndarray


def features(words: np.ndarray, decay: float) -> Iterator[SparseFeatures]:
    """Yield sparse features for lowercase words, in batches grouped by word length. Empty words are skipped."""
    codes = words.astype(WORD_DTYPE, copy=False).view(np.int32).reshape(-1, MAX_LETTERS)
    lengths = np.strings.str_len(words)
    for length in np.unique(lengths[lengths > 0]).tolist():
        first, second, third = np.array(
            list(combinations(range(length + 2), 3)), np.int32
        ).T
        word_indices = np.flatnonzero(lengths == length)
        gap_weights = decay ** np.arange(length, dtype=np.float32)
        for rows in np.array_split(
            word_indices, len(word_indices) * len(first) // _OCCURRENCES_PER_BATCH + 1
        ):
            letters = codes[rows, :length]
            shared_symbols = _FIRST_SHARED + letters % (2**_SYMBOL_BITS - _FIRST_SHARED)
            symbols = np.pad(
                np.where(letters <= ord("z"), letters % _FIRST_SHARED, shared_symbols),
                ((0, 0), (1, 1)),
            )
            occurrences = np.tile(third - first - 2, (len(rows), 1))
            for shift, positions in enumerate((third, second, first)):
                occurrences |= (symbols << (_GAP_BITS + shift * _SYMBOL_BITS)).take(
                    positions, axis=1
                )
            occurrences.sort(axis=1)
            subsequences = occurrences >> _GAP_BITS
            is_run_start = np.ones(occurrences.shape, bool)
            is_run_start[:, 1:] = subsequences[:, 1:] != subsequences[:, :-1]
            entry_indices = np.cumsum(is_run_start) - 1
            values = np.bincount(
                entry_indices,
                gap_weights.take(occurrences.ravel() & (2**_GAP_BITS - 1)),
            )
            bounds = np.append(entry_indices[:: len(first)], len(values))
            norms = np.sqrt(np.add.reduceat(values**2, bounds[:-1]))
            yield SparseFeatures(
                rows,
                bounds,
                subsequences[is_run_start],
                values / np.repeat(norms, np.diff(bounds)),
            )


class Landmarks:
    """Landmark words, stored as dense vectors over the union of their subsequences."""

    def __init__(self, words: np.ndarray, decay: float) -> None:
        batches = list(features(words, decay))
        self.decay = decay
        self.subsequences = np.unique(
            np.concatenate([batch.subsequences for batch in batches])
        )
        self._columns = np.full(_N_FEATURES, len(self.subsequences), np.int32)
        self._columns[self.subsequences] = np.arange(len(self.subsequences))
        self.vectors = np.zeros((len(words), len(self.subsequences)), np.float32)
        for batch in batches:
            self.vectors[batch.rows] = self._dense(batch)

    def kernel(self, words: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        kernel = np.zeros((len(words), len(self.vectors)))
        for batch in features(words, self.decay):
            kernel[batch.rows] = self._dense(batch) @ self.vectors.T
        return kernel

    def _dense(self, batch: SparseFeatures) -> np.ndarray:
        dense = np.zeros((len(batch.rows), len(self.subsequences) + 1), np.float32)
        dense[segment_ids(batch.bounds), self._columns[batch.subsequences]] = (
            batch.values
        )
        return dense[:, :-1]


@dataclass(frozen=True)
class WordSVM:
    """An SVM word classifier. ``weights`` is the precomputed product of the landmark vectors and their coefficients."""

    weights: np.ndarray
    bias: float
    decay: float

    @classmethod
    def fit(
        cls,
        words: np.ndarray,
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: Landmarks,
    ) -> Self:
        """Fit to +1/-1 ``labels`` by minimising the L2-regularised, cost-weighted squared hinge loss with Newton's method."""
        whitening = whitening_matrix(landmarks.vectors @ landmarks.vectors.T)
        design_matrix = np.column_stack(
            [landmarks.kernel(words) @ whitening, np.ones(len(words))]
        )
        support_mask = np.ones(len(words), bool)
        for _ in range(_MAX_NEWTON_STEPS):
            weighted = design_matrix[support_mask].T * costs[support_mask]
            coefficients = np.linalg.solve(
                weighted @ design_matrix[support_mask] + np.eye(len(weighted)),
                weighted @ labels[support_mask],
            )
            support_mask, previous_mask = (
                labels * (design_matrix @ coefficients) < 1,
                support_mask,
            )
            if np.array_equal(support_mask, previous_mask):
                break
        weights = np.zeros(_N_FEATURES, np.float32)
        weights[landmarks.subsequences] = landmarks.vectors.T @ (
            whitening @ coefficients[:-1]
        )
        return cls(weights, float(coefficients[-1]), landmarks.decay)

    def margins(self, words: np.ndarray) -> np.ndarray:
        """Return each word's margin: roughly 1 or more for the positive class, and -1 or less for the negative class."""
        margins = np.full(len(words), self.bias)
        for batch in features(words, self.decay):
            margins[batch.rows] += np.add.reduceat(
                self.weights.take(batch.subsequences) * batch.values, batch.bounds[:-1]
            )
        return margins
