"""Word clustering with the exchange algorithm (Kneser and Ney 1993; Martin, Liermann and Ney 1998).

Each word is removed from its class and reassigned to the class that maximizes the likelihood of the training text under
a class bigram model. Up to a constant, the log-likelihood is the sum of ``n log n`` over class bigram counts,
minus twice the same sum over class unigram counts.
"""

import numpy as np

_PSEUDO_COUNT = 0.5


def count_class_bigrams(
    word_bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate a word bigram count matrix into a class bigram count matrix."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ word_bigrams @ membership


def cluster_words(
    word_bigrams: np.ndarray, n_classes: int, n_fixed: int, max_sweeps: int
) -> np.ndarray:
    """Reassign words one at a time until convergence or ``max_sweeps``, and return each word's class.

    ``word_bigrams`` holds the bigram counts of a cyclic text, most frequent words first. The first ``n_fixed`` words
    stay in singleton classes.
    """
    words = np.arange(len(word_bigrams))
    counts = word_bigrams.sum(axis=1)
    classes = np.where(
        words < n_fixed, words, n_fixed + (words - n_fixed) % (n_classes - n_fixed)
    )
    class_bigrams = count_class_bigrams(word_bigrams, classes, n_classes)
    class_counts = np.bincount(classes, counts, n_classes)
    self_bigrams = word_bigrams.diagonal()
    successors = word_bigrams - np.diag(self_bigrams)
    predecessors = np.ascontiguousarray(successors.T)

    def update_counts(
        word: int, left_counts: np.ndarray, right_counts: np.ndarray, sign: int
    ) -> None:
        word_class = classes[word]
        class_bigrams[:, word_class] += sign * left_counts
        class_bigrams[word_class] += sign * right_counts
        class_bigrams[word_class, word_class] += sign * self_bigrams[word]
        class_counts[word_class] += sign * counts[word]

    for _ in range(max_sweeps):
        previous = classes.copy()
        for word in words[n_fixed:]:
            left_counts, right_counts = (
                np.bincount(classes, neighbours[word], n_classes)
                for neighbours in (predecessors, successors)
            )
            update_counts(word, left_counts, right_counts, -1)
            gains = _class_move_gains(
                class_bigrams, left_counts, right_counts, self_bigrams[word]
            ) - 2 * (_n_log_n(class_counts + counts[word]) - _n_log_n(class_counts))
            best_class = n_fixed + gains[n_fixed:].argmax()
            if gains[best_class] > gains[classes[word]] + 1e-9 * counts[word]:
                classes[word] = best_class
            update_counts(word, left_counts, right_counts, 1)
        if np.array_equal(classes, previous):
            break
    return classes


def gains_per_neighbour(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the gain of assigning a word to each class (columns) per left neighbour, then per right neighbour (rows).

    This first-order approximation of the exchange criterion holds for words that are rare relative to the class counts.
    It is linear in a word's neighbour counts, so any number of such words can be reassigned in parallel.
    """
    smoothed = [counts + _PSEUDO_COUNT for counts in (class_bigrams, class_bigrams.T)]
    return np.vstack([np.log(counts / counts.sum(axis=0)) for counts in smoothed])


def _class_move_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_bigrams: float,
) -> np.ndarray:
    """Return the increase in the class bigram term of the log-likelihood from adding a word to each class."""
    baseline = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    row_gains = (_n_log_n(class_bigrams + right_counts) - baseline).sum(axis=1)
    column_gains = (_n_log_n(class_bigrams + left_counts[:, None]) - baseline).sum(
        axis=0
    )
    diagonal_correction = (
        _n_log_n(diagonal + right_counts)
        + _n_log_n(diagonal + left_counts)
        - _n_log_n(diagonal)
    )
    return (
        row_gains
        + column_gains
        + _n_log_n(diagonal + left_counts + right_counts + self_bigrams)
        - diagonal_correction
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
