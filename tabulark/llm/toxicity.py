"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

A sentence is toxic because of a few of its words, but its label doesn't identify them. The SVM is therefore trained
with multiple-instance learning (Andrews, Tsochantaridis and Hofmann 2002): all words in clean sentences are negative
examples, and each toxic sentence contributes the words that best explain its label. This works equally well when a
label covers several sentences, and a toxic word is not diluted by the length of the surrounding text.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from tabulark.frames import (
    prevent_udf_duplication,
    broadcast_with_code,
    repartition_if_small,
)
from tabulark.llm.batches import concat_ranges, split_batches
from tabulark.llm.corpus import (
    labelled_sample,
    sanitize_text,
    select_texts,
    use_small_batches,
)
from tabulark.llm.subsequence_kernel import MAX_LETTERS, WORD_DTYPE, Landmarks, WordSVM

THRESHOLD = 0.7

_MIN_SPELT_LETTERS = 3
_WINDOW_STEP = MAX_LETTERS // 4
_TOP_K_WORDS = 3
_FIT_ROUNDS = 3
_BLAME_STEPS, _LEAST_BLAME = 6, 0.2
_WORDS_PER_FIT = 1_000
_DISGUISED_WORDS = 128
_DISGUISES_PER_WORD = 8
_DISGUISE_WEIGHT = 0.5
_CALIBRATION_STEPS = 25


class WordOccurrences(NamedTuple):
    """The ``distinct`` words in a batch of texts, plus the word index and text index of each occurrence."""

    distinct: np.ndarray
    word: np.ndarray
    text: np.ndarray
    n_texts: int


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM with a logistic ``calibration`` of each text's top-scoring words (based on Platt 1999)."""

    machine: WordSVM | None
    calibration: np.ndarray | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        landmarks: int = 512,
        decay: float = 0.6,
        cost: float = 10.0,
        max_rows_per_label: int = 2_500,
        max_bytes_per_label: int = 12 * 2**20,
    ) -> Self:
        """Train on a bounded sample of the sentences or longer texts whose ``toxic`` value in ``labels`` is 1 or 0.

        Rows with a null ID, empty text or any other label are ignored. If either class has no words, the model
        can't be trained and scores every text as 0.
        """
        valid_labels = labels.select(
            "doc_id", col("toxic").cast("int").alias("label")
        ).filter(col("label").isin(0, 1))
        unsorted_sample = labelled_sample(
            docs, valid_labels, 2, max_rows_per_label, max_bytes_per_label
        ).toArrow()
        sample = unsorted_sample.sort_by(
            [("label", "ascending"), ("place", "ascending")]
        )
        words = extract_words(sample["text"].combine_chunks())
        is_toxic = sample["label"].to_numpy() == 1
        if len(np.unique(is_toxic[words.text])) < 2:
            return cls(None, None)
        pa.default_memory_pool().release_unused()
        svm = _fit_word_svm(words, is_toxic, landmarks, decay, cost)
        return cls(svm, _fit_calibration(_calibration_features(words, svm), is_toxic))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) for each row.

        Text without letters scores 0. Null IDs pass through, and duplicate rows are each scored.
        """
        scored_df = select_texts(docs).select(
            "doc_id", self._probability(docs.sparkSession).alias("score")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        use_small_batches(docs.sparkSession)
        return repartition_if_small(docs).filter(
            self._probability(docs.sparkSession) < threshold
        )

    def _probability(self, spark: SparkSession) -> Column:
        if self.machine is None:
            return lit(0.0)
        load_svm = broadcast_with_code(spark, self.machine)
        calibration = self.calibration

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            svm, batch_scores = load_svm(), [np.zeros(0)]
            for batch in split_batches(
                [pa.record_batch({"text": texts})], max_bytes=5 * 2**20
            ):
                words = extract_words(batch["text"])
                has_words = np.bincount(words.text, minlength=words.n_texts) > 0
                batch_scores.append(
                    has_words
                    * _sigmoid(_calibration_features(words, svm) @ calibration)
                )
            return pa.array(np.concatenate(batch_scores))

        return prevent_udf_duplication(predict_proba)(sanitize_text("text"))


def extract_words(texts: pa.Array) -> WordOccurrences:
    """Split texts on whitespace and normalize obfuscations that the kernel can't handle on its own.

    Tokens are lowercased and stripped of non-letters, so ``I.d.i.o.t`` becomes ``idiot``. A run of single letters is
    also emitted as one word. Overlong tokens, such as text without spaces, are split into overlapping windows.
    """
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"\PL+", ""
    ).dictionary_encode()
    word_idx, text_idx = (
        normalized.indices.to_numpy()[tokens.indices.to_numpy()],
        pc.list_parent_indices(token_lists).to_numpy(),
    )
    vocab, lengths = (
        normalized.dictionary.to_numpy(False),
        pc.utf8_length(normalized.dictionary).to_numpy()[word_idx],
    )
    word_idx, text_idx, lengths = (
        values[lengths > 0] for values in (word_idx, text_idx, lengths)
    )

    single_letter_idx = np.flatnonzero(lengths == 1)
    run_bounds = np.flatnonzero(
        np.diff(single_letter_idx + text_idx[single_letter_idx], prepend=-2, append=-2)
        != 1
    )
    long_runs = [
        single_letter_idx[run_bounds[i] : run_bounds[i + 1]]
        for i in np.flatnonzero(np.diff(run_bounds) >= _MIN_SPELT_LETTERS)
    ]
    extra_words = [
        ("".join(vocab[word_idx[run]]), text_idx[run[0]]) for run in long_runs
    ]
    extra_words += [
        (vocab[word_idx[pos]][_WINDOW_STEP:], text_idx[pos])
        for pos in np.flatnonzero(lengths > MAX_LETTERS)
    ]
    windows = [
        (letters[start : start + MAX_LETTERS], parent_idx)
        for letters, parent_idx in extra_words
        for start in range(
            0, max(len(letters) - MAX_LETTERS, 0) + _WINDOW_STEP, _WINDOW_STEP
        )
    ]
    window_array = np.array(windows, [("word", WORD_DTYPE), ("text", np.int64)])
    distinct = np.append(vocab.astype(WORD_DTYPE), window_array["word"])
    word_idx, text_idx = np.append(
        word_idx, np.arange(len(vocab), len(distinct))
    ), np.append(text_idx, window_array["text"])
    return WordOccurrences(distinct, word_idx, text_idx, len(texts))


def _fit_word_svm(
    words: WordOccurrences,
    is_toxic: np.ndarray,
    n_landmarks: int,
    decay: float,
    cost: float,
) -> WordSVM:
    """Alternate between selecting examples and fitting the SVM, adding hard negatives from the previous round."""
    n_words = len(words.distinct)
    text_idx, word_idx = np.divmod(
        np.unique(words.text * n_words + words.word), n_words
    )
    toxic_mask = is_toxic[text_idx]
    toxic_counts, clean_counts = (
        np.bincount(word_idx[mask], minlength=n_words)
        for mask in (toxic_mask, ~toxic_mask)
    )
    purity = toxic_counts / (toxic_counts + 2 * clean_counts + 1)
    clean_idx = np.flatnonzero(clean_counts > 0)
    negatives = clean_idx[:: len(clean_idx) // _WORDS_PER_FIT + 1]
    margins = np.zeros(n_words)
    for _ in range(_FIT_ROUNDS):
        attribution = _attribute_labels(
            text_idx[toxic_mask],
            word_idx[toxic_mask],
            purity * _sigmoid(2 * margins.clip(-5, 0)),
            toxic_counts,
        )
        # A positive word must explain a minimum fraction of the toxic texts containing it, or one full text in total.
        min_attribution = (
            (_LEAST_BLAME * toxic_counts)
            .clip(_LEAST_BLAME, 1)
            .clip(max=attribution.max())
        )
        positives = _top_k(
            np.flatnonzero(attribution >= min_attribution), attribution, _WORDS_PER_FIT
        )
        landmark_idx = positives[: n_landmarks // 2]
        landmark_idx = np.append(
            landmark_idx, _top_k(negatives, margins, n_landmarks - len(landmark_idx))
        )
        augment_idx = np.repeat(positives[:_DISGUISED_WORDS], _DISGUISES_PER_WORD)
        examples = [
            words.distinct[positives],
            _obfuscate_words(words.distinct[augment_idx]),
            words.distinct[negatives],
        ]
        weights = [
            np.sqrt(attribution[positives]),
            _DISGUISE_WEIGHT * np.sqrt(attribution[augment_idx]),
            np.sqrt(clean_counts[negatives]),
        ]
        labels = np.repeat([1.0, 1.0, -1.0], list(map(len, examples)))
        costs = cost * np.concatenate(weights)
        svm = WordSVM.fit(
            np.concatenate(examples),
            labels,
            costs,
            Landmarks(words.distinct[landmark_idx], decay),
        )
        margins = svm.margins(words.distinct)
        negatives = np.union1d(negatives, _top_k(clean_idx, margins, _WORDS_PER_FIT))
    return svm


def _obfuscate_words(words: np.ndarray) -> np.ndarray:
    """Insert a random letter into each word to make the SVM robust to such obfuscation (Schoelkopf et al. 1996)."""
    rng = np.random.RandomState(0)
    alphabet = sorted(set("".join(words)))
    positions = rng.randint(1, np.strings.str_len(words) + 1)
    letters = rng.choice(alphabet, len(words))
    return np.array(
        [
            word[:pos] + letter + word[pos:]
            for word, pos, letter in zip(words, positions, letters)
        ],
        WORD_DTYPE,
    )


def _attribute_labels(
    text_idx: np.ndarray,
    word_idx: np.ndarray,
    prior: np.ndarray,
    toxic_counts: np.ndarray,
) -> np.ndarray:
    """Distribute each toxic text's label over its words, favouring words that also explain other toxic texts."""
    weights = prior
    for _ in range(_BLAME_STEPS):
        attribution = np.bincount(
            word_idx,
            weights[word_idx] / np.bincount(text_idx, weights[word_idx])[text_idx],
            len(prior),
        )
        weights = prior * attribution / (toxic_counts + 1)
    return attribution


def _top_k(candidates: np.ndarray, scores: np.ndarray, limit: int) -> np.ndarray:
    return candidates[np.argsort(-scores[candidates], kind="stable")[:limit]]


def _calibration_features(words: WordOccurrences, svm: WordSVM) -> np.ndarray:
    """Build per-text features: top-k word margins (shifted so clean is 0), sum of positive margins, length and bias."""
    margins = svm.margins(words.distinct).clip(-1, 1)[words.word]
    candidates = np.flatnonzero(margins > -1)
    candidates = candidates[np.lexsort((-margins[candidates], words.text[candidates]))]
    ranks = concat_ranges(
        0, np.bincount(words.text[candidates], minlength=words.n_texts)
    )
    top_margins = np.zeros((words.n_texts, _TOP_K_WORDS))
    top_idx = candidates[ranks < _TOP_K_WORDS]
    top_margins[words.text[top_idx], ranks[ranks < _TOP_K_WORDS]] = margins[top_idx] + 1
    margin_sums, word_counts = (
        np.bincount(words.text, weights, words.n_texts)
        for weights in (margins.clip(min=0), None)
    )
    return np.column_stack(
        [
            top_margins,
            np.log1p(margin_sums),
            np.log1p(word_counts),
            np.ones(words.n_texts),
        ]
    )


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with balanced class weights and an L2 penalty on the slopes."""
    weights = 0.5 / np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    coefficients = np.zeros(features.shape[1])
    ridge = np.diag([*[1.0] * (len(coefficients) - 1), 1e-3])
    for _ in range(_CALIBRATION_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - is_toxic)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + ridge, gradient
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
