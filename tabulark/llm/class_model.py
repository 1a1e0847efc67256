"""Scoring texts with a class-based n-gram language model (Brown et al. 1992).

A token's probability is the transition probability P(class | history) times the emission probability P(word | class).
Transitions are interpolated with lower orders (Witten and Bell 1991). Emissions use absolute discounting, and the
discounted mass of all classes is assigned to a single unknown word. Probabilities sum to one for any history.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    log10,
    octet_length,
)

from tabulark.frames import prevent_udf_duplication
from tabulark.llm.batches import to_flat_bytes, concat_ranges, split_batches
from tabulark.llm.word_classes import (
    DISCOUNT,
    END_CLASS,
    UNKNOWN_CLASS,
    WordClasses,
    sum_sparse_counts,
    to_sparse_counts,
)

MAX_TRANSITIONS = 2**22


@dataclass(frozen=True)
class ClassModel:
    """A class n-gram model. ``log_steps[history..., class]`` is log10(token probability / discounted word count)."""

    log_steps: np.ndarray
    train_tokens: int
    train_words: int

    @classmethod
    def fit(cls, classes: WordClasses, encoded_df: DataFrame, order: int = 3) -> Self:
        """Fit the model on the class n-grams in ``encoded_df``, the texts that ``classes`` were trained on."""
        shape = (classes.n_classes,) * order
        if order < 1 or classes.n_classes**order > MAX_TRANSITIONS:
            raise ValueError(
                f"The order must be at least 1 and give at most {MAX_TRANSITIONS:,} class n-grams."
            )
        counts_df = encoded_df.select("classes").mapInArrow(
            partial(_count_ngrams, shape=shape), "cell long, count long"
        )
        token_counts, vocab_sizes = np.zeros((2, classes.n_classes), np.int64)
        for class_id, *totals in (
            classes.vocabulary.groupBy("word_class")
            .agg(F.sum("count"), count("*"))
            .collect()
        ):
            token_counts[class_id], vocab_sizes[class_id] = totals
        if not token_counts.any():
            return cls(np.zeros(shape), 0, 0)
        scaled_probs = _transition_probabilities(
            sum_sparse_counts(counts_df, shape)
        ) / np.maximum(token_counts, 1)
        scaled_probs[..., UNKNOWN_CLASS] = scaled_probs @ (DISCOUNT * vocab_sizes)
        log_steps = np.log10(
            scaled_probs, out=np.full(shape, -np.inf), where=scaled_probs > 0
        )
        return cls(log_steps, int(token_counts.sum()), int(vocab_sizes.sum()))

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Score the texts in ``encoded_df``. See :func:`score_documents` for the output columns."""
        log_steps = self.log_steps

        @arrow_udf("double")
        def sum_log_steps(sequences: pa.Array) -> pa.Array:
            sums = [np.zeros(0)]
            for batch in split_batches(
                [pa.record_batch({"classes": sequences})], column="classes"
            ):
                indices, bounds = _ngram_indices(batch["classes"], log_steps.shape)
                sums.append(np.add.reduceat(log_steps.take(indices), bounds[:-1]))
            return pa.array(np.concatenate(sums))

        n_tokens = octet_length("classes").cast("long")
        scored_df = encoded_df.withColumns(
            {
                "n_tokens": n_tokens,
                "train_tokens": lit(self.train_tokens).cast("long"),
                "base_score": col("log_counts")
                - n_tokens * log10(lit(self.train_tokens + self.train_words + 1)),
                "score": col("log_discounted")
                + prevent_udf_duplication(sum_log_steps)("classes"),
            }
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return scored_df.withColumn("perplexity", perplexity).drop(
            "classes", "log_counts", "log_discounted"
        )


def score_documents(
    docs: DataFrame, held_out: Column, word_classes: int = 32, order: int = 3
) -> DataFrame:
    """Train a model on all rows that aren't ``held_out``, and score every row with it.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``score`` (the
    text's log10 probability), ``perplexity`` and ``base_score`` (a unigram baseline with add-one smoothing).

    Empty text has only the end-of-text token. Null ids pass through, a null ``held_out`` is treated as false, and rows
    are not deduplicated. With no training rows, every token is the unknown word, which then has probability one.
    """
    held_out = coalesce(held_out, lit(False))
    classes = WordClasses.learn(docs.filter(~held_out), word_classes)
    encoded_df = classes.encode(docs, held_out=held_out)
    return ClassModel.fit(classes, encoded_df.filter(~col("held_out")), order).score(
        encoded_df
    )


def _ngram_indices(
    sequences: pa.Array, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's flat n-gram table index, and the text bounds. Texts are left-padded with ``END_CLASS``."""
    classes, bounds = to_flat_bytes(sequences)
    positions = concat_ranges(0, np.diff(bounds))
    indices = np.zeros(len(classes), np.int64)
    for lag in reversed(range(len(shape))):
        indices = indices * shape[0] + np.where(
            positions >= lag, np.roll(classes, lag), END_CLASS
        )
    return indices, bounds


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(np.prod(shape), np.int64)
    for batch in split_batches(batches, column="classes"):
        counts += np.bincount(
            _ngram_indices(batch["classes"], shape)[0], minlength=len(counts)
        )
    yield to_sparse_counts(counts)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to smoothed next-class probabilities. An unseen history backs off to the lower order."""
    if counts.ndim == 1:
        return counts / counts.sum()
    n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_successors * _transition_probabilities(counts.sum(axis=0))) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )
