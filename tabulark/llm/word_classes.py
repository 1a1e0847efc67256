"""Cluster the words of a corpus into classes and encode texts as class sequences.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only two bounded parts are collected to the driver:
the bigram counts of the core words, whose class assignments depend on each other, and the frequent words, which are
broadcast for map-side lookup. All other words are clustered and looked up via shuffles, where none is a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    log10,
    monotonically_increasing_id,
    shiftleft,
    zeroifnull,
)

from tabulark.frames import create_local_df, extend_schema
from tabulark.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    to_flat_bytes,
    segment_ids,
    split_batches,
)
from tabulark.llm.corpus import select_texts
from tabulark.llm.exchange import (
    count_class_bigrams,
    cluster_words,
    gains_per_neighbour,
)
from tabulark.storage import stage

# End-of-text token. Words are never empty, so it can't collide with one.
END_TOKEN = ""
END_CLASS, UNKNOWN_CLASS, FIRST_WORD_CLASS = range(3)
# Absolute discount subtracted from each word count to reserve probability mass for out-of-vocabulary words.
DISCOUNT = 0.7

_VOCABULARY_SCHEMA = "word string, count long, word_class int"
_SLICE_BYTES = 6 * 2**20


@dataclass(frozen=True)
class WordClasses:
    """A materialized ``vocabulary`` of ``word``, ``count`` and ``word_class``, with class IDs below ``n_classes``."""

    vocabulary: DataFrame
    n_classes: int

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        word_classes: int = 32,
        core_words: int = 1024,
        max_sweeps: int = 10,
    ) -> Self:
        """Cluster all words in ``docs`` into ``word_classes`` classes (at most 254) using the exchange algorithm.

        The ``core_words`` most frequent words are reassigned sequentially using corpus-wide bigram counts, while all
        other words share a placeholder class. Each of those is then assigned to its best class in parallel.
        """
        n_classes = FIRST_WORD_CLASS + word_classes
        texts_df = select_texts(docs).select("text")
        if not FIRST_WORD_CLASS < n_classes <= 256:
            raise ValueError("There must be 1 to 254 word classes.")
        counts_df = (
            texts_df.mapInArrow(_count_words, "word string, count long")
            .groupBy("word")
            .sum("count")
        )
        top_words_df = (
            counts_df.filter(col("word") != END_TOKEN)
            .orderBy(desc("sum(count)"), "word")
            .limit(core_words)
        )
        core = [END_TOKEN, None, *(row.word for row in top_words_df.collect())]
        core_array = pa.array(core, pa.string())
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_core_bigrams, core=core_array), "cell long, count long"
        )
        bigram_counts = sum_sparse_counts(partial_counts_df, (len(core), len(core)))
        classes = cluster_words(bigram_counts, n_classes, FIRST_WORD_CLASS, max_sweeps)

        list_neighbours = partial(
            _list_neighbours, core=core_array, classes=classes.astype(np.uint8)
        )
        reassign = partial(
            _reassign_word_classes,
            gains=gains_per_neighbour(
                count_class_bigrams(bigram_counts, classes, n_classes)
            ),
        )
        neighbours_df = texts_df.mapInArrow(
            list_neighbours, "word string, neighbours binary"
        ).repartition("word")
        non_core_df = neighbours_df.sortWithinPartitions("word").mapInArrow(
            reassign, _VOCABULARY_SCHEMA
        )
        core_rows = zip(
            core, bigram_counts.sum(axis=1).astype(int).tolist(), classes.tolist()
        )
        core_df = create_local_df(
            docs.sparkSession, core_rows, _VOCABULARY_SCHEMA
        ).filter("word IS NOT NULL AND count > 0")
        return cls(stage(non_core_df.union(core_df.coalesce(1))), n_classes)

    def encode(
        self, docs: DataFrame, frequent_words: int = 2**19, **extra_cols: Column
    ) -> DataFrame:
        """Materialize each row as ``doc_id``, ``extra_cols``, ``classes`` (one byte per token) and token statistics.

        The statistics cover in-vocabulary tokens: ``n_known`` counts them, ``log_counts`` sums log10(count + 1) and
        ``log_discounted`` sums log10(count - DISCOUNT).
        At most ``frequent_words`` words are broadcast and the rest are joined; this doesn't affect the result.
        """
        texts_df = select_texts(docs, **extra_cols)
        sum_cols = ["n_known", "log_counts", "log_discounted"]
        frequent_vocab, min_count = self._frequent(frequent_words)
        look_up = partial(
            _look_up_frequent,
            frequent=docs.sparkSession.sparkContext.broadcast(frequent_vocab),
        )
        encoded_fields = (
            "classes binary, n_known long, log_counts double, log_discounted double"
        )
        schema = extend_schema(texts_df.drop("text").schema, encoded_fields)
        partly_encoded_df = texts_df.mapInArrow(
            look_up,
            extend_schema(schema, "rare array<struct<place: long, word: string>>"),
        )
        staged_df = stage(
            partly_encoded_df.withColumn("_row", monotonically_increasing_id())
        )

        rare_vocab_df = self.vocabulary.filter(col("count") < min_count)
        matched_df = (
            staged_df.select("_row", inline("rare"))
            .join(rare_vocab_df, "word")
            .drop("word")
            .repartition("_row")
        )
        rare_agg_df = matched_df.groupBy("_row").agg(
            collect_list(shiftleft("place", 8) + col("word_class")).alias("_patches"),
            count("*").alias("_n_known"),
            F.sum(log10(col("count") + 1)).alias("_log_counts"),
            F.sum(log10(col("count") - DISCOUNT)).alias("_log_discounted"),
        )
        joined_df = staged_df.drop("rare").join(rare_agg_df, "_row", "left")
        totals_df = joined_df.withColumns(
            {name: col(name) + zeroifnull(f"_{name}") for name in sum_cols}
        )
        return stage(
            totals_df.select(*schema.names, "_patches").mapInArrow(
                _fill_rare_word_classes, schema
            )
        )

    def _frequent(self, limit: int) -> tuple[pa.Table, int]:
        """Find the lowest count threshold met by at most ``limit`` words, and return those words and the threshold."""
        histogram_df = self.vocabulary.groupBy("count").agg(count("*").alias("words"))
        top_counts = histogram_df.orderBy(desc("count")).limit(limit + 1).toArrow()
        excluded_counts = top_counts["count"].to_numpy()[
            np.cumsum(top_counts["words"].to_numpy()) > limit
        ]
        min_count = int(excluded_counts.max(initial=0)) + 1
        return (
            self.vocabulary.filter(col("count") >= min_count)
            .toArrow()
            .combine_chunks(),
            min_count,
        )


def to_sparse_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Convert the nonzero entries of a task's flat count array to (``cell``, ``count``) rows."""
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "count": counts[cells]})


def sum_sparse_counts(
    partial_counts_df: DataFrame, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum per-task sparse counts into a dense array. ``shape`` bounds the data collected to the driver."""
    cells, counts = partial_counts_df.groupBy("cell").sum("count").toArrow().columns
    totals = np.zeros(shape)
    totals.flat[cells.to_numpy()] = counts.to_numpy()
    return totals


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. An appended space ends each text with ``END_TOKEN``."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return tokens.flatten(), lengths_to_bounds(pc.list_value_length(tokens).to_numpy())


def _vocabulary_indices(words: pa.Array, vocab: pa.Array, default: int) -> np.ndarray:
    return pc.index_in(words, value_set=vocab).fill_null(default).to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        yield pa.record_batch(
            pc.value_counts(_tokenize(batch["text"])[0]).flatten(), ["word", "count"]
        )


def _count_core_bigrams(
    batches: Iterator[pa.RecordBatch], core: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Count bigrams, treating all non-core words as one token. ``END_TOKEN`` also marks the start of the next text."""
    counts = np.zeros(len(core) ** 2, np.int64)
    for batch in split_batches(batches, _SLICE_BYTES):
        word_idx = _vocabulary_indices(
            _tokenize(batch["text"])[0], core, UNKNOWN_CLASS
        ).astype(np.int64)
        counts += np.bincount(
            np.roll(word_idx, 1) * len(core) + word_idx, minlength=len(counts)
        )
    yield to_sparse_counts(counts)


def _list_neighbours(
    batches: Iterator[pa.RecordBatch], core: pa.Array, classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per non-core word in each batch slice, with the classes before and after each occurrence."""
    for batch in split_batches(batches, _SLICE_BYTES):
        tokens = _tokenize(batch["text"])[0].dictionary_encode()
        class_by_word = classes[
            _vocabulary_indices(tokens.dictionary, core, UNKNOWN_CLASS)
        ]
        word_idx = tokens.indices.to_numpy()
        token_classes = class_by_word[word_idx]
        is_non_core = class_by_word == UNKNOWN_CLASS
        positions = np.flatnonzero(token_classes == UNKNOWN_CLASS)
        positions = positions[np.argsort(word_idx[positions])]
        neighbours = np.column_stack(
            [token_classes[positions - 1], token_classes[positions + 1]]
        ).ravel()
        neighbours_per_word = to_binary_array(
            neighbours, lengths_to_bounds(2 * np.bincount(word_idx)[is_non_core])
        )
        yield pa.record_batch(
            {
                "word": tokens.dictionary.filter(is_non_core),
                "neighbours": neighbours_per_word,
            }
        )


def _reassign_word_classes(
    batches: Iterator[pa.RecordBatch], gains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count each word's neighbouring classes and assign it the highest-gain class. Input must be sorted by word."""
    n_features, n_classes = gains.shape

    def assign_classes(words: pa.Array, neighbour_counts: np.ndarray) -> pa.RecordBatch:
        best_classes = FIRST_WORD_CLASS + (
            neighbour_counts @ gains[:, FIRST_WORD_CLASS:]
        ).round(6).argmax(axis=1)
        return pa.record_batch(
            {
                "word": words,
                "count": neighbour_counts.sum(axis=1) // 2,
                "word_class": best_classes.astype(np.int32),
            }
        )

    pending_word = pa.array([], pa.string())
    pending_counts = np.zeros((0, n_features), np.int64)
    for batch in split_batches(batches, column="neighbours"):
        words = pa.concat_arrays(
            [pending_word, batch["word"].cast(pa.string())]
        ).dictionary_encode()
        neighbours, bounds = to_flat_bytes(batch["neighbours"])
        cells = (
            words.indices.to_numpy()[len(pending_word) :][segment_ids(bounds)]
            * n_features
            + neighbours
        )
        cells[1::2] += n_classes
        neighbour_counts = np.bincount(
            cells, minlength=len(words.dictionary) * n_features
        ).reshape(-1, n_features)
        neighbour_counts[: len(pending_word)] += pending_counts
        yield assign_classes(words.dictionary[:-1], neighbour_counts[:-1])
        pending_word = words.dictionary[-1:]
        pending_counts = neighbour_counts[-1:]
    yield assign_classes(pending_word, pending_counts)


def _look_up_frequent(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each text's frequent words using the broadcast vocabulary, and list the others with their positions."""
    vocab = frequent.value["word"]
    counts = frequent.value["count"].to_numpy()
    classes = np.append(frequent.value["word_class"].to_numpy(), UNKNOWN_CLASS).astype(
        np.uint8
    )
    word_stats = {
        "n_known": counts**0,
        "log_counts": np.log10(counts + 1),
        "log_discounted": np.log10(counts - DISCOUNT),
    }
    word_stats = {name: np.append(values, 0) for name, values in word_stats.items()}
    for batch in split_batches(batches, _SLICE_BYTES):
        tokens, bounds = _tokenize(batch["text"])
        word_idx = _vocabulary_indices(tokens, vocab, len(vocab))
        rare_idx = np.flatnonzero(word_idx == len(vocab))
        rare_bounds = np.searchsorted(rare_idx, bounds)
        positions = rare_idx - bounds[segment_ids(rare_bounds)]
        rare_words = pa.StructArray.from_arrays(
            [pa.array(positions), tokens.take(rare_idx)], ["place", "word"]
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.schema.names if name != "text"},
                "classes": to_binary_array(classes[word_idx], bounds),
                **{
                    name: np.add.reduceat(values[word_idx], bounds[:-1])
                    for name, values in word_stats.items()
                },
                "rare": pa.ListArray.from_arrays(
                    rare_bounds.astype(np.int32), rare_words
                ),
            }
        )


def _fill_rare_word_classes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Patch rare-word classes into the class sequences. Each patch is packed as ``256 * position + class``."""
    for batch in split_batches(batches, column="classes"):
        (classes, bounds), patches = (
            to_flat_bytes(batch["classes"]),
            batch["_patches"].flatten().to_numpy(),
        )
        starts = np.repeat(
            bounds[:-1], pc.list_value_length(batch["_patches"]).fill_null(0).to_numpy()
        )
        classes = classes.copy()
        classes[starts + (patches >> 8)] = patches & 255
        output = batch.drop_columns("_patches")
        yield output.set_column(
            output.schema.get_field_index("classes"),
            "classes",
            to_binary_array(classes, bounds),
        )
