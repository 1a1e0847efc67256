"""Sequence packing in space-filling-curve order, so that similar documents share a training sequence.

Each document's hashed token counts are randomly projected to a few dimensions and mapped to a Hilbert curve key.
Documents are range-sorted by that key, concatenated and split at sequence boundaries. Texts are tokenized once, and
their token ids are shuffled once, in compressed form.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tabulark.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    split_batches,
)
from tabulark.llm.corpus import select_texts
from tabulark.llm.hilbert import hilbert_keys
from tabulark.llm.tokenizer import Encoder, broadcast_encoder
from tabulark.operators.ordered import OrderedGroups
from tabulark.storage import stage

SEQUENCE_LENGTH = 1024

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BUCKET_BITS = 10
# Curve ranges are hash-partitioned across tasks, so many small ranges are needed to avoid skew.
_TOKENS_PER_RANGE = 2**18
_ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, compressed binary"
_PIECES_SCHEMA = "doc_id long, curve_key long, doc_tokens long, start long, length long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    dimensions: int = 5,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill all sequences but the last.

    Returns one row per piece: its document's ``doc_id``, ``curve_key`` and ``doc_tokens``, its ``start`` within the
    document, its ``length``, its ``sequence_id`` and ``offset`` within that sequence, and its ``ids`` as little-endian
    32-bit integers. An empty text encodes to just ``end_id``. Ties on ``curve_key`` are broken by ``doc_id``, nulls
    first. Duplicate rows are all packed.
    """
    new_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    encode = partial(
        _encode, new_encoder=new_encoder, end_id=end_id, dimensions=dimensions
    )
    encoded = stage(
        select_texts(docs)
        .mapInArrow(encode, _ENCODED_SCHEMA)
        .withColumn("row", monotonically_increasing_id())
    )
    n_docs, mean_tokens = encoded.agg(count("*"), avg("doc_tokens")).first()
    docs_per_range = int(_TOKENS_PER_RANGE / (mean_tokens or 1)) + 1
    ordered_docs = OrderedGroups.of(
        encoded,
        [],
        ["curve_key", "doc_id", "row"],
        n_rows=n_docs,
        block_rows=docs_per_range,
    )
    with_offsets = ordered_docs.summed(
        running={"stream_end": col("doc_tokens")}
    ).frame()
    return with_offsets.mapInArrow(
        partial(_split_at_sequence_boundaries, sequence_length=sequence_length),
        f"{_PIECES_SCHEMA}, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``doc_ids``, ``n_tokens`` and the ``ids`` array.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """

    @arrow_udf("array<long>")
    def concat_and_pad_udf(piece_buffers: pa.Array) -> pa.Array:
        concatenated = [
            np.frombuffer(b"".join(buffers), _TOKEN_ID_DTYPE)
            for buffers in piece_buffers.to_pylist()
        ]
        pad_lengths = [
            0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
            for ids in concatenated
        ]
        padded = [
            np.pad(ids.astype(np.int64), (0, pad_length), constant_values=pad_id)
            for ids, pad_length in zip(concatenated, pad_lengths)
        ]
        return pa.array(padded, pa.list_(pa.int64()))

    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    return sequences.select(
        "sequence_id",
        doc_ids,
        "n_tokens",
        concat_and_pad_udf("pieces.ids").alias("ids"),
    )


def _encode(
    batches: Iterator[pa.RecordBatch],
    new_encoder: Callable[[], Encoder],
    end_id: int,
    dimensions: int,
) -> Iterator[pa.RecordBatch]:
    encoder = new_encoder()
    compressor = zstandard.ZstdCompressor(level=1)
    projection = np.random.RandomState(0).standard_normal((2**_BUCKET_BITS, dimensions))
    for batch in split_batches(batches, max_rows=1_000):
        ids, bounds = encoder.ids(batch["text"])
        ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )
        downcast_ids = ids.astype(np.min_scalar_type(ids.max()).newbyteorder("<"))
        compressed = [
            compressor.compress(downcast_ids[start:end].tobytes())
            for start, end in pairwise(bounds)
        ]
        columns = [
            batch["doc_id"],
            _curve_keys(ids, bounds, projection),
            np.diff(bounds),
            compressed,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "curve_key", "doc_tokens", "compressed"]
        )


def _curve_keys(
    ids: np.ndarray, bounds: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute Hilbert keys by projecting the square roots of each document's hashed token frequencies (a unit vector)."""
    (n_buckets, dimensions), lengths = projection.shape, np.diff(bounds)
    buckets = (ids * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    counts = np.bincount(
        segment_ids(bounds) * n_buckets + buckets, minlength=len(lengths) * n_buckets
    )
    points = np.sqrt(counts.reshape(-1, n_buckets) / lengths[:, None]) @ projection
    # Projections of unit vectors are standard normal, so a logistic function spreads them without corpus statistics.
    bits = min(63 // dimensions, 16)
    grid_coords = (2**bits - 1) / (1 + np.exp(-1.7 * points))
    return hilbert_keys(grid_coords.astype(np.int64), bits)


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, using their offsets in the global token stream."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in split_batches(batches, column="compressed"):
        n_tokens, doc_ends = (
            batch["doc_tokens"].to_numpy(),
            batch["stream_end"].to_numpy(),
        )
        doc_starts, decompressed = doc_ends - n_tokens, map(
            decompressor.decompress, batch["compressed"].to_pylist()
        )
        ids = np.concatenate(
            [
                np.frombuffer(raw, f"<u{len(raw) // n}")
                for raw, n in zip(decompressed, n_tokens)
            ],
            dtype=_TOKEN_ID_DTYPE,
        )
        n_pieces = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        doc_indices, sequence_ids = segment_ids(
            lengths_to_bounds(n_pieces)
        ), concat_ranges(doc_starts // sequence_length, n_pieces)
        starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
        lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - starts
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices)
                    for name in ("doc_id", "curve_key", "doc_tokens")
                },
                "start": starts - doc_starts[doc_indices],
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": starts % sequence_length,
                "ids": to_binary_array(ids, lengths_to_bounds(lengths)),
            }
        )
