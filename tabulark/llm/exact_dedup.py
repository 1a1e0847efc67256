"""Exact deduplication using composable polynomial fingerprints.

A text's fingerprint is the sum of ``byte[i] * base**i`` modulo each of two primes (Karp and Rabin 1987). A chunk at
offset ``n`` contributes its hash times ``base**n``, so the chunks of a large document are hashed by separate tasks and
summed in a regular aggregation. Fingerprints only identify candidate duplicates, which are then compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
)

from tabulark.frames import extend_schema
from tabulark.llm.batches import to_flat_bytes, split_batches
from tabulark.llm.corpus import (
    document_key,
    lower_ascii,
    apply_dedup_decisions,
    use_small_batches,
    with_group_totals,
)
from tabulark.operators.joins import hint_build_side
from tabulark.storage import stage

CHUNK_BYTES = 2**16
PRIMES = (2_147_483_647, 2_147_483_629)

_BASE = 1_103_515_247
# The sum of a chunk's bytes multiplied by 31-bit powers must fit in 63 bits.
_MAX_CHUNK_BYTES = 2**24


def exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
    primes: tuple[int, int] = PRIMES,
) -> DataFrame:
    """Group identical texts, ignoring ASCII case if ``fold_case``, and mark the largest id in each group as kept.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` (in rows), ``kept``, the ``document`` key
    and ``repeats`` (its input row count). Null and empty texts compare equal. Null ids sort lowest, and exactly one
    document per group is kept even if ids tie. The result is independent of ``chunk_bytes``
    and ``primes``. Both primes must be below 2**31.
    """
    texts = docs.select(
        document_key().alias("document"), coalesce("text", lit("")).alias("text")
    )
    fingerprints = stage(compute_fingerprints(texts, fold_case, chunk_bytes, primes))
    groups = stage(_group_duplicates(fingerprints, ["n_bytes", "fingerprint"]))
    collisions = _find_hash_collisions(texts, groups, fold_case, chunk_bytes)
    if collisions is not None:
        with_differences = groups.join(collisions, "document", "left")
        subgroup = struct("leader", "differences").alias("subgroup")
        groups = _group_duplicates(
            stage(with_differences.select("document", "repeats", subgroup)),
            ["subgroup"],
        )
    is_kept = (col("document") == col("leader")).alias("kept")
    id_cols = [col("document.id").alias("doc_id"), col("leader.id").alias("keep_id")]
    return groups.select(*id_cols, "group_size", is_kept, "document", "repeats")


def drop_exact_duplicates(docs: DataFrame, fold_case: bool = True) -> DataFrame:
    """Keep one row per group found by :func:`exact_duplicates`, preserving all columns."""
    return apply_dedup_decisions(docs, exact_duplicates(docs, fold_case))


def compute_fingerprints(
    texts: DataFrame,
    fold_case: bool,
    chunk_bytes: int,
    primes: tuple[int, int] = PRIMES,
) -> DataFrame:
    """Compute ``n_bytes``, ``fingerprint`` and ``repeats`` for each ``document`` from its ``text``."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"A chunk has 1 to {_MAX_CHUNK_BYTES:,} bytes.")
    use_small_batches(texts.sparkSession)
    is_long = octet_length("text") > chunk_bytes
    short_doc_chunks, long_doc_chunks = (
        _split_into_chunks(texts.filter(predicate), col("text"), chunk_bytes)
        for predicate in (~is_long, is_long)
    )
    chunks = short_doc_chunks.union(long_doc_chunks.repartition("document", "offset"))
    hash_chunks = partial(
        _shifted_hashes, fold_case=fold_case, chunk_bytes=chunk_bytes, primes=primes
    )
    chunk_hashes = chunks.mapInArrow(
        hash_chunks, extend_schema(chunks.drop("chunk").schema, "high long, low long")
    )
    row_count = count_if(col("offset") == 0)
    high, low = (
        call_function("div", F.sum(hash_col), row_count) % prime
        for hash_col, prime in zip(("high", "low"), primes)
    )
    fingerprint = shiftleft(high, 31) + low
    return chunk_hashes.groupBy("document", "n_bytes").agg(
        fingerprint.alias("fingerprint"), row_count.alias("repeats")
    )


def _split_into_chunks(texts: DataFrame, text: Column, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into rows of ``n_bytes`` (total size), ``offset`` and ``chunk``. Empty text yields one chunk."""
    binary_texts = texts.withColumns(
        {"n_bytes": octet_length("text"), "text": text.cast("binary")}
    )
    offsets = sequence(lit(0), greatest(col("n_bytes") - 1, lit(0)), lit(chunk_bytes))

    def split_bytes(data: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            return struct(
                offset.alias("offset"),
                substring(data, offset + 1, chunk_bytes).alias("chunk"),
            )

        return transform(offsets, build_chunk)

    # Spark copies a binary column on every read. Binding it to a lambda argument avoids the copies.
    return binary_texts.select(
        "*", inline(transform(array("text"), split_bytes)[0])
    ).drop("text")


def _shifted_hashes(
    batches: Iterator[pa.RecordBatch],
    fold_case: bool,
    chunk_bytes: int,
    primes: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    """Hash each chunk and multiply the hash by ``base**offset``, modulo each prime."""
    moduli = np.array(primes)[:, None]

    def compute_powers(exponents: list[int]) -> np.ndarray:
        return np.array(
            [
                [pow(_BASE, exponent, prime) for exponent in exponents]
                for prime in primes
            ]
        )

    powers = compute_powers([0])
    while powers.shape[1] < chunk_bytes:
        powers = np.hstack(
            [powers, powers * compute_powers([powers.shape[1]]) % moduli]
        )
    for batch in split_batches(batches, column="chunk"):
        data, bounds = to_flat_bytes(batch["chunk"])
        values = (
            np.frombuffer(data.tobytes().lower(), np.uint8) if fold_case else data
        ).astype(np.int64)
        hashes = np.column_stack(
            [
                powers[:, : end - start] @ values[start:end]
                for start, end in pairwise(bounds)
            ]
        )
        high, low = (
            hashes % moduli * compute_powers(batch["offset"].to_pylist()) % moduli
        )
        yield batch.drop_columns("chunk").append_column(
            "high", pa.array(high)
        ).append_column("low", pa.array(low))


def _group_duplicates(docs: DataFrame, group_cols: list[str]) -> DataFrame:
    totals = with_group_totals(
        docs,
        group_cols,
        leader=(F.max, col("document")),
        group_size=(F.sum, col("repeats")),
    )
    return totals.select("document", "repeats", "leader", "group_size")


def _find_hash_collisions(
    texts: DataFrame, groups: DataFrame, fold_case: bool, chunk_bytes: int
) -> DataFrame | None:
    """Compare documents that share a fingerprint byte for byte. Returns None if there are no collisions.

    Chunks are grouped by their bytes, so partial aggregation deduplicates them within each task, and no task has to
    hold a whole group or document. If a group has several variants of a chunk, the result lists the variants
    each document contains. Two documents in a group are identical if and only if their lists are equal.
    """
    candidates = groups.filter(col("group_size") > col("repeats")).drop("repeats")
    text = lower_ascii(col("text")) if fold_case else col("text")
    chunks = _split_into_chunks(
        texts.join(hint_build_side(candidates), "document"), text, chunk_bytes
    )
    variant_cols = ["offset", "chunk"]
    variant_counts = chunks.groupBy("leader", "group_size", *variant_cols).agg(
        count("*").alias("holders")
    )
    mismatches = variant_counts.filter(col("holders") < col("group_size"))
    variants = stage(
        mismatches.select(
            "leader", *variant_cols, monotonically_increasing_id().alias("variant")
        )
    )
    if variants.isEmpty():
        return None
    variants_by_doc = chunks.join(variants, ["leader", *variant_cols]).groupBy(
        "document"
    )
    return variants_by_doc.agg(sort_array(collect_set("variant")).alias("differences"))
