"""Near-duplicate detection by SimHash fingerprints (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming radius if and only if some variant lies within half that radius of both.
Each distinct fingerprint therefore emits its full half-radius Hamming ball (2,081 variants for radius 4), and a shuffle
co-locates equal variants.

Variants are partitioned by a routing key, ``route``, made from their lowest bits. A fingerprint's variants that share a
route are shuffled as a single row (a bundle) and expanded by the receiving task, which reduces the shuffle from 2,081
rows per fingerprint to 137. Larger corpora need more routes and therefore more rows: 407 at twenty billion
fingerprints. A skewed route with too many variants for one task is split on additional bits, if necessary down to a
single variant, which at most 2,081 fingerprints can emit.
"""

import math
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftleft,
    struct,
)

from tabulark.frames import prevent_udf_duplication, repartition_if_small
from tabulark.llm.batches import segment_ids, chunk_by_size, run_bounds
from tabulark.llm.components import connected_components, spanning_forests
from tabulark.llm.corpus import (
    document_key,
    apply_dedup_decisions,
    select_texts,
    with_group_totals,
)
from tabulark.operators.joins import hint_build_side
from tabulark.storage import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_ROUTE_VARIANTS = 2**19

_BITS = 64
_SEED = 42
_LEAST_ROUTE_BITS, _BITS_PER_SPLIT = 16, 8
_HASHES_PER_BATCH = 2**15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest id), ``kept``,
    ``document`` (the document key) and ``repeats`` (its input row count). Only the document with the smallest id in
    each component is kept. ``component_id`` is null only if every id in the component is null. Texts without words
    have fingerprint 0 and are matched like any other text.
    """
    hashed = select_texts(docs, document=document_key()).select(
        "document", simhash(col("text"), shingle_words)
    )
    distinct_docs = stage(
        hashed.groupBy("document", "fingerprint").agg(count("*").alias("repeats"))
    )
    components = connected_components(
        hamming_ball_edges(distinct_docs, max_distance)
    ).toDF("fingerprint", "component")
    joined = distinct_docs.join(components, "fingerprint", "left")
    labelled = stage(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    sort_key = struct(col("document.id").isNull().alias("unnamed"), "document")
    with_representatives = with_group_totals(
        labelled, ["component"], leader=(F.min, sort_key)
    )
    return with_representatives.select(
        col("document.id").alias("doc_id"),
        "fingerprint",
        col("leader.document.id").alias("component_id"),
        (col("document") == col("leader.document")).alias("kept"),
        "document",
        "repeats",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per group found by :func:`near_duplicates`, preserving all columns."""
    return apply_dedup_decisions(
        docs, near_duplicates(docs, shingle_words, max_distance)
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one shingle.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return prevent_udf_duplication(fingerprint_udf)(text.cast("binary")).alias(
        "fingerprint"
    )


def hamming_ball_edges(
    fingerprints: DataFrame, radius: int, max_route_variants: int = MAX_ROUTE_VARIANTS
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all ``fingerprint`` pairs within ``radius`` bits.

    ``max_route_variants`` bounds per-task memory and does not affect connectivity.
    """
    half_radius = (radius + 1) // 2
    finalized_bundles = []
    previous_width = 0
    bundles = stage(fingerprints.select("fingerprint").distinct()).withColumn(
        "flips", lit(0).cast("long")
    )
    for width in route_widths(
        bundles.count() * _hamming_ball_size(_BITS, half_radius), max_route_variants
    ):
        bundles = _route_bundles(
            repartition_if_small(bundles), range(previous_width, width), half_radius
        )
        bundle_sizes = lit(
            [
                _hamming_ball_size(_BITS - width, half_radius - n_flips)
                for n_flips in range(half_radius + 1)
            ]
        )
        route_sizes = bundles.groupBy("route").agg(
            F.sum(bundle_sizes[bit_count("flips")]).alias("variants")
        )
        skewed_routes = stage(
            route_sizes.filter(col("variants") > max_route_variants).select("route")
        )
        if width == _BITS or skewed_routes.isEmpty():
            break
        skewed_routes = hint_build_side(skewed_routes)
        finalized_bundles.append(bundles.join(skewed_routes, "route", "left_anti"))
        bundles = stage(bundles.join(skewed_routes, "route", "left_semi"))
        previous_width = width
    partitioned = (
        reduce(DataFrame.unionByName, finalized_bundles, bundles)
        .repartition("route")
        .sortWithinPartitions("route")
    )
    return partitioned.mapInArrow(
        partial(_find_collision_edges, radius=radius, max_variants=max_route_variants),
        "a long, b long",
    )


def route_widths(n_variants: int, max_route_variants: int) -> list[int]:
    """Return increasing routing key widths in bits, starting with one that keeps the average route under half capacity."""
    initial_width = max(
        (2 * n_variants // max_route_variants).bit_length(), _LEAST_ROUTE_BITS
    )
    return [*range(initial_width, _BITS, _BITS_PER_SPLIT), _BITS]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _hamming_ball_masks(bits: range, radius: int) -> np.ndarray:
    """Return all bitmasks that set at most ``radius`` of the positions in ``bits``."""
    masks = [
        sum(1 << bit for bit in positions)
        for size in range(radius + 1)
        for positions in combinations(bits, size)
    ]
    return np.array(masks, np.uint64)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, size) for size in range(radius + 1))


def _route_bundles(bundles: DataFrame, bits: range, half_radius: int) -> DataFrame:
    """Extend the routing key with ``bits``, exploding each bundle by its variants' values at those positions."""
    masks = [
        lit(_hamming_ball_masks(bits, half_radius - n_flips).view(np.int64))
        for n_flips in range(half_radius + 1)
    ]
    exploded = bundles.select(
        "fingerprint", "flips", explode(array(*masks)[bit_count("flips")]).alias("more")
    )
    flips = col("flips").bitwiseOR(col("more"))
    route = shiftleft(col("fingerprint").bitwiseXOR(flips), _BITS - bits.stop)
    return exploded.select(
        route.alias("route"),
        "fingerprint",
        flips.alias("flips"),
        lit(bits.stop).alias("width"),
    )


def _find_collision_edges(
    batches: Iterator[pa.RecordBatch], radius: int, max_variants: int
) -> Iterator[pa.RecordBatch]:
    variant_chunks = _expand_variants(
        _rebatch_by_route(batches), (radius + 1) // 2, max_variants
    )
    for edges in spanning_forests(
        _verified_edges(*chunk, radius) for chunk in variant_chunks
    ):
        yield pa.record_batch(dict(zip("ab", edges.astype(np.int64))))


def _rebatch_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch bundles sorted by route so that no route spans two batches. Yields arrays with one row per column."""
    buffer = np.empty((4, 0), np.uint64)
    for batch in batches:
        columns = [
            batch[name].to_numpy().astype(np.uint64)
            for name in ("route", "fingerprint", "flips", "width")
        ]
        buffer = np.hstack([buffer, columns])
        complete, buffer = np.hsplit(buffer, [run_bounds(buffer[0])[-2]])
        if complete.size:
            yield complete
    if buffer.size:
        yield buffer


def _expand_variants(
    route_batches: Iterator[np.ndarray], half_radius: int, max_variants: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand bundles into parallel arrays of variants and source fingerprints, one chunk of whole routes at a time."""
    n_kinds = (_BITS + 1) * (half_radius + 1)
    bundle_sizes = np.array(
        [
            _hamming_ball_size(
                _BITS - kind // (half_radius + 1), kind % (half_radius + 1)
            )
            for kind in range(n_kinds)
        ]
    )
    get_masks = cache(
        lambda kind: _hamming_ball_masks(
            range(kind // (half_radius + 1), _BITS), kind % (half_radius + 1)
        )
    )
    for routes, fingerprints, flips, widths in route_batches:
        # A bundle's kind encodes its routing key width and its number of remaining bit flips.
        kinds, bounds = (
            widths * (half_radius + 1) + half_radius - np.bitwise_count(flips)
        ).astype(int), run_bounds(routes)
        for chunk in chunk_by_size(
            np.add.reduceat(bundle_sizes[kinds], bounds[:-1]), max_variants
        ):
            rows = np.arange(bounds[chunk.start], bounds[chunk.stop])
            rows_by_kind = {
                kind: rows[kinds[rows] == kind]
                for kind in np.unique(kinds[rows]).tolist()
            }
            variants = [
                (
                    (fingerprints[indices] ^ flips[indices])[:, None] ^ get_masks(kind)
                ).ravel()
                for kind, indices in rows_by_kind.items()
            ]
            sources = [
                np.repeat(fingerprints[indices], bundle_sizes[kind])
                for kind, indices in rows_by_kind.items()
            ]
            yield np.concatenate(variants), np.concatenate(sources)


def _verified_edges(
    variants: np.ndarray, sources: np.ndarray, radius: int
) -> np.ndarray:
    """Link fingerprints that collide on a variant to the one nearest that variant, keeping edges within ``radius``.

    Any pair within the radius collides on a variant at most ``radius // 2`` from one of them. The fingerprint nearest
    that variant is within the radius of both, so this star graph preserves the connectivity of an all-pairs comparison.
    """
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    colliding = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    if not colliding.size:
        return np.empty((2, 0), np.uint64)
    variants = variants[colliding]
    sources = sources[colliding]
    bounds = run_bounds(variants)
    distances = np.bitwise_count(variants ^ sources).astype(np.int64)
    nearest = np.minimum.reduceat(
        distances * len(sources) + np.arange(len(sources)), bounds[:-1]
    ) % len(sources)
    hubs = sources[nearest][segment_ids(bounds)]
    return np.stack([hubs, sources])[
        :, (hubs != sources) & (np.bitwise_count(hubs ^ sources) <= radius)
    ]
