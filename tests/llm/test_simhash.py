import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from tabulark.llm import jobs
from tabulark.llm.components import connected_components
from tabulark.llm.simhash import (
    hamming_ball_edges,
    drop_near_duplicates,
    near_duplicates,
    route_widths,
)
from tests.llm.conftest import LONG_TEXT, EDGE_CASE_ROWS

MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(fingerprints, radius):
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) & MASK).bit_count() <= radius
        ],
    )


def generate_fingerprints(seed):
    """Generate chains of fingerprints whose consecutive values differ by 1-7 bits, plus one dense cluster."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(rng.choice([12, 64])), rng.randint(1, 7))
            )
            fingerprints.add(value)
    fingerprints |= {rng.getrandbits(7) << 57 for _ in range(60)}
    return [value - (value >> 63 << 64) for value in fingerprints]


@pytest.mark.parametrize(
    "radius, route_variants", [(0, 2**19), (3, 2**19), (4, 2**19), (4, 3_000)]
)
def test_edges_yield_same_components_as_brute_force(
    table, small_batches, radius, route_variants
):
    fingerprints = generate_fingerprints(radius)
    edges = hamming_ball_edges(
        table([(value,) for value in fingerprints], "fingerprint long"),
        radius,
        route_variants,
    ).collect()
    assert reference_components(fingerprints, edges) == cluster_by_hamming_distance(
        fingerprints, radius
    )


def test_large_corpus_route_widths_yield_same_components(table, monkeypatch):
    monkeypatch.setattr("tabulark.llm.simhash.route_widths", lambda *_: [27, 35, 64])
    fingerprints = generate_fingerprints(5)
    edges = hamming_ball_edges(
        table([(value,) for value in fingerprints], "fingerprint long"), 4, 3_000
    ).collect()
    assert reference_components(fingerprints, edges) == cluster_by_hamming_distance(
        fingerprints, 4
    )


@pytest.mark.parametrize(
    "n_prints, first", [(0, 16), (10**6, 16), (30 * 10**6, 18), (20 * 10**9, 28)]
)
def test_route_widths_scale_with_corpus_size(n_prints, first):
    widths = route_widths(2_081 * n_prints, 2**19)
    assert (widths[0], widths[-1]) == (first, 64) and widths == sorted(set(widths))


def test_connected_components_handles_long_chains_and_star_graphs(table):
    edges = [
        *pairwise(range(150)),
        *[(1000, 1001 + leaf) for leaf in range(300)],
        (-5, -6),
        (-6, -5),
    ]
    actual = dict(connected_components(table(edges, "a long, b long")).collect())
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys()
    assert (
        all(actual[node] in component for node, component in expected.items())
        and len(set(actual.values())) == 3
    )


def test_handles_edge_case_rows(corpus):
    rows = [*EDGE_CASE_ROWS, (0, LONG_TEXT + " and a few more words")]
    result = near_duplicates(corpus(rows)).collect()
    expected = {(doc_id, reference_simhash(text)) for doc_id, text in rows}
    assert {(row.doc_id, row.fingerprint & MASK) for row in result} == expected
    duplicates = {(row.doc_id, row.component_id) for row in result if not row.kept}
    assert duplicates == {(2, 1), (3, 1), (None, 1), (5, 4), (7, 0), (2**62, 8)}


def test_keeps_one_row_per_group_and_preserves_columns(corpus, tiny_blocks):
    docs = corpus(
        [*EDGE_CASE_ROWS, *[(100 + n, "many copies of one text") for n in range(300)]]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 4, 6, 7, 8, 8, None, -(2**62), 100]
    )


def test_handles_empty_input(corpus):
    assert drop_near_duplicates(corpus([])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    components = cluster_by_hamming_distance(set(fingerprints.values()), 4)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert (
        sorted(row[:3] for row in jobs.simhash_groups(spark, small_dir).collect())
        == expected
    )
