from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from tabulark.llm import jobs
from tabulark.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    compute_fingerprints,
)
from tests.llm.conftest import LONG_TEXT, EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, connect_duckdb


def reference_dedup(rows, normalize=bytes.lower):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalize((text or "").encode())].append((doc_id, text or ""))
    return Counter(
        (
            doc_id,
            max(
                (member_id for member_id, _ in group if member_id is not None),
                default=None,
            ),
            len(group),
        )
        for group in groups.values()
        for doc_id, _ in set(group)
    )


def collect_decisions(result):
    return Counter(
        map(tuple, result.select("doc_id", "keep_id", "group_size").collect())
    )


def test_edge_case_rows_match_grouping_by_full_text(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT.replace("Word", "wORD")),
        (21, LONG_TEXT[:-1] + "?"),
        (22, "É"),
        (23, "é"),
    ]
    assert collect_decisions(exact_duplicates(corpus(rows))) == reference_dedup(rows)


def test_distinguishes_large_documents_differing_by_one_byte(spark):
    text = concat(repeat(lit("Many words. "), 2_500_000), (col("id") == 2).cast("int"))
    docs = spark.range(3).select(col("id").alias("doc_id"), text.alias("text"))
    assert collect_decisions(exact_duplicates(docs)) == Counter(
        [(0, 1, 2), (1, 1, 2), (2, 2, 1)]
    )


def test_supports_case_sensitive_dedup(corpus):
    assert collect_decisions(
        exact_duplicates(corpus(EDGE_CASE_ROWS), fold_case=False)
    ) == reference_dedup(EDGE_CASE_ROWS, bytes)


def test_fingerprints_are_independent_of_chunk_size(table):
    texts = table(
        enumerate(["", "ab", "ba", "a\0", "é" * 40, generate_text(1, 900)]),
        "document long, text string",
    )
    by_chunk_size = [
        sorted(compute_fingerprints(texts, True, size).collect())
        for size in (1, 7, 2**16)
    ]
    assert by_chunk_size[0] == by_chunk_size[1] == by_chunk_size[2]
    assert len({row.fingerprint for row in by_chunk_size[0]}) == 6


def test_resolves_fingerprint_collisions_by_comparing_chunks(corpus, tiny_blocks):
    rows = [(doc_id, f"{doc_id % 5:04}same{doc_id % 7:04}") for doc_id in range(120)]
    assert collect_decisions(
        exact_duplicates(corpus(rows), chunk_bytes=4, primes=(2, 3))
    ) == reference_dedup(rows)


def test_keeps_one_row_per_group_and_preserves_columns(corpus, tiny_blocks):
    docs = corpus(
        [
            *EDGE_CASE_ROWS,
            (30, "kept once"),
            (30, "kept once"),
            *[(100 + n, "hot") for n in range(500)],
        ]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    id_counts = Counter(
        row.doc_id for row in deduplicated.filter(col("document") == "extra").collect()
    )
    assert id_counts == Counter([2, 3, 5, 6, 7, 8, None, -(2**62), 2**62, 30, 599])


def test_handles_empty_input(corpus):
    assert drop_exact_duplicates(corpus([])).isEmpty()


def test_rejects_chunk_size_that_would_overflow(corpus):
    with pytest.raises(ValueError, match="chunk"):
        exact_duplicates(corpus([]), chunk_bytes=2**25)


def test_job_matches_reference_sql(spark, medium_dir):
    expected = (
        connect_duckdb(medium_dir).sql(jobs.DUPLICATE_GROUPS_SQL).to_arrow_table()
    )
    assert_same_rows(jobs.copy_groups(spark, medium_dir).toArrow(), expected)
