from collections import Counter
from itertools import accumulate, pairwise
from typing import get_args

import pytest
from pyspark.sql import functions as F

from tabulark.llm import jobs
from tabulark.llm.token_counts import (
    AttributionRule,
    count_tokens,
    fields,
    line_sections,
)
from tests.llm.conftest import EDGE_CASE_ROWS, load_reference_tokenizer, tokenizer_path

FIELD_ROWS = [
    (1, "inter", "nation", "al law"),
    (2, "a th", None, "ere"),
    (3, None, None, None),
    (4, "日本 ", "wo", "rd 🙂"),
    (5, "", "i", "n"),
]


def reference_token_counts(tokenizer, parts, rule):
    spans = list(pairwise(accumulate(map(len, parts), initial=0)))
    counts = [0.0] * len(parts)
    crossing_counts = [0] * len(parts)
    for start, end in tokenizer.encode(
        "".join(parts), add_special_tokens=False
    ).offsets:
        overlaps = {
            section: min(end, right) - max(start, left)
            for section, (left, right) in enumerate(spans)
        }
        sections = [section for section, size in overlaps.items() if size > 0]
        owner = {
            "first": sections[0],
            "last": sections[-1],
            "majority": max(sections, key=overlaps.get),
        }.get(rule)
        for section in sections:
            counts[section] += (
                overlaps[section] / (end - start) if owner is None else section == owner
            )
            crossing_counts[section] += len(sections) > 1
    return [
        (*span, pytest.approx(count), n_crossing)
        for span, count, n_crossing in zip(spans, counts, crossing_counts)
    ]


@pytest.mark.parametrize(
    "rule, name",
    [
        *((rule, "byte_bpe_50k.json") for rule in get_args(AttributionRule)),
        ("majority", "word_bpe_49k.json"),
    ],
)
def test_tokens_spanning_sections_follow_attribution_rule(corpus, rule, name):
    docs = corpus(FIELD_ROWS, "doc_id long, a string, b string, c string")
    counts = count_tokens(
        docs, fields(["a", "b", "c"], ""), rule, tokenizer_path(name)
    ).collect()
    tokenizer = load_reference_tokenizer(name)
    expected = [
        row
        for _, *parts in FIELD_ROWS
        for row in reference_token_counts(
            tokenizer, [part or "" for part in parts], rule
        )
    ]
    assert [
        (row.char_start, row.char_end, row.n_tokens, row.n_crossing)
        for row in sorted(counts)
    ] == expected
    assert any(row.n_crossing for row in counts)


def test_line_token_counts_sum_to_document_totals_for_edge_case_rows(corpus):
    counts = count_tokens(corpus(EDGE_CASE_ROWS), line_sections()).collect()
    tokenizer = load_reference_tokenizer()
    actual, expected = Counter(), Counter()
    for row in counts:
        actual[row.doc_id] += row.n_tokens
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(tokenizer.encode(text or "").ids)
    assert dict(actual) == dict(expected)
    assert [row.section for row in counts if row.doc_id == 6] == [
        "title",
        "body",
        "body",
        "body",
    ]
    assert [row[1:] for row in counts if row.doc_id == 1] == [(0, None, 0, 0, 0, 0, 0)]


def test_handles_empty_input_and_rejects_unknown_rule(corpus):
    assert count_tokens(corpus([]), line_sections()).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        count_tokens(corpus([]), line_sections(), "nearest")


def test_job_accounts_for_every_token_and_character(spark, small_dir):
    totals = (
        jobs.line_token_counts(spark, small_dir)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"), F.max("char_end"))
    )
    tokenizer = load_reference_tokenizer()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    expected = [
        (row.doc_id, len(tokenizer.encode(row.text)), len(row.text)) for row in docs
    ]
    assert sorted(totals.collect()) == sorted(expected)
