import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm import jobs
from tabulark.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    min_edit_distance,
)
from tests.llm.conftest import LONG_TEXT, EDGE_CASE_ROWS, generate_text

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "Which of the 3 rivers, Élbe or Oder, is the longest one?"


def reference_substring_distance(pattern, text):
    """Return the minimum edit distance from `pattern` to any substring of `text` (Sellers' algorithm, row by row)."""
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(costs - positions) + positions
    return row.min()


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "ж" + text[pos]]) + text[pos + 1 :]
    return text


@given(st.text("ab", min_size=1, max_size=90), st.text("abc", max_size=120))
@settings(deadline=None, database=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "error_rate, block_chars", [(0, 10**6), (0.02, 10**6), (0.1, 300), (0.25, 10**6)]
)
def test_finds_exactly_the_pairs_within_max_edit_distance(
    corpus, table, error_rate, block_chars
):
    rng = random.Random(3)
    items = [generate_text(seed, 6 + 7 * seed) for seed in range(6)]
    texts = []
    for seed in range(90):
        item = rng.choice(items)
        edited_item = apply_random_edits(
            item, rng.randint(0, int(2 * error_rate * len(item)) + 1), rng
        )
        texts.append(
            generate_text(100 + seed, rng.choice([0, 15]))
            + edited_item
            + generate_text(200 + seed, rng.choice([0, 15]))
        )
    distances = {
        (doc_id, item_id): reference_substring_distance(
            item, re.sub(" +", " ", f" {text} ")
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = [
        (*pair, dist)
        for pair, dist in distances.items()
        if dist <= int(error_rate * len(items[pair[1]]))
    ]
    docs = corpus(enumerate(texts))
    benchmark = table(enumerate(items), ITEM_SCHEMA)
    matches = benchmark_matches(docs, benchmark, error_rate, block_chars=block_chars)
    assert sorted(row[:3] for row in matches.collect()) == expected
    assert 20 < len(expected) < 85


def test_handles_edge_case_rows_and_benchmark_items(corpus, table):
    contaminated_rows = [
        (20, LONG_TEXT + " WHICH of the 3 rivers\nélbe or  oder is the longst one"),
        (None, QUESTION * 3),
        (8, QUESTION),
        (8, QUESTION),
    ]
    partial_rows = [(21, QUESTION[:28]), (22, QUESTION[28:])]
    docs = corpus([*EDGE_CASE_ROWS, *partial_rows, *contaminated_rows])
    benchmark = table(
        [
            (None, QUESTION),
            (None, QUESTION),
            (2, None),
            (3, ""),
            (4, "one"),
            (5, "?" * 40),
        ],
        ITEM_SCHEMA,
    )
    actual = [row[:3] for row in benchmark_matches(docs, benchmark).collect()]
    question_matches = [(20, None, 1), (8, None, 0), (8, None, 0), (None, None, 0)]
    word_matches = [(doc_id, 4, 0) for doc_id in (4, 5, 8, 8, 20, 22, None)]
    assert sorted(actual, key=str) == sorted(question_matches + word_matches, key=str)
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.dtypes == docs.dtypes
    clean_rows = [
        row for row in EDGE_CASE_ROWS + partial_rows if row[0] not in (4, 5, 22)
    ]
    assert sorted((row[:2] for row in decontaminated.collect()), key=str) == sorted(
        clean_rows, key=str
    )


def test_short_items_require_exact_whole_word_match(corpus, table):
    contaminated = [
        "Who wrote Hamlet?",
        "Quiz: WHO wrote\nHamlet, and when?",
        "请问谁写了红楼梦呢",
    ]
    near_misses = [
        "who wrote hamlets",
        "xwho wrote hamlet",
        "who wrote hamlat",
        "who wrote",
        "hamlet",
    ]
    docs = corpus(enumerate(contaminated + near_misses))
    benchmark = table([(1, contaminated[0]), (2, "谁写了红楼梦？")], ITEM_SCHEMA)
    actual = sorted(row[:5] for row in benchmark_matches(docs, benchmark).collect())
    assert actual == [(0, 1, 0, 0, 16), (1, 1, 0, 0, 16), (2, 2, 0, 0, 6)]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark).collect()
    ) == [3, 4, 5, 6, 7]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark, min_chars=10).collect()
    ) == [6, 7]


def test_handles_empty_corpus_and_empty_benchmark(corpus, table):
    assert benchmark_matches(corpus([]), table([(1, QUESTION)], ITEM_SCHEMA)).isEmpty()
    assert (
        drop_contaminated(corpus([(1, QUESTION)]), table([], ITEM_SCHEMA)).count() == 1
    )


def test_job_finds_exactly_the_verbatim_matches(spark, medium_dir):
    docs, items = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc.doc_id, item.item_id, 0)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert (
        expected
        and {row[:3] for row in jobs.benchmark_matches(spark, medium_dir).collect()}
        == expected
    )
