import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tabulark.frames import create_local_df
from tabulark.llm import jobs
from tabulark.llm.subsequence_kernel import Landmarks, WordSVM
from tabulark.llm.toxicity import ToxicityModel, extract_words
from tests.llm.conftest import LONG_TEXT, EDGE_CASE_ROWS, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
# The insults and the sentences containing them are synthetic test data.
INSULTS = ["blockhead", "nitwit", "scoundrel", "дурачина"]
WORDS = np.array(
    ["a", "cat", "cart", "banana", "bandana", "aaaaaaaaaaaaaaaa", "café", "кот"]
)


def reference_kernel(words, decay):
    def featurize(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), 3):
            weights[tuple(padded[i] for i in indices)] += decay ** (
                indices[-1] - indices[0] + 1
            )
        return weights

    gram_matrix = np.array(
        [
            [sum(a[key] * b[key] for key in a) for b in map(featurize, words)]
            for a in map(featurize, words)
        ]
    )
    return gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )


def make_sentence(seed, insult=""):
    words = generate_text(
        seed,
        3 + seed % 20,
        "ba de fi go hu ka le mi no pu ra se ti vo ck nd wi sc ou ea да на",
    ).split()
    words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_sentence(seed, INSULTS[seed % 4] if seed < 120 else ""))
        for seed in range(500)
    ]
    docs = create_local_df(
        spark,
        [*rows, rows[0], (600, None), (601, "unsure"), (None, "x")],
        "doc_id long, text string",
    )
    labels = [
        *((seed, int(seed < 120)) for seed in range(500)),
        (0, 1),
        (600, 1),
        (601, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(docs, create_local_df(spark, labels, LABEL_SCHEMA))


def test_subsequence_kernel_matches_reference():
    np.testing.assert_allclose(
        Landmarks(WORDS[:5], 0.6).kernel(WORDS),
        reference_kernel(WORDS, 0.6)[:, :5],
        atol=1e-6,
    )


def test_fit_matches_exact_kernel_svm_when_all_words_are_landmarks():
    labels = np.array([1.0, 1, -1, 1, -1, -1, 1, -1])
    costs = np.arange(1.0, 9)
    margins = WordSVM.fit(WORDS, labels, costs, Landmarks(WORDS, 0.6)).margins(WORDS)
    coefficients = costs * labels * np.maximum(1 - labels * margins, 0)
    np.testing.assert_allclose(
        margins, (reference_kernel(WORDS, 0.6) + 1) @ coefficients, atol=1e-4
    )


def test_normalizes_obfuscated_words_within_each_text():
    words = extract_words(
        pa.array(["N.i-t_WIT! 12 o a", "f o o l", "abcdefghijklmnopqrstu"])
    )
    actual = [
        sorted(words.distinct[words.word[words.text == text_index]])
        for text_index in range(3)
    ]
    assert actual[:2] == [["a", "nitwit", "o"], ["f", "fool", "l", "o", "o"]]
    assert actual[2] == ["abcdefghijklmnop", "efghijklmnopqrst", "ijklmnopqrstu"]


def test_flags_obfuscated_insults_without_false_positives(corpus, model):
    obfuscated = [
        "BLOCKHEAD!",
        "bloxckhead",
        "blockhed",
        "n i t w i t",
        "n.i.t.w.i.t",
        "niitwit",
        "scouundrel",
    ]
    rows = [
        (i, make_sentence(700 + i, insult))
        for i, insult in enumerate([*obfuscated, "дураачина"])
    ]
    rows += [(100 + i, make_sentence(800 + i)) for i in range(200)]
    assert sorted(
        row.doc_id for row in model.score(corpus(rows)).collect() if row.predicted
    ) == list(range(8))


def test_handles_edge_case_rows(corpus, model):
    docs = corpus(
        [
            *EDGE_CASE_ROWS,
            (50, LONG_TEXT + " nitwit"),
            (None, "scoundrel"),
            (8, "blockhead"),
        ]
    )
    scores = model.score(docs).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 3 and all(
        row.predicted == (1 >= row.score >= 0.7) for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (1, 2, 3, -(2**62))} == {0}
    filtered = model.drop_toxic(docs)
    assert filtered.dtypes == docs.dtypes and Counter(
        row[:2] for row in filtered.collect()
    ) == Counter(EDGE_CASE_ROWS)
    assert model.score(corpus([])).isEmpty()


@pytest.mark.parametrize("marks", [[], [(4, 1), (5, 1)], [(3, 1), (4, 0)]])
def test_scores_are_zero_when_either_class_has_no_training_words(corpus, table, marks):
    docs = corpus(EDGE_CASE_ROWS)
    assert {
        row.score
        for row in ToxicityModel.fit(docs, table(marks, LABEL_SCHEMA))
        .score(docs)
        .collect()
    } == {0}


def test_conflicting_labels_yield_neutral_score(corpus, table):
    docs = corpus([(1, "same"), (2, "same")])
    scores = (
        ToxicityModel.fit(docs, table([(1, 0), (2, 1)], LABEL_SCHEMA))
        .score(docs)
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([0.5, 0.5])


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        jobs.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.75 and positive_rate_by_label[0] < 0.02
