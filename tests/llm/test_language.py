import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tabulark.llm import jobs
from tabulark.llm.batches import TextNormalizer
from tabulark.llm.corpus import labelled_sample
from tabulark.llm.language import LanguageModel, ngram_presence
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ba de fi go", "bb": "ab ed if og", "cc": "жу да не ба"}


def make_examples(seeds, n_words=25):
    texts = [
        (generate_text(seed, n_words, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def unit_vectors(texts):
    features = ngram_presence(*TextNormalizer(digits=False)(pa.array(texts)), 4)
    return features / np.sqrt(features.sum(axis=1, keepdims=True))


def test_kernel_counts_shared_distinct_ngrams():
    texts = ["abab cab", "Cab, ab!", "ж"]
    padded = [" abab cab ", " cab ab ", " ж "]
    ngrams = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams] for a in ngrams]
    np.testing.assert_allclose(unit_vectors(texts) @ unit_vectors(texts).T, expected)


def test_fit_matches_exact_kernel_ridge_when_all_texts_are_landmarks(corpus):
    rows = make_examples(range(6))
    model = LanguageModel.fit(corpus(rows, SCHEMA), ridge=0.1)
    x_train = unit_vectors([row[1] for row in rows])
    x_test = unit_vectors([row[1] for row in make_examples([50, 51], 4)])
    y_train = [[lang == row[2] for lang in model.languages] for row in rows]
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.1 * np.eye(len(rows)), y_train)
    )
    np.testing.assert_allclose(x_test @ model.weights, expected, atol=1e-4)


def test_handles_edge_case_rows(corpus):
    invalid_rows = [
        (100, None, "aa"),
        (101, "", "dd"),
        (102, "ba de", None),
        (None, "ba de", "ee"),
    ]
    model = LanguageModel.fit(
        corpus(make_examples(range(20)) * 2 + invalid_rows, SCHEMA), landmarks=12
    )
    assert model.languages == ["aa", "bb", "cc"]
    numeric_prefix_row = (50, "123 " * 100_000 + generate_text(77, 5, SYLLABLES["bb"]))
    result = model.predict(corpus([*EDGE_CASE_ROWS, numeric_prefix_row])).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in result
    )
    assert {(row.doc_id, row.score) for row in result if row.lang_pred == "und"} == {
        (doc_id, 0) for doc_id in (1, 2, 3, None, -(2**62))
    }
    assert [row.lang_pred for row in result if row.doc_id == 50] == ["bb"]


def test_handles_empty_training_set_and_empty_input(corpus):
    model = LanguageModel.fit(corpus([], SCHEMA))
    assert model.predict(corpus([(1, "words")])).collect() == [(1, "und", 0)]
    assert model.predict(corpus([])).isEmpty()


@pytest.mark.parametrize("max_rows, max_bytes, drawn", [(5, 10**6, 5), (50, 70, 7)])
def test_sample_respects_limits_regardless_of_partitioning(
    corpus, table, max_rows, max_bytes, drawn
):
    docs = corpus([(doc_id, f"text {doc_id:05}") for doc_id in range(900)])
    labels = table(
        [(doc_id, int(doc_id < 3)) for doc_id in range(900)], "doc_id long, label int"
    )
    samples = [
        labelled_sample(docs.repartition(n), labels, 2, max_rows, max_bytes)
        for n in (1, 7)
    ]
    first, second = (sorted(sample.collect()) for sample in samples)
    assert first == second and [row.label for row in first] == [0] * drawn + [1] * 3


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = (
        jobs.language_predictions(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
