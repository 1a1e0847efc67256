import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabulark.llm import jobs
from tabulark.llm.class_model import ClassModel, score_documents
from tabulark.llm.exchange import count_class_bigrams, cluster_words
from tabulark.llm.word_classes import (
    DISCOUNT,
    END_TOKEN,
    END_CLASS,
    UNKNOWN_CLASS,
    WordClasses,
)
from tests.llm.conftest import EDGE_CASE_ROWS

WORD_CLASSES = [
    [f"{kind}{i}" for i in range(size)]
    for kind, size in (("the", 4), ("noun", 30), ("verb", 12))
]


def tokenize(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [
        END_TOKEN
    ]


def generate_sentences(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(words, [1 / (1 + n) for n in range(len(words))])[0]
        for words in WORD_CLASSES * 5
    )


def class_log_likelihood(word_bigrams, classes, n_classes):
    counts = count_class_bigrams(word_bigrams, classes, n_classes)
    return sum(n * math.log(n) for n in counts.flat if n) - 2 * sum(
        n * math.log(n) for n in counts.sum(axis=0) if n
    )


def test_exchange_clustering_converges_to_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.5, 3000) % 25
    bigrams = (
        np.bincount(np.roll(tokens, 1) * 25 + tokens, minlength=625)
        .reshape(25, 25)
        .astype(float)
    )
    classes = cluster_words(bigrams, 6, 2, max_sweeps=100)
    best = class_log_likelihood(bigrams, classes, 6)
    assert classes[:2].tolist() == [0, 1] and classes[2:].min() == 2
    assert best > class_log_likelihood(
        bigrams, cluster_words(bigrams, 6, 2, max_sweeps=0), 6
    )
    for word_id in range(2, 25):
        for class_id in range(2, 6):
            assert (
                class_log_likelihood(
                    bigrams, np.where(np.arange(25) == word_id, class_id, classes), 6
                )
                <= best + 1e-5
            )


def test_model_recovers_word_classes_and_normalizes_probabilities(
    corpus, small_batches
):
    texts = [generate_sentences(seed) for seed in range(300)]
    classes = WordClasses.learn(corpus(enumerate(texts)), word_classes=3, core_words=20)
    vocab = {
        word: (count, class_id)
        for word, count, class_id in classes.vocabulary.collect()
    }
    assert {word: count for word, (count, _) in vocab.items()} == Counter(
        w for text in texts for w in tokenize(text)
    )
    assert sorted(
        tuple({vocab[word][1] for word in words}) for words in WORD_CLASSES
    ) == [(2,), (3,), (4,)]

    model = ClassModel.fit(
        classes, classes.encode(corpus(enumerate(texts)), frequent_words=5)
    )
    known_mass = sum(
        10 ** model.log_steps[..., class_id] * (count - DISCOUNT)
        for count, class_id in vocab.values()
    )
    np.testing.assert_allclose(
        known_mass + 10 ** model.log_steps[..., UNKNOWN_CLASS], 1
    )

    def reference_score(text):
        history, log_prob = (END_CLASS, END_CLASS), 0
        for word in tokenize(text):
            count, class_id = vocab.get(word, (1 + DISCOUNT, UNKNOWN_CLASS))
            log_prob += model.log_steps[*history, class_id] + math.log10(
                count - DISCOUNT
            )
            history = (history[1], class_id)
        return log_prob

    test_texts = ["the1 noun28 verb9", "verb9 noun28 the1", "the1 unheard verb9", ""]
    for frequent_words in (0, 5, 1000):
        scored = model.score(
            classes.encode(corpus(enumerate(test_texts)), frequent_words)
        )
        assert [row.score for row in sorted(scored.collect())] == pytest.approx(
            [reference_score(text) for text in test_texts]
        )
    assert reference_score(test_texts[0]) > reference_score(test_texts[1]) + 3


def test_token_counts_and_base_scores_for_edge_case_rows(corpus):
    rows = [*EDGE_CASE_ROWS, (9, "one unseen word")]
    counts = Counter(
        word for doc_id, text in rows if doc_id not in (3, 9) for word in tokenize(text)
    )
    n_tokens, expected = counts.total(), []
    for doc_id, text in rows:
        words = tokenize(text)
        base_score = sum(
            math.log10((counts[word] + 1) / (n_tokens + len(counts) + 1))
            for word in words
        )
        expected.append(
            (
                doc_id,
                doc_id in (3, 9),
                len(words),
                sum(word in counts for word in words),
                n_tokens,
                base_score,
            )
        )
    scores = score_documents(corpus(rows), col("doc_id").isin(3, 9)).collect()
    actual = [
        (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
        for r in scores
    ]
    assert sorted(actual, key=str) == [
        (*row[:5], pytest.approx(row[5])) for row in sorted(expected, key=str)
    ]
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scores)


def test_handles_empty_training_set_and_empty_input(corpus):
    (row,) = score_documents(corpus([(1, "some words")]), lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )
    assert score_documents(corpus([]), lit(False)).isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = jobs.class_model_scores(spark, medium_dir).filter("held_out")
    n_docs, score, base_score = held_out.agg(
        F.count("*"), F.sum("score"), F.sum("base_score")
    ).first()
    assert 100 < n_docs < 190 and base_score < score < 0
