"""Language identification by string-kernel ridge regression (Ionescu, Popescu and Cahill 2014).

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length, that two texts
share, normalised so that self-similarity is 1. N-grams are hashed into a fixed number of buckets, so the kernel matrix
for a batch of texts is a single matrix product. The regression is restricted to the span of a set of landmark texts
(Nyström approximation) and has one output per language, trained on one-hot targets.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulark.frames import broadcast_with_code, repartition_if_small
from tabulark.llm.batches import TextNormalizer, split_batches
from tabulark.llm.corpus import labelled_sample, select_texts
from tabulark.llm.nystrom import whitening_matrix
from tabulark.storage import stage

UNDETERMINED = "und"

_BUCKET_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose ``weights`` have one row per n-gram bucket and one column per language.

    The weights are the precomputed product of the landmark vectors and their coefficients. This gives the same outputs
    as evaluating the kernel against each landmark, at far lower cost.
    """

    languages: list[str]
    weights: np.ndarray
    max_gram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_gram: int = 4,
        landmarks: int = 256,
        ridge: float = 0.01,
        max_rows_per_language: int = 2_000,
        max_bytes_per_language: int = 2**25,
    ) -> Self:
        """Train on the ``text`` and ``lang`` columns of a bounded sample of whole documents per language.

        Rows with a null id, null language or empty text are ignored. ``landmarks`` is divided evenly among the
        languages, so it must be at least the number of languages. Only the landmarks and the normal equations are
        collected to the driver.
        """
        labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
        sample = stage(
            labelled_sample(
                docs, labels, landmarks, max_rows_per_language, max_bytes_per_language
            )
        )
        languages = sorted(
            row.label
            for row in sample.filter(col("place") == 1).select("label").collect()
        )
        if not languages:
            return cls(
                [UNDETERMINED], np.zeros((2**_BUCKET_BITS, 1), np.float32), max_gram
            )
        basis = _collect_landmarks(
            sample.orderBy("place", "label").limit(landmarks), max_gram
        )
        load_basis = broadcast_with_code(docs.sparkSession, basis)
        compute_partial_sums = partial(
            _normal_equations,
            load_landmarks=load_basis,
            languages=languages,
            max_gram=max_gram,
        )
        cell_sums = (
            repartition_if_small(sample)
            .mapInArrow(compute_partial_sums, "cell long, value double")
            .groupBy("cell")
            .sum("value")
            .toArrow()
        )
        gram, targets = np.hsplit(
            cell_sums.sort_by("cell")[1].to_numpy().reshape(len(basis), -1),
            [len(basis)],
        )

        buckets, vectors = _unit_vectors(basis)
        whitening = whitening_matrix(vectors @ vectors.T)
        solution = np.linalg.solve(
            whitening.T @ gram @ whitening + ridge * np.eye(whitening.shape[1]),
            whitening.T @ targets,
        )
        weights = np.zeros((2**_BUCKET_BITS, len(languages)), np.float32)
        weights[buckets] = vectors.T @ (whitening @ solution).astype(np.float32)
        return cls(languages, weights, max_gram)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

        ``score`` is the predicted language's fraction of the summed positive outputs. Texts without letters get ``und``
        with score 0, as do all texts if the training set was empty. Ties are broken alphabetically. Null ids are
        preserved, and duplicate rows each get a prediction.
        """
        load_weights = broadcast_with_code(docs.sparkSession, self.weights)
        predict = partial(
            _predict,
            load_weights=load_weights,
            languages=self.languages,
            max_gram=self.max_gram,
        )
        return select_texts(docs).mapInArrow(
            predict, "doc_id long, lang_pred string, score double"
        )


def ngram_presence(codes: np.ndarray, bounds: np.ndarray, max_gram: int) -> np.ndarray:
    """Return a boolean matrix of the n-gram buckets present in each normalised text. Texts without letters have none."""
    presence = np.zeros((len(bounds) - 1, 2**_BUCKET_BITS), bool)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for offset in range(min(max_gram, len(codes))):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[offset:]) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        for row, (start, end) in zip(presence, pairwise(bounds.tolist())):
            if end - start > max(offset, 1):
                row[buckets[start : end - offset]] = True
    return presence


def _norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(
        [[max(np.count_nonzero(row), 1)] for row in presence], dtype=np.float32
    )


def _with_ngram_presence(
    batches: Iterator[pa.RecordBatch], max_gram: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    normalizer = TextNormalizer(digits=False)
    for batch in split_batches(batches, max_bytes=2**19, max_rows=_TEXTS_PER_BATCH):
        yield batch, ngram_presence(*normalizer(batch["text"]), max_gram)


def _collect_landmarks(landmark_docs: DataFrame, max_gram: int) -> np.ndarray:
    """Collect the landmarks as bit-packed presence vectors, whose size is independent of text length."""

    def pack_presence_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, presence in _with_ngram_presence(batches, max_gram):
            yield pa.record_batch(
                {"bits": [row.tobytes() for row in np.packbits(presence, axis=1)]}
            )

    rows = sorted(
        row.bits
        for row in landmark_docs.mapInArrow(pack_presence_bits, "bits binary").collect()
    )
    return np.stack([np.frombuffer(row, np.uint8) for row in rows])


def _unit_vectors(landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets present in any landmark, and the landmarks as unit vectors over those buckets."""
    presence = np.unpackbits(landmarks, axis=1)
    buckets = np.flatnonzero(presence.any(axis=0))
    return buckets, presence.take(buckets, axis=1) / _norms(presence)


def _normal_equations(
    batches: Iterator[pa.RecordBatch],
    load_landmarks: Callable[[], np.ndarray],
    languages: list[str],
    max_gram: int,
) -> Iterator[pa.RecordBatch]:
    """Accumulate a partition's ``K.T @ K`` and ``K.T @ Y``, for text-landmark kernel ``K`` and one-hot targets ``Y``."""
    buckets, vectors = _unit_vectors(load_landmarks())
    sums = np.zeros((len(vectors), len(vectors) + len(languages)))
    for batch, presence in _with_ngram_presence(batches, max_gram):
        kernel = (
            presence.take(buckets, axis=1).astype(np.float32)
            @ vectors.T
            / _norms(presence)
        ).astype(float)
        targets = np.eye(len(languages))[
            pc.index_in(batch["label"], value_set=pa.array(languages)).to_numpy()
        ]
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _predict(
    batches: Iterator[pa.RecordBatch],
    load_weights: Callable[[], np.ndarray],
    languages: list[str],
    max_gram: int,
) -> Iterator[pa.RecordBatch]:
    weights = load_weights()
    labels = pa.array([*languages, UNDETERMINED])
    for batch, presence in _with_ngram_presence(batches, max_gram):
        # Skip normalisation: a text's norm scales all its outputs equally, so it affects neither argmax nor score.
        outputs = (presence.astype(np.float32) @ weights).astype(float)
        label_indices = np.where(
            presence.any(axis=1), outputs.argmax(axis=1), len(labels) - 1
        )
        positive_outputs = outputs.clip(min=0)
        scores = positive_outputs.max(axis=1) / np.maximum(
            positive_outputs.sum(axis=1), np.finfo(float).tiny
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(label_indices),
                "score": scores,
            }
        )
