"""Prepare a training corpus: drop toxic, duplicate and contaminated documents, then pack the rest into sequences.

``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last is a filter that
returns rows unchanged, with all their columns. In each stage, null text is treated as empty, rows are not dropped for
having a null id, text is never truncated, and empty input produces empty output.

Usage: ``python corpus_pipeline.py corpus training_sequences --data-dir DIR --out-dir DIR``.
"""

import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from tabulark.cli import main
from tabulark.llm.decontamination import drop_contaminated
from tabulark.llm.exact_dedup import drop_exact_duplicates
from tabulark.llm.packing import assemble_sequences, pack_documents
from tabulark.llm.simhash import drop_near_duplicates
from tabulark.llm.toxicity import ToxicityModel
from tabulark.sources.tables import read_table
from tabulark.storage import new_temp_path, scratch_space

__all__ = ["training_sequences"]

log = logging.getLogger("tabulark.llm.pipeline")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the stored labelled documents and drop rows scoring 0.7 or more, including duplicates."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 4), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents, including duplicates, that contain a benchmark item with at most one edit per ten characters."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 1,024-token sequences and return the chunks with their ids. Ties are broken by doc_id."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage and read back by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_temp_path(spark, name)
        with scratch_space():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
        if log.isEnabledFor(logging.INFO):
            log.info("Stage %s wrote %d rows to %s", name, docs.count(), stage_path)
    return docs


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and pack the corpus, returning one row of token ids per training sequence."""
    return assemble_sequences(run(spark, data_dir))


if __name__ == "__main__":
    main(subjects={"corpus": sys.modules[__name__]})
