"""Jobs that run the corpus operators on stored tables. Each takes a Spark session and the data directory.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``toxic``; ``benchmark`` has
``item_id`` and ``text``; ``pages`` has ``page_id``, ``url`` and ``html``. Jobs that train on these tables hold out one
fold of the ids and flag it in their output, so that the model can be evaluated on unseen data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, explode, lit, lower, lpad, sequence, sha2

from tabulark.llm import (
    class_model,
    decontamination,
    exact_dedup,
    main_text,
    packing,
    simhash,
    token_counts,
)
from tabulark.llm.corpus import document_key, lower_ascii, select_texts
from tabulark.llm.language import LanguageModel
from tabulark.llm.toxicity import ToxicityModel
from tabulark.llm.warc_reader import read_archives
from tabulark.llm.warc_writer import archived_pages, write_archives
from tabulark.sources.tables import read_table
from tabulark.storage import new_temp_path

__all__ = [
    "archive_round_trip",
    "benchmark_matches",
    "class_model_scores",
    "copy_groups",
    "curve_packing",
    "language_predictions",
    "line_token_counts",
    "page_texts",
    "simhash_groups",
    "toxicity_scores",
]

# DuckDB reference queries for ``archive_round_trip`` and ``copy_groups``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN last_id END AS refers_to
FROM payloads
"""
DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity under a class trigram model of the corpus."""
    scores = class_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in the documents, allowing up to one edit per ten characters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_matches(docs, benchmark).drop("document")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    groups = _explode_duplicates(
        simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document line. A token that spans lines is assigned to the line it overlaps most."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        token_counts.line_sections(),
        "majority",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files in a new directory, read them back, and return each page's record metadata."""
    archive_dir = archive_dir or new_temp_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return archived_pages(read_archives(spark, archive_dir)).drop("url", "html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using a decision tree trained on the library's labelled examples."""
    tree = main_text.BlockTree.fit(
        main_text.labelled_blocks(main_text.example_pages(spark))
    )
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"), tree)


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact deduplication decision and text digest, ignoring ASCII case."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(lower_ascii(col("text")), 256).alias("text_sha256")
    digests = (
        select_texts(docs).select(document_key().alias("document"), digest).distinct()
    )
    groups = _explode_duplicates(
        exact_dedup.exact_duplicates(docs).join(digests, "document")
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _explode_duplicates(decisions: DataFrame) -> DataFrame:
    """Explode each document back to its input row count, marking at most the first row as kept."""
    exploded = decisions.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded.withColumn("kept", col("kept") & (col("repeat") == 1))
