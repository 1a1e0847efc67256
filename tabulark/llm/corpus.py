"""DataFrame transformations shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from tabulark.frames import collect_bounded, alias_columns, repartition_if_small
from tabulark.functions.text import recode
from tabulark.operators.joins import hint_build_side
from tabulark.storage import stage

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    Text columns fill the default 64 MB batch, which is then held in several copies outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols``, repartitioning small inputs for costly per-row work."""
    use_small_batches(docs.sparkSession)
    text = sanitize_text("text").alias("text")
    return repartition_if_small(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text, *alias_columns(extra_cols)
        )
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII strings use Spark's much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a composite key of id and text hash, which identifies documents even with null or duplicate ids.

    Rows with the same key are treated as duplicate rows of one document.
    """
    text_hash = xxhash64(coalesce(text_column, lit("")))
    return struct(col(id_column).cast("long").alias("id"), text_hash.alias("text_hash"))


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    **aggregations: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add group-level aggregates to each row of a materialized DataFrame with a ``document`` key column.

    Each aggregation pairs a function that can merge its own partial results (sum, min or max) with its input column.
    Groups are salted into as many buckets as there are shuffle partitions, so skewed groups spread evenly over tasks.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64("document"), lit(n_salts)))
    salted_keys = [*group_cols, "_salt"]
    partial_aggs = salted.groupBy(salted_keys).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    final_aggs = {
        name: agg_fn(col(name)).over(Window.partitionBy(*group_cols))
        for name, (agg_fn, _) in aggregations.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), salted_keys).drop("_salt")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` keys in ``rejected``, preserving all columns."""
    return _join_on_document_key(
        docs, stage(rejected.select("document").distinct()), "left_anti"
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep one row per ``document`` that ``decisions`` marks as ``kept``, regardless of its ``repeats`` count."""
    affected = stage(
        decisions.where(~col("kept") | (col("repeats") > 1)).select("document", "kept")
    )
    unaffected = _join_on_document_key(docs, affected, "left_anti")
    duplicate_keys = affected.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    duplicates = _join_on_document_key(docs, duplicate_keys, "left_semi").select(
        document_key().alias("document"), struct("*").alias("row")
    )
    return unaffected.union(
        duplicates.groupBy("document")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_labels: int, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated texts to train a classifier, up to ``max_rows`` texts and ``max_bytes`` in total per label.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either column are excluded, as are empty texts.
    Texts are deduplicated and taken in hash order, so neither partitioning nor heavily duplicated texts affect
    the sample. Returns ``label``, ``place`` (1-based rank within the label) and ``text``.
    """
    doc_sizes = docs.select(
        "doc_id",
        document_key().alias("document"),
        octet_length("text").cast("long").alias("size"),
    )
    eligible = doc_sizes.where(col("size").between(1, max_bytes)).join(
        labels.dropna(), "doc_id"
    )
    deduplicated = stage(
        eligible.groupBy("label", "document.text_hash", "size").agg(
            F.min("document.id").alias("id")
        )
    )
    label_counts = collect_bounded(
        deduplicated.groupBy("label").count(), max_labels, "different labels"
    )
    # Hashes are uniform, so the lowest fraction of the hash range yields about twice the rows needed per label.
    fractions = recode(
        col("label"),
        {label: (2 * max_rows + 100) / count for label, count in label_counts},
    )
    candidates = deduplicated.where(
        col("text_hash") / 2.0**64 + 0.5 <= fractions if label_counts else lit(False)
    ).toArrow()
    ordered = candidates.sort_by([("text_hash", "ascending"), ("size", "ascending")])
    sizes = ordered.to_pandas().groupby("label")["size"]
    ranks = sizes.cumcount().to_numpy() + 1
    is_sampled = (ranks <= max_rows) & (sizes.cumsum().to_numpy() <= max_bytes)
    sampled = docs.sparkSession.createDataFrame(
        ordered.append_column("place", pa.array(ranks)).filter(is_sampled)
    )
    texts = docs.select(
        document_key().alias("document"), sanitize_text("text").alias("text")
    ).select("document.*", "text")
    return (
        texts.join(broadcast(sampled), ["id", "text_hash"])
        .select("label", "place", "text")
        .distinct()
    )


def _join_on_document_key(
    docs: DataFrame, staged_keys: DataFrame, how: str
) -> DataFrame:
    build_side = hint_build_side(staged_keys.select("document"))
    return docs.join(build_side, document_key() == build_side["document"], how)
