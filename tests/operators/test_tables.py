from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id, when

from tabulark.frames import col, collect_bounded
from tabulark.operators import (
    cleaning,
    metrics,
    panel,
    quantiles,
    ranking,
    reshape,
    splits,
    summaries,
)
from tabulark.operators.joins import join_group_stats
from tests.support import collect_pandas, collect_rows

GROUPED_SCHEMA = "`the.group` STRING, `the.value` DOUBLE"


def test_quantiles_match_numpy_with_ties_and_skewed_group(table, tiny_blocks):
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.normal(size=301).round(1),
        "even": np.array([1.0, 2, 3, 4]),
        "one": np.array([7.1]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("one", None),
        (None, 1.0),
    ]
    probabilities = {"least": 0, "tenth": 0.1, "median": 0.5, "most": 1}
    result = quantiles.exact_quantiles(
        table(rows, GROUPED_SCHEMA), "the.value", probabilities, ["the.group"]
    ).collect()
    assert {row[0]: row[1:] for row in result} == {
        name: pytest.approx(
            (
                len(values),
                *np.quantile(values, list(probabilities.values())),
                sum(values < np.median(values)),
            )
        )
        for name, values in groups.items()
    }


def test_medians_and_modes_handle_all_null_columns(table):
    df = table(
        [(1, None, "b", None), (4, None, "a", None)],
        "x INT, y DOUBLE, s STRING, t STRING",
    )
    assert quantiles.exact_medians(df, ["x", "y"]) == {"x": 2.5, "y": None}
    assert cleaning.modes(df, ["s", "t"]) == {"s": "a", "t": None}


@pytest.mark.parametrize(
    ("ties_high", "expected"),
    [(False, [False, False, True]), (True, [False, True, True])],
)
def test_median_split_assigns_ties_to_configured_side(table, ties_high, expected):
    df = table([("a", 1.0), ("a", 2.0), ("a", 3.0)], GROUPED_SCHEMA)
    split_df = quantiles.median_split(
        df, "the.value", "high", ties_high, by=["the.group"]
    )
    assert collect_pandas(split_df, "the.value").high.tolist() == expected


def test_histogram_matches_numpy_on_bin_edges_and_constant_values(table):
    groups = {"tenths": np.arange(3, 98) / 10, "constant": np.array([4.0, 4.0])}
    df = table(
        [(name, value) for name, values in groups.items() for value in values],
        GROUPED_SCHEMA,
    )
    result = collect_pandas(
        summaries.histogram(df, "the.value", by=["the.group"]), "bin_no"
    )
    for name, bins in result.groupby("the.group"):
        counts, edges = np.histogram(groups[name], 20)
        assert (bins.n.tolist(), bins.lower_edge.tolist()) == (
            counts.tolist(),
            edges[:-1].tolist(),
        )


@pytest.mark.parametrize(
    ("close_last", "last"), [(False, ("5-10", 0, None)), (True, ("5-10", 1, 100.0))]
)
def test_rate_by_band_keeps_empty_bands_and_optionally_includes_upper_bound(
    table, close_last, last
):
    df = table(
        [(0.0, 1), (4.9, 0), (1.0, None), (10.0, 1), (-1.0, 1)],
        "score DOUBLE, flag INT",
    )
    rates_df = summaries.rate_by_band(df, "score", [0, 5, 10], "flag", close_last)
    assert collect_rows(rates_df, "band") == [("0-5", 3, 50.0), last]


def test_distinct_estimate_depends_only_on_the_set_of_keys(spark):
    keys_df = spark.range(0, 5000, numPartitions=1)
    variants = [
        keys_df,
        keys_df.union(keys_df).repartition(7),
        keys_df.orderBy(desc("id")),
    ]
    [estimate] = {
        df.agg(summaries.estimate_distinct_count(F.col("id"))).first()[0]
        for df in variants
    }
    assert estimate == pytest.approx(5000, rel=0.03)


def test_top_k_breaks_ties_and_sorts_nulls_last(table):
    scores = [
        (1, "a", None),
        (2, "a", 5.0),
        (3, "a", 5.0),
        (4, "b", 9.0),
        (5, "a", 1.0),
    ]
    df = table(scores, "id INT, g STRING, x DOUBLE")

    def collect_top_k(**options):
        return collect_rows(
            ranking.top_k(df, F.col("x"), tiebreak=["id"], **options).select(
                "place", "id"
            ),
            "place",
            "id",
        )

    assert collect_top_k(k=3) == [(1, 4), (2, 2), (3, 3)]
    assert collect_top_k(k=9, largest=False) == [(1, 5), (2, 2), (3, 3), (4, 4), (5, 1)]
    assert collect_top_k(k=1, by=["g"]) == [(1, 2), (1, 4)]


def test_first_row_per_group(table):
    df = table([("a", 2), ("a", 1), ("b", 3)], "key STRING, id INT")
    assert collect_rows(ranking.first_row_per_group(df, ["key"], ["id"]), "key") == [
        ("a", 1),
        ("b", 3),
    ]


def test_union_and_conform_to_schema_match_columns_by_name(table):
    union_df = reshape.union_by_name(
        [
            table([(1, "x")], "a INT, b STRING"),
            table([("y", 2, 0.5)], "b STRING, a INT, c DOUBLE"),
        ]
    )
    assert collect_rows(
        reshape.conform_to_schema(union_df, "a BIGINT, c DOUBLE, d STRING"), "a"
    ) == [(1, None, None), (2, 0.5, None)]
    assert reshape.find_matching_columns(union_df, numeric=True) == ["a", "c"]


def test_value_added_has_zero_mean_and_ignores_null_group_keys(table):
    df = table(
        [("a", 1.0, 2.0), ("a", 1.0, 5.0), ("b", 3.0, 9.0), (None, 0.0, 1.0)],
        "g STRING, x DOUBLE, y DOUBLE",
    )
    assert sorted(
        collect_pandas(panel.value_added(df, "x", "y", ["g"])).value_added
    ) == [-1.5, 0, 1.5]


def test_collect_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
    with pytest.raises(ValueError, match="without group keys"):
        join_group_stats(spark.range(1), spark.range(2).toDF("other"))


def test_join_distributes_hot_key_when_stats_are_too_large_to_broadcast(
    spark, tiny_blocks
):
    key = when(F.col("id") % 3 == 0, -1).when(F.col("id") > 1, F.col("id") % 5000)
    df = spark.range(60_000).withColumn("key", key)
    joined_df = join_group_stats(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    result = collect_pandas(joined_df, "id")
    np.testing.assert_array_equal(
        result["count"], result.groupby("key").id.transform("size")
    )
    assert len(result) == 60_000 and result.task[result.key == -1].nunique() > 1


def test_stratified_split_has_exact_quotas_under_any_partitioning(table, tiny_blocks):
    labels = ["a"] * 12 + ["b"] * 7 + ["c"] * 7 + ["rare"] + [None]
    df = table(list(enumerate(labels)), "id BIGINT, label STRING")
    first, second = (
        collect_pandas(
            splits.random_split(input_df, "id", Fraction(1, 5), ["label"]), "id"
        )
        for input_df in (df, df.orderBy(desc("id")).repartition(5))
    )
    assert first.equals(second)
    assert first[first.split == "test"].label.value_counts().to_dict() == {
        "a": 3,
        "b": 2,
        "c": 1,
    }
    assert first.groupby("label").n_test.max().to_dict() == {
        "a": 3,
        "b": 2,
        "c": 1,
        "rare": 0,
    }


def test_random_split_is_exact_with_large_buckets_and_uncorrelated_with_key(spark):
    test_df = splits.random_split(spark.range(400_001), "id", Fraction(3, 10)).where(
        "split = 'test'"
    )
    n_test, lower_half_fraction, even_fraction = test_df.selectExpr(
        "count(*)", "avg(int(id < 200000))", "avg(1 - id % 2)"
    ).first()
    assert n_test == 120_001
    assert (lower_half_fraction, even_fraction) == pytest.approx((0.5, 0.5), abs=0.01)


def test_roc_auc_counts_tied_pairs_as_half(table, tiny_blocks):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 300)
    scores = (labels + rng.normal(size=300)).round(1)
    rows = [("both", int(label), score) for label, score in zip(labels, scores)] + [
        ("one", 1, 0.5),
        ("one", 2, 0.1),
    ]
    auc_df = metrics.roc_auc(
        table(rows, "g STRING, y INT, s DOUBLE"), "y", "s", ["g"]
    ).select("g", "auc")
    pairwise_auc = (
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )
    assert collect_rows(auc_df, "g") == [
        ("both", pytest.approx(pairwise_auc)),
        ("one", None),
    ]


def test_classification_report_scores_unpredicted_class_as_zero(table):
    predictions_df = table(
        [("m", 0, 0), ("m", 0, 0), ("m", 0, 0), ("m", 1, 0), ("m", 1, None)],
        "model STRING, y INT, p INT",
    )
    counts_df = metrics.count_outcomes(predictions_df, "y", "p", ["model"])
    matrix_df = metrics.confusion_matrix(counts_df, ["model"]).select(
        "actual", "predicted", "n"
    )
    assert collect_rows(matrix_df, "actual", "predicted") == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]
    assert collect_rows(
        metrics.classification_report(counts_df, ["model"]).drop("model"),
        "kind",
        "class_name",
    ) == [
        ("class", "0", 3, 0.75, 1.0, 6 / 7, 0.75),
        ("class", "1", 1, 0.0, 0.0, 0.0, 0.75),
        ("macro", "all", 4, 0.375, 0.5, 3 / 7, 0.75),
        ("weighted", "all", 4, 0.5625, 0.75, pytest.approx(9 / 14), 0.75),
    ]
