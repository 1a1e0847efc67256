"""Tests that splitting groups into blocks never changes the result."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tabulark.frames import col
from tabulark.operators.ordered import BLOCK_COL, BLOCK_ROWS_SETTING, OrderedGroups
from tests.support import collect_pandas

SCHEMA = "series STRING, `day.no` BIGINT, `Vol.` DOUBLE"


@pytest.fixture
def series():
    rng = np.random.default_rng(0)
    keys = ["hot"] * 200 + ["short"] * 3 + ["single"] + [None] * 40
    values = np.where(
        rng.random(len(keys)) < 0.2, np.nan, rng.normal(100, 5, len(keys))
    )
    values[50:120] = np.nan
    return pd.DataFrame(
        {"series": keys, "day.no": np.arange(len(keys)) * 2**33, "Vol.": values}
    )


@pytest.fixture
def shuffled(table, series):
    pdf = series.sample(frac=1, random_state=0).astype(object)
    return table(pdf.where(pdf.notna(), None).values.tolist(), SCHEMA)


@pytest.fixture(params=[1, 9, 1000])
def any_block_size(spark, request):
    spark.conf.set(BLOCK_ROWS_SETTING, str(request.param))
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_window_operations_match_pandas(shuffled, series, any_block_size):
    value_col = col("Vol.")
    groups = (
        OrderedGroups.of(shuffled, ["series"], ["day.no"])
        .numbered("place")
        .summed(running={"so_far": value_col}, total={"in_all": value_col})
        .lagged(["Vol."], 3)
        .filled({"forward": value_col})
        .filled({"backward": value_col}, backward=True)
    )
    pandas_groups = series.groupby("series", dropna=False)["Vol."]
    expected = {
        "place": pandas_groups.cumcount(),
        "so_far": pandas_groups.transform(lambda values: values.fillna(0).cumsum()),
        "in_all": pandas_groups.transform("sum"),
        **{f"Vol._t{lag}": pandas_groups.shift(lag) for lag in (1, 2, 3)},
        "forward": pandas_groups.ffill(),
        "backward": pandas_groups.bfill(),
    }
    pd.testing.assert_frame_equal(
        collect_pandas(groups.frame(), "day.no"), series.assign(**expected), rtol=1e-12
    )


def test_row_numbering_without_group_keys(shuffled, series, any_block_size):
    numbered_df = (
        OrderedGroups.of(shuffled, [], ["day.no"]).numbered("id", start=2**40).frame()
    )
    assert collect_pandas(numbered_df, "day.no")["id"].tolist() == list(
        range(2**40, 2**40 + len(series))
    )


def test_lags_span_blocks_emptied_by_filtering(shuffled, series, tiny_blocks):
    groups = OrderedGroups.of(
        shuffled, ["series"], ["day.no"], lambda df: df.where(col("Vol.").isNotNull())
    )
    lagged_df = groups.lagged(["Vol."], 2).frame()
    expected = (
        series.dropna(subset="Vol.").groupby("series", dropna=False)["Vol."].shift(2)
    )
    np.testing.assert_array_equal(
        collect_pandas(lagged_df, "day.no")["Vol._t2"], expected
    )


def test_only_skewed_group_is_split_into_blocks(spark):
    df = spark.range(300_000).withColumn(
        "key", when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    )
    blocks = collect_pandas(
        OrderedGroups.of(df, ["key"], ["id"]).blocks().groupBy("key", BLOCK_COL).count()
    )
    assert blocks["count"].max() < 15_000
    assert blocks[blocks.key >= 0].key.is_unique
