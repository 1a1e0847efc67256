"""Deduplication of raw observations, and lag-based metrics for ordered series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, when

from tabulark.frames import all_of, col, cols
from tabulark.functions.numeric import sum_columns, row_stddev
from tabulark.functions.windows import simple_return
from tabulark.operators.ordered import CleaningFn, OrderedGroups


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version: str, values: Sequence[str]
) -> DataFrame:
    """Return the highest ``version`` for each key, along with that row's ``values``.

    Rows with the same key and version must be duplicates. Uses an aggregate rather than a window, so skewed keys
    are partially aggregated before the shuffle.
    """
    latest = [max_by(col(name), col(version)).alias(name) for name in values]
    return df.groupBy(cols(keys)).agg(F.max(col(version)).alias(version), *latest)


def add_price_metrics(
    df: DataFrame,
    price: str,
    by: Sequence[str],
    order: Sequence[str],
    mean_rows: int = 5,
    volatility_rows: int = 3,
    cleaning: CleaningFn | None = None,
) -> DataFrame:
    """Add ``row_no``, ``difference``, ``simple_return``, ``trailing_mean`` and ``volatility`` to series of any length.

    The mean covers ``mean_rows`` prices, and the volatility is the sample standard deviation of ``volatility_rows``
    returns. Rows with a null price are kept, and the null propagates to every metric that depends on it. For
    ``cleaning``, see :meth:`OrderedGroups.of`.
    """
    max_lag = max(mean_rows - 1, volatility_rows)
    series = (
        OrderedGroups.of(df, by, order, cleaning)
        .numbered("row_no")
        .lagged([price], max_lag, "_price_{step}")
    )
    prices = [col(price), *[F.col(f"_price_{lag}") for lag in range(1, max_lag + 1)]]
    returns = {
        f"_return_{lag}": simple_return(prices[lag], prices[lag + 1])
        for lag in range(volatility_rows)
    }
    has_all_returns = all_of(value.isNotNull() for value in cols(returns))
    with_returns = series.frame().withColumns(returns)
    return with_returns.select(
        *cols(df.columns),
        "row_no",
        (prices[0] - prices[1]).alias("difference"),
        F.col("_return_0").alias("simple_return"),
        (sum_columns(prices[:mean_rows]) / mean_rows).alias("trailing_mean"),
        when(has_all_returns, row_stddev(cols(returns))).alias("volatility"),
    )
