"""Incrementally update the latest RSI and MACD of each series from a quote stream.

The state of a series holds its latest day, which later quotes may still correct, and its moving averages before that
day. In-order quotes advance the state without reading history. A late quote invalidates all subsequent averages, so
daily prices are also stored, and only series with late data are recomputed from them. The price table is compacted as
parts accumulate, which drops superseded prices and limits the number of files a recomputation reads.

State and prices are kept in tables rather than Spark's state store. This lets a batch be reduced to one row per series
and day before any shuffle, whereas a stateful operator would send all quotes for a hot key through one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit
from pyspark.sql.streaming import StreamingQuery

from tabulark.operators.joins import hint_build_side
from tabulark.operators.reshape import union_by_name
from tabulark.operators.smoothing import MOMENTUM_STATE, momentum
from tabulark.plans.market.inputs import (
    DAY_ORDER,
    QUOTE_SCHEMA,
    SERIES_KEY,
    daily_window,
    get_latest_daily_quotes,
)
from tabulark.sources.growing_table import TieredTable
from tabulark.sources.keyed_table import KeyedTable
from tabulark.storage import scratch_space, stage
from tabulark.streaming.arrivals import FileStreamSource

_DAY_SCHEMA = "series_id BIGINT, trade_date DATE, quote_id BIGINT, last_price DOUBLE"
_STATE_SCHEMA = (
    "series_id BIGINT, n_days BIGINT, trade_date DATE, last_price DOUBLE, rsi DOUBLE, macd DOUBLE, macd_signal DOUBLE, "
    f"quote_id BIGINT, before {MOMENTUM_STATE}"
)
_SMALL_BATCH_MAX_SERIES = 200


def start_indicator_stream(
    spark: SparkSession, source: FileStreamSource, state_dir: str
) -> StreamingQuery:
    """Upsert each micro-batch of quotes into ``state_dir``; read the result with :func:`read_current_indicators`."""
    quotes = source.read(spark, QUOTE_SCHEMA)
    return source.start(
        quotes.writeStream.foreachBatch(
            lambda batch, _batch_id: upsert_quotes(batch, state_dir)
        )
    )


def upsert_quotes(quotes: DataFrame, state_dir: str) -> None:
    """Store a batch's daily prices and update the state of the affected series.

    Only the highest quote id per series and day is kept, so the upsert is idempotent and independent of batch order.
    """
    price_table = _get_price_table(quotes.sparkSession, state_dir)
    state_table = _get_state_table(quotes.sparkSession, state_dir)
    daily_prices = price_table.append(quotes)
    affected_series = daily_prices.groupBy(SERIES_KEY).agg(
        F.min("trade_date").alias("first_date")
    )

    def merge_state(current_state: DataFrame | None) -> DataFrame:
        if current_state is None:
            return _compute_next_state(
                daily_prices.withColumn("before", lit(None).cast(MOMENTUM_STATE))
            )
        matched_state = stage(current_state.join(affected_series, SERIES_KEY))
        is_late = col("first_date") < col("trade_date")
        late_keys = matched_state.filter(is_late).select(SERIES_KEY)
        in_order_state = matched_state.filter(~is_late)
        price_dfs = [daily_prices, in_order_state.select(daily_prices.columns)]
        if late_ids := [
            row.series_id for row in late_keys.take(_SMALL_BATCH_MAX_SERIES + 1)
        ]:
            # For a few series, predicate pushdown skips most of each sorted file. Otherwise use a semi join.
            history = price_table.read()
            use_filter = len(late_ids) <= _SMALL_BATCH_MAX_SERIES
            late_filter = col("series_id").isin(late_ids)
            price_dfs.append(
                history.filter(late_filter)
                if use_filter
                else history.join(hint_build_side(late_keys), SERIES_KEY, "semi")
            )
        return _compute_next_state(
            get_latest_daily_quotes(union_by_name(price_dfs), "last_price").join(
                in_order_state[[*SERIES_KEY, "before"]], SERIES_KEY, "left"
            )
        )

    with scratch_space():
        state_table.update(daily_prices, merge_state)
    price_table.compact()


def read_current_indicators(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read one row per series with its day count, latest price and latest indicators."""
    return _get_state_table(spark, state_dir).read().drop("quote_id", "before")


def _get_price_table(spark: SparkSession, state_dir: str) -> TieredTable:
    def deduplicate_and_sort(quotes: DataFrame) -> DataFrame:
        return get_latest_daily_quotes(quotes, "last_price").sortWithinPartitions(
            *SERIES_KEY
        )

    return TieredTable(spark, f"{state_dir}/days", _DAY_SCHEMA, deduplicate_and_sort)


def _get_state_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_dir}/series", _STATE_SCHEMA, "series_id")


def _compute_next_state(daily_prices: DataFrame) -> DataFrame:
    """Apply each series' daily prices to the initial state in its ``before`` column and return the new state."""
    indicators = momentum(
        daily_prices.withColumn("after", col("before")),
        "last_price",
        SERIES_KEY,
        DAY_ORDER,
        state="after",
    )
    state_columns = {
        "n_days": col("after.n_rows"),
        "before": coalesce(lag("after").over(daily_window()), "before"),
        "is_latest": lead("trade_date").over(daily_window()).isNull(),
    }
    return indicators.withColumns(state_columns).filter("is_latest")
