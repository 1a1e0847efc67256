"""Ordered window operations for groups of any size.

A standard window processes each group in one task, which fails when a group contains much or all of a table. This
module splits large groups into consecutive blocks at sampled boundaries. Each block runs a standard window and gets
the state it needs from other blocks (such as row counts or last values) from a small summary table.
Sampling affects only how the work is partitioned, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    desc,
    flatten,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    reverse,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tabulark.frames import all_of, col, cols, key_hash
from tabulark.functions.arrays import search_sorted
from tabulark.functions.windows import (
    preceding_frame,
    unbounded_frame,
    cumulative_frame,
)
from tabulark.operators.joins import hint_build_side
from tabulark.storage import materialize

BLOCK_ROWS_SETTING = "spark.tabulark.blockRows"

# Bounds the sample, the list of block boundaries and the broadcast summaries, regardless of table size.
MAX_BLOCKS = 32_768
_MIN_BLOCK_ROWS = 4_000
_TARGET_BLOCK_ROWS = 2_000_000
# Blocks are hash-partitioned, so several per core are needed to balance the load.
_BLOCKS_PER_CORE = 16
_MIN_BLOCKS_TO_SPLIT = 3
_SAMPLES_PER_BLOCK = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

BLOCK_COL = "_block"
ROW_FROM_END_COL = "_from_end"

CleaningFn = Callable[[DataFrame], DataFrame]


class OrderedOperation(NamedTuple):
    """An order-dependent operation, defined in three phases.

    ``summary`` aggregates a block and may use ``ROW_FROM_END_COL``, the row number from the end of the block.
    ``carry`` combines these summaries over a window of the group's blocks into the state each block needs.
    ``finish`` adds the result columns from that carried state, which is null for groups that weren't split.
    If a window function cannot express the dependency between blocks, ``fold`` first accumulates the summaries from
    left to right, given the summary DataFrame, the summary column name and that window.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[DataFrame, Column], DataFrame]
    fold: Callable[[DataFrame, str, WindowSpec], DataFrame] | None = None


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped, ordered DataFrame. Chainable methods add columns and share one shuffle and summary table.

    Method inputs must be columns of the original DataFrame, not columns added earlier in the chain::

        OrderedGroups.of(quotes, ["series"], ["day", "id"]).numbered("row_no").lagged(["price"], 2).frame()
    """

    by: Sequence[str]
    order: Sequence[str]
    rows: DataFrame
    rows_of_cut_groups: DataFrame
    steps: tuple[OrderedOperation, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        cleaning: CleaningFn | None = None,
        n_rows: int | None = None,
        block_rows: int | None = None,
    ) -> Self:
        """Group ``df`` on ``by`` in ascending ``order``. ``df`` must return the same rows on every evaluation.

        ``order`` must be unique within a group, at least after ``cleaning``. That function may filter, cast or
        deduplicate rows but must not change their keys; passing it here avoids running it during sampling.
        Passing ``n_rows`` skips the row count. ``block_rows`` sets the rows per block, for unusually wide rows.
        """
        keys_df = df.select(cols([*by, *order]))
        clean = cleaning or (lambda input_df: input_df)
        boundaries = _compute_block_boundaries(
            keys_df,
            key_hash(by),
            keys_df.count() if n_rows is None else n_rows,
            block_rows,
        )
        all_boundaries = [
            boundary
            for group_boundaries in boundaries.values()
            for boundary in group_boundaries
        ]
        boundary_array = from_json(
            lit(f"[{','.join(all_boundaries)}]"),
            ArrayType(keys_df.schema),
            _LOSSLESS_JSON_OPTIONS,
        )
        is_split = key_hash(by).isin(list(boundaries)) if boundaries else lit(False)
        boundary_idx = search_sorted(
            boundary_array, struct(cols(keys_df.columns)), len(all_boundaries)
        )
        block_id = when(is_split, boundary_idx).otherwise(0) if by else boundary_idx
        blocks_df = clean(df).withColumn(BLOCK_COL, block_id)
        # Repartition before joining the summaries to keep them out of the shuffle.
        partitioned_df = (
            blocks_df.repartition(*cols([*by, BLOCK_COL])) if boundaries else blocks_df
        )
        return cls(
            by,
            order,
            partitioned_df,
            clean(df.filter(is_split)).withColumn(BLOCK_COL, block_id),
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame with the added columns."""
        return self.blocks().drop(BLOCK_COL)

    def blocks(self) -> DataFrame:
        """Like :meth:`frame`, but keep ``BLOCK_COL``. All rows of a block are in the same partition."""
        join_keys = [*self.by, BLOCK_COL]
        state_df = self._carried()
        join_condition = all_of(
            col(name).eqNullSafe(F.col("_key")[name]) for name in join_keys
        )
        # The block count is bounded, but string and binary lengths aren't, so measure them before broadcasting.
        has_variable_width = any(
            "string" in dtype or "binary" in dtype
            for _, dtype in state_df.drop("_key").dtypes
        )
        hinted_df = (
            hint_build_side(materialize(state_df))
            if has_variable_width
            else broadcast(state_df)
        )
        result_df = self.rows.join(hinted_df, join_condition, "left")
        for i, operation in enumerate(self.steps):
            result_df = operation.finish(result_df, F.col(f"_carried_{i}"))
        return result_df.drop(*state_df.columns)

    def window(self, backward: bool = False) -> WindowSpec:
        """Return the window over the rows of one block, in descending order if ``backward``."""
        order = [key.desc() if backward else key for key in cols(self.order)]
        return Window.partitionBy(*cols([*self.by, BLOCK_COL])).orderBy(*order)

    def then(self, operation: OrderedOperation) -> Self:
        """Append a custom operation to the chain."""
        return replace(self, steps=(*self.steps, operation))

    def numbered(self, output_col: str, start: int = 0) -> Self:
        """Add consecutive row numbers within each group, beginning at ``start``."""

        def add_row_number(df: DataFrame, row_offset: Column) -> DataFrame:
            return df.withColumn(
                output_col,
                zeroifnull(row_offset)
                + F.row_number().over(self.window())
                + (start - 1),
            )

        return self.then(
            OrderedOperation(
                F.count("*"),
                lambda count, group_window: F.sum(count).over(
                    preceding_frame(group_window)
                ),
                add_row_number,
            )
        )

    def summed(
        self,
        running: Mapping[str, Column] | None = None,
        total: Mapping[str, Column] | None = None,
    ) -> Self:
        """Add ``running`` sums through the current row and ``total`` sums per group. Nulls count as 0."""
        running = running or {}
        sums = {
            name: F.sum(value) for name, value in {**running, **(total or {})}.items()
        }

        def carry_sums(block_sums: Column, group_window: WindowSpec) -> Column:
            frames = {
                name: (
                    preceding_frame(group_window)
                    if name in running
                    else unbounded_frame(group_window)
                )
                for name in sums
            }
            return struct(
                [
                    F.sum(block_sums[name]).over(frame).alias(name)
                    for name, frame in frames.items()
                ]
            )

        def add_sums(df: DataFrame, state: Column) -> DataFrame:
            def build_sum(name: str) -> Column:
                if name in running:
                    return zeroifnull(
                        sums[name].over(cumulative_frame(self.window()))
                    ) + zeroifnull(state[name])
                return coalesce(
                    state[name], sums[name].over(unbounded_frame(self.window())), lit(0)
                )

            return df.withColumns({name: build_sum(name) for name in sums})

        return self.then(
            OrderedOperation(
                struct([value.alias(name) for name, value in sums.items()]),
                carry_sums,
                add_sums,
            )
        )

    def lagged(
        self,
        columns: Sequence[str],
        max_lag: int,
        name_template: str = "{name}_t{step}",
    ) -> Self:
        """Add lags 1 through ``max_lag`` of each column. Lags before the start of the group are null."""
        row = struct(cols(columns))
        window = self.window()
        last_rows = collect_list(
            when(
                F.col(ROW_FROM_END_COL) <= max_lag,
                struct(ROW_FROM_END_COL, row.alias("row")),
            )
        )

        def carry_preceding_rows(tail: Column, group_window: WindowSpec) -> Column:
            return F.slice(
                flatten(
                    reverse(
                        collect_list(tail).over(group_window.rowsBetween(-max_lag, -1))
                    )
                ),
                1,
                max_lag,
            )

        def add_lags(df: DataFrame, state: Column) -> DataFrame:
            row_number = F.row_number().over(window)
            temp_cols = {lag: f"_row_{lag}" for lag in range(1, max_lag + 1)}
            lagged_rows = {
                temp_col: coalesce(
                    F.lag(row, lag).over(window), get(state, lag - row_number)
                )
                for lag, temp_col in temp_cols.items()
            }
            lag_cols = {
                name_template.format(name=name, step=lag): F.col(temp_col)[name]
                for name in columns
                for lag, temp_col in temp_cols.items()
            }
            return df.withColumns(lagged_rows).withColumns(lag_cols).drop(*lagged_rows)

        return self.then(
            OrderedOperation(
                sort_array(last_rows)["row"], carry_preceding_rows, add_lags
            )
        )

    def filled(self, values: Mapping[str, Column], backward: bool = False) -> Self:
        """Add ``values`` as columns with nulls forward-filled within each group, or backward-filled if ``backward``."""
        edge_agg = min_by if backward else max_by
        sort_key = struct(cols(self.order))
        edge_values = [
            edge_agg(value, when(value.isNotNull(), sort_key)).alias(name)
            for name, value in values.items()
        ]

        def carry_fill_values(summary: Column, group_window: WindowSpec) -> Column:
            frame = preceding_frame(
                group_window.orderBy(desc(BLOCK_COL)) if backward else group_window
            )
            return struct(
                [
                    last(summary[name], ignorenulls=True).over(frame).alias(name)
                    for name in values
                ]
            )

        def fill_nulls(df: DataFrame, state: Column) -> DataFrame:
            frame = cumulative_frame(self.window(backward))
            block_fills = {
                name: last(value, ignorenulls=True).over(frame)
                for name, value in values.items()
            }
            return df.withColumns(
                {
                    name: coalesce(fill_value, state[name])
                    for name, fill_value in block_fills.items()
                }
            )

        return self.then(
            OrderedOperation(struct(edge_values), carry_fill_values, fill_nulls)
        )

    def _carried(self) -> DataFrame:
        """Return one row per block of each split group, with the carried state for every operation."""
        numbered_df = self.rows_of_cut_groups.withColumn(
            ROW_FROM_END_COL, F.row_number().over(self.window(backward=True))
        )
        summary_df = numbered_df.groupBy(cols([*self.by, BLOCK_COL])).agg(
            F.max(key_hash(self.by)).alias("_group"),
            *[
                operation.summary.alias(f"_summary_{i}")
                for i, operation in enumerate(self.steps)
            ],
        )
        # The hash gives this small window a partition key even when ``by`` is empty, avoiding a Spark warning.
        group_window = Window.partitionBy("_group", *cols(self.by)).orderBy(BLOCK_COL)
        for i, operation in enumerate(self.steps):
            summary_df = (
                operation.fold(summary_df, f"_summary_{i}", group_window)
                if operation.fold
                else summary_df
            )
        state_cols = [
            operation.carry(F.col(f"_summary_{i}"), group_window).alias(f"_carried_{i}")
            for i, operation in enumerate(self.steps)
        ]
        return summary_df.select(
            struct(cols([*self.by, BLOCK_COL])).alias("_key"), *state_cols
        )


def _compute_block_boundaries(
    keys_df: DataFrame, group_hash: Column, n_rows: int, block_rows: int | None
) -> dict[int, list[str]]:
    """Return the sorted, JSON-encoded boundary keys of each group large enough to split, keyed by group hash."""
    block_rows = _resolve_block_rows(keys_df, n_rows, block_rows)
    if n_rows <= _MIN_BLOCKS_TO_SPLIT * block_rows:
        return {}
    stride = min(_SAMPLES_PER_BLOCK, block_rows)
    key_cols = cols(keys_df.columns)
    sample_df = (
        keys_df.sample(stride / block_rows, seed=0)
        .orderBy(key_cols)
        .limit(2 * stride * MAX_BLOCKS)
    )
    rows = sample_df.select(
        group_hash.alias("group"),
        to_json(struct(key_cols), _LOSSLESS_JSON_OPTIONS).alias("point"),
    ).collect()
    boundaries: dict[int, list[str]] = {}
    for hash_value, group_rows in groupby(rows, key=lambda row: row.group):
        sampled_keys = [row.point for row in group_rows]
        if len(sampled_keys) >= _MIN_BLOCKS_TO_SPLIT * stride:
            boundaries.setdefault(hash_value, []).extend(sampled_keys[stride::stride])
    return boundaries


def _resolve_block_rows(
    keys_df: DataFrame, n_rows: int, requested_rows: int | None
) -> int:
    spark = keys_df.sparkSession
    balanced_rows = n_rows // (_BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism)
    default_rows = requested_rows or min(
        max(balanced_rows, _MIN_BLOCK_ROWS), _TARGET_BLOCK_ROWS
    )
    return max(
        int(spark.conf.get(BLOCK_ROWS_SETTING, str(default_rows))),
        math.ceil(n_rows / MAX_BLOCKS),
    )
