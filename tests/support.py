"""Helpers for building input directories and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def collect_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(order_by), ignore_index=True) if order_by else pdf


def read_published_pandas(folder: Path, table_name: str) -> pd.DataFrame:
    """Read the latest run of a published table."""
    latest_run = max(
        (folder / table_name).glob("run=*"),
        key=lambda run: int(run.name.removeprefix("run=")),
    )
    return pq.read_table(latest_run, partitioning=None).to_pandas()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def write_tables(folder: Path, schema_dir: str, **tables: Iterable[Mapping]) -> str:
    """Write input tables using the schemas of the matching tables in ``schema_dir``. Omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match, ignoring row and column order and comparing doubles with a tolerance."""
    columns = sorted(
        expected.column_names,
        key=lambda name: ("double" in str(expected.schema.field(name).type), name),
    )
    assert sorted(actual.column_names) == sorted(columns)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{dict(zip(columns, actual_row))} != {dict(zip(columns, expected_row))}"


def two_sided_t_p_value(t: float, dof: float) -> float:
    """Compute the two-sided Student's t p-value by numerical integration over the angle ``atan(t / sqrt(dof))``."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*[table[name].to_pylist() for name in columns]), key=sort_key)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return found == wanted or (
            len(found) == len(wanted) and all(map(_is_close, found, wanted))
        )
    return found == wanted
