import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import write_tables

# Maps each input table to its non-nullable columns.
TABLES = {
    "market_quotes": ["quote_id", "series_id", "received_at"],
    "market_sheets": ["row_id", "series_id"],
    "survey_sep": ["record_id", "survey_month"],
    "survey_oct": ["record_id", "survey_month"],
    "survey_nov": ["record_id", "survey_month"],
    "health_records": ["record_id"],
    "health_forms": ["form_id", "submitted_at"],
    "health_log": ["log_id"],
    "students": ["row_id"],
    "wine_products": ["row_id", "district_id", "sheet_kind", "line_no"],
    "wine_trade": ["row_id", "district_id", "sheet_kind", "line_no"],
    "landing_files": ["file_id", "folder", "file_name", "file_bytes"],
    "price_files": ["file_id", "folder", "file_name", "file_bytes"],
}
TABLES_WITH_DUPLICATES = {"market_quotes", "health_forms", "survey_oct"}

# Synthetic malformed and edge-case values to inject into the test data.
EDGE_CASE_VALUES = {
    pa.float64(): [None, float("nan"), float("inf"), float("-inf"), 0.0, -2.5],
    pa.string(): [
        None,
        "",
        " ",
        "nan",
        "8d",
        "1e3",
        "7,5\n",
        " +007.50 ",
        "-0.0",
        ".5",
        '"no"',
        "31/02/2024",
        "É",
    ],
}


@pytest.fixture(scope="session")
def dirty_dir(small_dir, tmp_path_factory) -> str:
    """Write the small tables in random row order, with about 2% of nullable cells corrupted and some duplicate rows."""
    rng, tables = random.Random(1), {}
    for name, required_cols in TABLES.items():
        source = pq.read_table(Path(small_dir) / f"{name}.parquet")
        rows = list({row[required_cols[0]]: row for row in source.to_pylist()}.values())
        for row in rows:
            for field in source.schema:
                if field.name not in required_cols and rng.random() < 0.02:
                    row[field.name] = rng.choice(
                        EDGE_CASE_VALUES.get(field.type, [None])
                    )
        rows += rng.choices(
            rows, k=len(rows) // 10 if name in TABLES_WITH_DUPLICATES else 0
        )
        tables[name] = rng.sample(rows, len(rows))
    return write_tables(tmp_path_factory.mktemp("dirty"), small_dir, **tables)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), small_dir, **dict.fromkeys(TABLES, ())
    )
