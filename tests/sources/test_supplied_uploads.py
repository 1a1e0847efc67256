"""Check ingestion of the supplied uploads against an independent pandas reference."""

import io

import numpy as np
import pandas as pd
import pytest

from tabulark.plans import health, students, survey, wine
from tests.support import collect_pandas


def read_with_pandas(data_dir, folder, encoding="utf-8"):
    files = (
        pd.read_parquet(f"{data_dir}/landing_files.parquet")
        .query("folder == @folder")
        .sort_values("file_id")
    )
    for content in filter(None, files.file_bytes):
        delimiter = max(",;\t", key=content.decode(encoding).splitlines()[0].count)
        yield pd.read_csv(
            io.BytesIO(content),
            sep=delimiter,
            encoding=encoding,
            dtype=str,
            na_filter=False,
        )


@pytest.mark.parametrize(
    ("job", "folder", "encoding", "needed", "header", "column"),
    [
        (health.export_load, "health", "utf-8", "obesity", "height", "height"),
        (students.file_load, "students", "latin-1", "ra", "inde 2023", "inde_2023"),
        (
            survey.file_load,
            "survey",
            "utf-8",
            "record_id",
            "sample_weight",
            "sample_weight",
        ),
    ],
)
def test_named_columns_match_pandas(
    spark, medium_dir, job, folder, encoding, needed, header, column
):
    pdfs = [
        pdf.rename(columns=str.lower)
        for pdf in read_with_pandas(medium_dir, folder, encoding)
    ]
    raw_values = pd.concat(pdf for pdf in pdfs if needed in pdf)[header]
    expected = pd.to_numeric(
        raw_values.str.replace('"', "").str.replace(",", "."), errors="coerce"
    )
    np.testing.assert_allclose(
        collect_pandas(job(spark, medium_dir), "file_id", "record_no")[column], expected
    )


@pytest.mark.parametrize(
    ("job", "folder", "n_labels", "measures"),
    [
        (wine.product_files_load, "wine_products", 3, ["amount"]),
        (wine.trade_files_load, "wine_trade", 2, ["quantity", "trade_value"]),
    ],
)
def test_unpivoted_year_columns_match_pandas(
    spark, medium_dir, job, folder, n_labels, measures
):
    raw_values = np.concatenate(
        [
            pdf.to_numpy()[:, n_labels:].ravel()
            for pdf in read_with_pandas(medium_dir, folder)
        ]
    )
    actual = collect_pandas(job(spark, medium_dir), "file_id", "record_no", "year")[
        measures
    ]
    np.testing.assert_array_equal(
        actual.to_numpy().ravel(), pd.to_numeric(raw_values, errors="coerce")
    )
