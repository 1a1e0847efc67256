import pandas as pd
import pytest

from tabulark.plans import survey
from tabulark.plans.statements import load_statement
from tests.support import connect_duckdb, collect_pandas, read_published_pandas


def test_approx_distinct_counts_are_within_tolerance(spark, dirty_dir):
    exact_counts = connect_duckdb(dirty_dir).sql(
        "SELECT region_code, count(*), count(DISTINCT record_id), count(DISTINCT household_id) "
        f"FROM ({load_statement(survey, 'stacked')}) WHERE region_code IS NOT NULL GROUP BY 1 ORDER BY 1"
    )
    result = survey.distinct_approx(spark, dirty_dir).orderBy("region_code").collect()
    assert result == [pytest.approx(row, abs=1) for row in exact_counts.fetchall()]


def test_consolidate_overwrites_previous_output(spark, small_dir, tmp_path):
    survey.consolidate(spark, small_dir, str(tmp_path))
    november = collect_pandas(
        survey.consolidate(spark, small_dir, str(tmp_path), months=["survey_nov"])
    )
    export = pd.concat(
        pd.read_csv(path, dtype=str, na_filter=False)
        for path in (tmp_path / "export").glob("*.csv")
    )
    assert set(november.survey_month) == {11}
    assert sorted(export.answer_6) == sorted(november.answer_6.fillna(""))
    assert set(read_published_pandas(tmp_path, "profile").n_rows) == {len(november)}
