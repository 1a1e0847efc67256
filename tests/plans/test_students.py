import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabulark.plans import students
from tabulark.plans.statements import load_statement
from tabulark.plans.students.indicators import PREDICTOR_COLUMNS
from tabulark.sources.sinks import read_published
from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_pandas,
    read_published_pandas,
    write_tables,
)


@pytest.fixture(scope="module")
def panel(dirty_dir):
    pdf = (
        connect_duckdb(dirty_dir)
        .sql(load_statement(students, "typed_panel"))
        .to_arrow_table()
        .to_pandas()
    )
    return pdf.assign(
        change_22_23=pdf.inde_2023 - pdf.inde_2022,
        change_23_24=pdf.inde_2024 - pdf.inde_2023,
    )


def reference_auc(labels, scores):
    return (
        np.mean(
            np.sign(
                np.subtract.outer(
                    scores[labels == 1].values, scores[labels == 0].values
                )
            )
            + 1
        )
        / 2
    )


def test_correlations(spark, dirty_dir, panel):
    result = students.correlations(spark, dirty_dir).collect()
    assert (
        len({(row.x_name, row.y_name) for row in result if row.x_name < row.y_name})
        == len(result)
        == 66
    )
    for row in result:
        complete_pairs = panel[[row.x_name, row.y_name]].dropna().to_numpy()
        assert row[2:] == pytest.approx(
            (len(complete_pairs), *brute_force.pearson(*complete_pairs.T))
        )


def test_decline_analysis(spark, dirty_dir, panel, tmp_path):
    result = students.decline_drivers(spark, dirty_dir, str(tmp_path)).collect()
    assert sorted(row.period for row in result) == ["22_23", "23_24"]
    for row in result:
        pdf = panel.assign(change=panel[f"change_{row.period}"]).dropna(subset="ips")
        pdf = pdf.assign(
            declined=pdf.change <= -0.3,
            male=pdf.sexo.str.lower().str.contains("masc").astype(float),
        )
        samples = (pdf.ips[pdf.declined], pdf.ips[~pdf.declined])
        complete_pairs = pdf.dropna(subset="change")
        assert (row.t, row.df, row.p_value) == pytest.approx(
            brute_force.welch(*samples)
        )
        assert (row.n_steady, row.sd_declined) == pytest.approx(
            (len(samples[1]), samples[0].std())
        )
        assert row.r == pytest.approx(complete_pairs.ips.corr(complete_pairs.change))

        terms = ["ips", "idade", "male", "ieg", "ida"]
        complete_cases = pdf.dropna(subset=terms)
        fit = (
            read_published_pandas(tmp_path, "logit")
            .set_index(["period", "term"])
            .loc[row.period]
        )
        estimates = fit.loc[["intercept", *terms], ["coefficient", "std_error"]].T
        np.testing.assert_allclose(
            estimates,
            brute_force.logit(
                complete_cases[terms], complete_cases.declined.to_numpy()
            ),
            rtol=1e-6,
        )

        curve = read_published_pandas(tmp_path, "curve").query("period == @row.period")
        expected = brute_force.lowess(
            complete_pairs.ips.to_numpy(),
            complete_pairs.change.to_numpy(),
            curve.at_ips,
        )
        np.testing.assert_allclose(curve.smoothed, expected, atol=1e-8)
    for name, job in {
        "logit": students.decline_logit,
        "curve": students.change_smoother,
    }.items():
        assert_same_rows(
            job(spark, dirty_dir).toArrow(),
            read_published(spark, f"{tmp_path}/{name}").toArrow(),
        )


def test_self_assessment(spark, dirty_dir, panel, tmp_path):
    pdf = panel.dropna(subset=["iaa", "ida", "ieg"])
    is_high_performer = pdf.ida >= pdf.ida.median()
    is_confident = pdf.iaa >= pdf.iaa.median()
    result = collect_pandas(
        students.self_assessment(spark, dirty_dir, str(tmp_path))
    ).set_index("profile")
    assert result.n.to_dict() == {
        "Consciente": sum(is_high_performer & is_confident),
        "Inseguro": sum(is_high_performer & ~is_confident),
        "Iludido": sum(~is_high_performer & is_confident),
        "Em Risco": sum(~is_high_performer & ~is_confident),
    }
    assert result.pct.sum() == pytest.approx(100)
    assert tuple(result[["r_ieg", "p_ieg"]].iloc[0]) == pytest.approx(
        brute_force.pearson(pdf.ieg, pdf.iaa)
    )
    slopes = (
        read_published_pandas(tmp_path, "trend_lines")
        .groupby("line_name")
        .slope.first()
    )
    assert set(slopes.index) == {"ida", "ieg", *("ida:" + pdf.sexo.dropna())}
    female_pdf = pdf[pdf.sexo == "Feminino"]
    assert slopes["ida:Feminino"] == pytest.approx(
        np.polyfit(female_pdf.ida, female_pdf.iaa, 1)[0]
    )


def test_indicator_agreement(spark, dirty_dir, panel):
    pdf = panel.dropna(subset=["ipp", "ian"])
    low = pdf.ipp[pdf.ian <= pdf.ian.median()]
    high = pdf.ipp[pdf.ian > pdf.ian.median()]
    overall_stats = len(pdf), *brute_force.pearson(pdf.ian, pdf.ipp), pdf.ian.median()
    group_stats = (
        len(low),
        len(high),
        low.mean(),
        high.mean(),
        *brute_force.welch(low, high),
    )
    assert students.indicator_agreement(spark, dirty_dir).collect() == [
        pytest.approx(overall_stats + group_stats)
    ]


def test_score_regressions_overall_and_per_centre(spark, dirty_dir, panel):
    pdf = panel.dropna(subset=["inde_2023", *PREDICTOR_COLUMNS])
    terms = (
        collect_pandas(students.score_drivers(spark, dirty_dir))
        .set_index("term")
        .loc[["intercept", *PREDICTOR_COLUMNS]]
    )
    coefficients, std_errors, rss = brute_force.least_squares(
        pdf[PREDICTOR_COLUMNS], pdf.inde_2023
    )
    np.testing.assert_allclose(
        [terms.coefficient, terms.std_error], [coefficients, std_errors]
    )
    explained_ss = pdf.inde_2023.var() * (len(pdf) - 1) - rss
    np.testing.assert_allclose(
        terms.f_statistic, explained_ss / 4 / (rss / (len(pdf) - 5))
    )
    for centre in students.centre_regressions(spark, dirty_dir).collect():
        centre_pdf = pdf[pdf.centre_id == centre.centre_id]
        expected = (
            brute_force.least_squares(
                centre_pdf[PREDICTOR_COLUMNS], centre_pdf.inde_2023
            )[0]
            if len(centre_pdf) >= 6
            else [None] * 5
        )
        assert centre[1:7] == pytest.approx((len(centre_pdf), *expected))


def test_approximate_quartiles_are_within_rank_error_bound(spark, dirty_dir, panel):
    result = students.quartiles_approx(spark, dirty_dir).collect()
    assert len(result) == 10
    for name, n, *estimates in result:
        values = panel[name].dropna().sort_values().to_numpy()
        assert n == len(values)
        for probability, estimate in zip([0.25, 0.5, 0.75], estimates):
            assert (
                np.abs(np.flatnonzero(values == estimate) + 1 - probability * n).min()
                <= 0.001 * n + 1
            )


def test_engagement_bands_fall_back_to_the_turning_point_score(
    spark, small_dir, tmp_path
):
    rows = [
        {"row_id": row_id, "ieg": ieg, "ipv": str(row_id)}
        for row_id, ieg in enumerate(["1", "1,5", "1,9", "8", "8"])
    ]
    path = f"{write_tables(tmp_path, small_dir, students=rows)}/students.parquet"
    pq.write_table(pq.read_table(path).drop_columns("atingiu_pv"), path)
    result = collect_pandas(students.engagement_bands(spark, str(tmp_path))).set_index(
        "band"
    )
    assert result.pct_reached.dropna().to_dict() == {"1-2": 0, "8-9": 100}


def test_random_split_has_exact_holdout_size(spark, dirty_dir, panel):
    result = collect_pandas(students.random_split(spark, dirty_dir))
    assert sorted(result.row_id) == sorted(panel.row_id) and sum(
        result.split == "test"
    ) == math.ceil(len(panel) * 3 / 10)


def test_trend_lines_match_least_squares_fit(spark, dirty_dir, panel):
    pdf = panel.dropna(subset=["iaa", "ida", "ieg"])
    result = collect_pandas(students.trend_lines(spark, dirty_dir), "at_x")
    for name in ("ida", "ieg"):
        expected = np.polyval(np.polyfit(pdf[name], pdf.iaa, 1), range(11))
        np.testing.assert_allclose(result.fitted[result.line_name == name], expected)
