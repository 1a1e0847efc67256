"""Tests for physical plan structure, which checking results on small tables does not cover."""

import re

import pytest
from tabulark.plans import health, market, students, survey, wine


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job):
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (market.display_format, 0),
        (market.lag_features, 1),
        (market.quote_moves, 2),
        (survey.distinct_approx, 1),
        (health.advice_briefs, 0),
        (health.class_weights, 0),
        (health.feature_matrix, 0),
        (health.stratified_split, 0),
        (students.random_split, 0),
        (students.scores_wide, 1),
        (wine.product_hierarchy, 1),
    ],
)
def test_native_jobs_avoid_python_udfs_and_extra_shuffles(plan_of, job, shuffles):
    plan = plan_of(job)
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert count_operators(plan, "Exchange") == shuffles


def test_country_names_are_deduplicated_before_python_udf(plan_of):
    plan = plan_of(wine.trade_alignment)
    assert count_operators(plan, "ArrowEvalPython") == 1
    assert plan.index(") Exchange") < plan.index(") ArrowEvalPython")


@pytest.mark.parametrize(
    "job",
    [market.quote_ema, market.backfill, students.centre_quartiles, survey.code_counts],
)
def test_split_groups_avoid_single_partition_shuffle(plan_of, tiny_blocks, job):
    plan = plan_of(job)
    assert count_operators(plan, "BroadcastHashJoin") == 1
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
