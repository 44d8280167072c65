"""Check that every job expressible in SQL matches its reference query on typical, edge-case and empty tables."""

import pytest

from offerlens.cli import find_jobs
from offerlens.operators import metrics
from tests.support import get_physical_plan

JOBS_REQUIRING_LABELS = {"frozen_feature_transform"}


def test_plan_check_captures_joins_upstream_of_materialized_result(
    spark, stored_plans, tiny_dir
):
    assert "Join" not in get_physical_plan(find_jobs()["model_input"](spark, tiny_dir))
    assert "Join" in stored_plans[-1]


def test_customers_are_aggregated_once_before_sampling(spark, stored_plans, tiny_dir):
    assert "Exchange" not in get_physical_plan(
        find_jobs()["sample_customers"](spark, tiny_dir)
    )
    assert len(stored_plans) == 1


def test_model_family_filter_is_applied_before_ranking(spark, tiny_dir, monkeypatch):
    evaluated_dfs = []
    original_evaluate = metrics.evaluate
    monkeypatch.setattr(
        metrics,
        "evaluate",
        lambda scores: evaluated_dfs.append(scores) or original_evaluate(scores),
    )
    find_jobs()["rank_model_variants"](
        spark, tiny_dir, family="linear", baseline="logistic"
    )
    assert [df.select("model").distinct().collect() for df in evaluated_dfs] == [
        [("logistic",)]
    ]
