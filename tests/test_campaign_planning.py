"""Tests for score drift and the profit curve against hand-computed results."""

import pytest

from offerlens.operators.drift import compute_score_drift
from offerlens.plans.campaigns import campaign_profit_curve
from offerlens.sources.schemas import ACCOUNT
from tests.support import create_df, collect_sorted_rows

NAN = float("nan")


def test_score_drift_matches_ks_statistic(spark, small_slices):
    scores_by_group = {
        ("shifted", "test"): [0.1] * 30 + [0.5] * 10,
        ("shifted", "live"): [0.1] * 10 + [0.5] * 20 + [0.9] * 10,
        ("few", "test"): [0.1, 0.2, None, NAN],
        ("few", "live"): [0.2, 0.3],
        ("few", "train"): [0.9],
        ("unused", "test"): [0.4],
    }
    rows = [
        (*group, score) for group, scores in scores_by_group.items() for score in scores
    ]
    rows = [(account, *row) for account, row in enumerate(rows)]
    scores_df = create_df(
        spark,
        f"{ACCOUNT} bigint, model string, split string, score double",
        rows + rows[:5],
    )
    expected = [
        ("few", 2, 2, 0.15, 0.25, 0.5, 1.6276, False),
        ("shifted", 40, 40, 0.2, 0.5, 0.5, 0.3639, True),
        ("unused", 1, 0, 0.4, None, None, None, None),
    ]
    assert collect_sorted_rows(compute_score_drift(scores_df)) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_profit_curve_is_empty_without_scores(spark, empty_dir):
    assert campaign_profit_curve(spark, empty_dir).isEmpty()
