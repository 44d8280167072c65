"""Tests for isotonic calibration, using the max-min formula as the reference."""

import numpy as np
import pytest

from offerlens.operators import calibration
from offerlens.plans.evaluation import recalibrate_scores
from tests.support import create_df, collect_sorted_rows, run_sql


def brute_force_isotonic(scores, labels):
    """Return the distinct scores and their fitted values: max over starts of min over ends of the mean label."""
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    cum_positives, cum_counts = (
        np.r_[0, np.bincount(score_indices, weights).cumsum()]
        for weights in (labels, None)
    )
    start, end = np.triu_indices(len(unique_scores))
    means = np.zeros((len(unique_scores), len(unique_scores)))
    means[start, end] = (cum_positives[end + 1] - cum_positives[start]) / (
        cum_counts[end + 1] - cum_counts[start]
    )
    return unique_scores, np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1].max(
        axis=0
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_calibrated_live_scores_match_exact_isotonic_regression(
    spark, small_slices, monkeypatch, request, folder
):
    monkeypatch.setattr(calibration, "_SLICES_PER_MERGE", 6)
    data_dir = request.getfixturevalue(folder)
    valid_scores_sql = (
        "SELECT DISTINCT * EXCLUDE (scored_at) FROM model_scores WHERE isfinite(score)"
    )
    expected = {}
    for model, rows in run_sql(valid_scores_sql, data_dir).to_pandas().groupby("model"):
        labeled, live = (
            rows[(rows.split == "test") & rows.label.isin([0, 1])],
            rows[rows.split == "live"],
        )
        probabilities = (
            np.interp(live.score, *brute_force_isotonic(labeled.score, labeled.label))
            if len(labeled)
            else [None] * len(live)
        )
        expected |= {
            (model, account_id): probability
            for account_id, probability in zip(live.rating_account_id, probabilities)
        }
    actual = recalibrate_scores(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {
        (row.model, row.rating_account_id): row.calibrated_score for row in actual
    } == pytest.approx(expected)


def test_interpolates_between_blocks_and_clips_out_of_range_scores(spark):
    labeled = [
        ("m", 0, 0.1),
        ("m", 1, 0.2),
        ("m", 0, 0.4),
        ("m", 1, 1.4),
        ("flat", 1, 0.5),
        ("flat", 0, 0.5),
    ]
    blocks = calibration.fit_isotonic(
        create_df(spark, "model string, label int, score double", labeled)
    )
    expected = {
        ("m", -5.0): 0,
        ("m", 0.15): 0.25,
        ("m", 0.3): 0.5,
        ("m", 0.9): 0.75,
        ("m", 1.4): 1,
        ("m", 9.0): 1,
    }
    expected |= {("flat", 0.0): 0.5, ("flat", 0.5): 0.5, ("M", 0.3): None}
    actual = collect_sorted_rows(
        calibration.apply_isotonic(
            create_df(spark, "model string, score double", expected), blocks
        )
    )
    assert len(actual) == len(expected)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)
