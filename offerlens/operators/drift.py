"""Drift detection between a model's test and live score distributions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from offerlens.functions import is_finite, literal, named
from offerlens.operators.ordering import compute_range_slice_expr, with_running_totals
from offerlens.sources.schemas import ACCOUNT

SIGNIFICANCE = 0.01
MIN_DISTANCE = 0.02


def compute_score_drift(
    scores: DataFrame,
    significance: float = SIGNIFICANCE,
    min_distance: float = MIN_DISTANCE,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each model's test and live scores.

    The distance is the largest difference, over all thresholds, between the fractions of accounts selected. A model
    is flagged as ``drifted`` if the distance exceeds both ``min_distance`` and ``chance_distance``, the critical
    value at the given ``significance`` level. Rows are deduplicated and non-finite scores are ignored. If either
    split is empty, both distances and ``drifted`` are null.
    """
    valid_scores = scores.filter(f"split IN ('test', 'live') AND {is_finite('score')}")
    deduplicated = valid_scores.select("model", ACCOUNT, "split", "score").distinct()
    count_exprs = named(
        test="count_if(split = 'test')", live="count_if(split = 'live')"
    )
    counts = deduplicated.groupBy("model", "score").agg(*count_exprs)
    slice_expr = compute_range_slice_expr(valid_scores, ["score"], ["model"])
    cumulative = with_running_totals(
        counts, ["score"], ["test", "live"], ["model"], slices=slice_expr
    )
    summary = cumulative.groupBy("model").agg(
        *named(
            n_test="sum(test)",
            n_live="sum(live)",
            mean_test="try_divide(sum(test * score), sum(test))",
            mean_live="try_divide(sum(live * score), sum(live))",
            distance="max(abs(try_divide(cum_test, all_test) - try_divide(cum_live, all_live)))",
        )
    )
    critical_value = f"sqrt({literal(-math.log(significance / 2) / 2)} * (try_divide(1, n_test) + try_divide(1, n_live)))"
    has_drifted = (
        f"distance > greatest({critical_value}, {literal(float(min_distance))})"
    )
    return summary.select(
        "*", *named(chance_distance=critical_value, drifted=has_drifted)
    )
