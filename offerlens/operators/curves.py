"""Exact ROC, precision-recall and gains curves computed from model scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from offerlens.functions import named, struct
from offerlens.operators.metrics import MODEL_SPLIT, compute_threshold_counts

_IS_FIRST = "(cum_pos = pos AND cum_neg = neg)"


def roc_curve(
    scores: DataFrame, by: Sequence[str] = MODEL_SPLIT, drop_redundant: bool = True
) -> DataFrame:
    """Compute the ROC curve with one point per distinct score, plus a start point with a null threshold.

    ``drop_redundant`` removes interior points whose incoming and outgoing steps are equal.
    """
    threshold_counts = compute_threshold_counts(scores, by, with_next=drop_redundant)
    if drop_redundant:
        threshold_counts = threshold_counts.filter(
            f"{_IS_FIRST} OR NOT (pos <=> next_pos AND neg <=> next_neg)"
        )
    points = _curve_points(
        start={"threshold": "double(NULL)", "fp": "0L", "tp": "0L"},
        step={"threshold": "score", "fp": "cum_neg", "tp": "cum_pos"},
    )
    return threshold_counts.select(*by, points, "all_pos", "all_neg").select(
        *by,
        "threshold",
        "fp",
        "tp",
        *named(fpr="try_divide(fp, all_neg)", tpr="try_divide(tp, all_pos)"),
    )


def pr_curve(scores: DataFrame, by: Sequence[str] = MODEL_SPLIT) -> DataFrame:
    """Compute precision and recall at each distinct score threshold, plus a start point with no rows targeted."""
    points = _curve_points(
        start={
            "threshold": "double(NULL)",
            "n_targeted": "0L",
            "precision_score": "1D",
            "recall_score": "0D",
        },
        step={
            "threshold": "score",
            "n_targeted": "cum_pos + cum_neg",
            "precision_score": "cum_pos / (cum_pos + cum_neg)",
            "recall_score": "try_divide(cum_pos, all_pos)",
        },
    )
    return compute_threshold_counts(scores, by).select(
        *by, points, *named(base_rate="all_pos / (all_pos + all_neg)")
    )


def gains_by_decile(scores: DataFrame, by: Sequence[str] = MODEL_SPLIT) -> DataFrame:
    """Compute lift and the cumulative share of upsells captured per score decile. Tied scores share a decile."""
    decile_expr = (
        "int(1 + 10 * (cum_pos + cum_neg - pos - neg) DIV (all_pos + all_neg))"
    )
    return (
        compute_threshold_counts(scores, by)
        .groupBy(*by, *named(decile=decile_expr))
        .agg(
            *named(
                n_rows="sum(pos + neg)",
                n_upsold="sum(pos)",
                min_score="min(score)",
                lift="try_divide(sum(pos) / sum(pos + neg), max(all_pos / (all_pos + all_neg)))",
                captured_share="try_divide(max(cum_pos), max(all_pos))",
            )
        )
    )


def _curve_points(start: Mapping[str, str], step: Mapping[str, str]) -> Column:
    """Emit one point per threshold. A group's first row also emits the start point, which avoids a second pass."""
    return inline(
        expr(
            f"IF({_IS_FIRST}, array({struct(start)}, {struct(step)}), array({struct(step)}))"
        )
    )
