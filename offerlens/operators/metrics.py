"""Classification metrics for any number of models and splits at once.

The input is a *scored table* with a ``label``, a ``score`` and grouping columns. Rows without a
binary label or a finite score are ignored, and scores are never rounded or binned unless a function
is documented as approximate. MLlib's evaluator, by contrast, bins scores, evaluates one model at a
time, and reports a trapezoidal area instead of average precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerlens.functions import (
    flag,
    inline,
    is_binary,
    is_finite,
    literal,
    named,
    quote,
    ratio_or_zero,
)
from offerlens.operators.joins import adaptive_broadcast_join
from offerlens.operators.ordering import compute_range_slice_expr, with_running_totals
from offerlens.sources.workspace import materialize

MODEL_SPLIT = ("model", "split")
THRESHOLD = 0.5
CLASS_NAMES = ("No Upsell", "Upsell")

# Aggregated over per-threshold counts: for each negative, count the higher-scoring positives plus half of the ties.
_ROC_AUC = "try_divide(sum(neg * (cum_pos - pos / 2)), double(sum(pos)) * sum(neg))"
_AVG_PRECISION = "try_divide(sum(pos * (cum_pos / (cum_pos + cum_neg))), sum(pos))"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a binary label and a finite score."""
    return scores.filter(f"{is_binary('label')} AND {is_finite('score')}")


def predicted_class_expr(threshold: float = THRESHOLD, inclusive: bool = False) -> str:
    """Return an expression that is 1 if the score exceeds the threshold (or equals it, if ``inclusive``), else 0."""
    return flag(f"score {'>=' if inclusive else '>'} {literal(threshold)}")


def precision_recall_f1_exprs(
    tp: str = "tp", fp: str = "fp", fn: str = "fn"
) -> dict[str, str]:
    """Build precision, recall and F1 expressions from confusion counts. Each is 0 if its denominator is 0."""
    return {
        "precision_score": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall_score": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def confusion_count_exprs(
    threshold: float = THRESHOLD, inclusive: bool = False
) -> dict[str, str]:
    """Build aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn`` that skip invalid labels and scores."""
    prediction_expr = predicted_class_expr(threshold, inclusive)
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return {
        name: f"count_if({is_finite('score')} AND label = {actual} AND {prediction_expr} = {predicted})"
        for name, (actual, predicted) in cells.items()
    }


def compute_threshold_counts(
    scores: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    *,
    copies: str = "1",
    with_next: bool = False,
) -> DataFrame:
    """Compute class counts per group and distinct score, the basis of every ranking metric and curve.

    ``pos`` and ``neg`` are the counts at that score, ``cum_pos`` and ``cum_neg`` the counts at or above
    it, and ``all_pos`` and ``all_neg`` the group totals. Tied scores are aggregated before the shuffle.
    ``copies`` is an expression for each row's frequency weight.
    """
    valid_df = filter_valid_scores(scores)
    counts_df = valid_df.groupBy(*by, "score").agg(
        *named(pos=f"sum(label * {copies})", neg=f"sum((1 - label) * {copies})")
    )
    slices = compute_range_slice_expr(valid_df, ["-score"], by)
    return with_running_totals(
        counts_df, ["-score"], ["pos", "neg"], by, slices=slices, with_next=with_next
    )


def evaluate(
    scores: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    threshold: float = THRESHOLD,
    copies: str = "1",
) -> DataFrame:
    """Compute row counts, mean score, ROC-AUC, average precision, confusion counts and precision/recall/F1 per group.

    ROC-AUC is null unless both classes are present. Average precision is null if there are no positives.
    """
    prediction_expr = predicted_class_expr(threshold)
    agg_exprs = named(
        n_rows="sum(pos + neg)",
        n_positive="sum(pos)",
        mean_score="sum((pos + neg) * score) / sum(pos + neg)",
        roc_auc=_ROC_AUC,
        avg_precision=_AVG_PRECISION,
        tp=f"sum({prediction_expr} * pos)",
        fp=f"sum({prediction_expr} * neg)",
        fn=f"sum((1 - {prediction_expr}) * pos)",
        tn=f"sum((1 - {prediction_expr}) * neg)",
    )
    metrics_df = (
        compute_threshold_counts(scores, by, copies=copies).groupBy(*by).agg(*agg_exprs)
    )
    return metrics_df.select("*", *named(**precision_recall_f1_exprs()))


def approx_roc_auc(
    scores: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    max_error: float = 0.002,
    bins: int = 2048,
) -> DataFrame:
    """Compute class counts and ROC-AUC per group to within ``max_error``, usually in one scan with no full shuffle.

    Probabilities are counted in equal-width bins. Only pairs that share a bin with several distinct scores
    can be miscounted, each by one half, so the counts also give an error bound. Groups whose bound exceeds
    ``max_error`` fall back to the exact computation.
    """
    valid_df = filter_valid_scores(scores)
    partition_cols = ", ".join(map(quote, by))
    counts_df = valid_df.groupBy(
        *by, *named(bin_no=f"int({bins} * least(greatest(score, 0D), 1D))")
    ).agg(
        *named(
            pos="count_if(label = 1)",
            neg="count_if(label = 0)",
            mixed="min(score) < max(score)",
        )
    )
    error_bound = ratio_or_zero(
        "sum(IF(mixed, pos / 2 * neg, 0D))", "double(sum(pos)) * sum(neg)"
    )
    estimates_df = materialize(
        counts_df.select(
            "*",
            *named(
                cum_pos=f"sum(pos) OVER (PARTITION BY {partition_cols} ORDER BY bin_no DESC)"
            ),
        )
        .groupBy(*by)
        .agg(
            *named(
                n_positive="sum(pos)",
                n_negative="sum(neg)",
                auc_estimate=_ROC_AUC,
                doubt=error_bound,
            )
        )
    )
    within_tolerance_df = estimates_df.filter(f"doubt <= {literal(max_error)}").drop(
        "doubt"
    )
    fallback_groups_df = estimates_df.filter(f"doubt > {literal(max_error)}").select(
        *by
    )
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    exact_df = evaluate(adaptive_broadcast_join(valid_df, fallback_groups_df, by), by)
    return within_tolerance_df.union(
        exact_df.select(
            *by, "n_positive", *named(n_negative="n_rows - n_positive"), "roc_auc"
        )
    )


def compute_confusion_counts(
    scores: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    threshold: float = THRESHOLD,
    inclusive: bool = False,
) -> DataFrame:
    """Return one row ``(*by, tp, fp, fn, tn)`` per group."""
    return (
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(*named(**confusion_count_exprs(threshold, inclusive)))
    )


def confusion_matrix(
    scores: DataFrame, by: Sequence[str] = MODEL_SPLIT, threshold: float = THRESHOLD
) -> DataFrame:
    """Return four rows ``(*by, actual, predicted, n_rows)`` per group, including cells with a zero count."""
    cells = [("0", "0", "tn"), ("0", "1", "fp"), ("1", "0", "fn"), ("1", "1", "tp")]
    return compute_confusion_counts(scores, by, threshold).select(
        *by,
        inline(
            {"actual": actual, "predicted": predicted, "n_rows": n}
            for actual, predicted, n in cells
        ),
    )


def classification_report(
    scores: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    threshold: float = THRESHOLD,
    class_names: tuple[str, str] = CLASS_NAMES,
) -> DataFrame:
    """Return per-class metrics and their macro and weighted averages for each group.

    To match the campaign reports, a score equal to the threshold predicts an upsell.
    """
    negative = precision_recall_f1_exprs("tn", "fn", "fp")
    positive = precision_recall_f1_exprs()
    total = "(tp + fp + fn + tn)"
    macro = {name: f"({negative[name]} + {positive[name]}) / 2" for name in positive}
    weighted = {
        name: f"({negative[name]} * (tn + fp) + {positive[name]} * (tp + fn)) / {total}"
        for name in positive
    }
    report_rows = [
        (class_names[0], negative, "tn + fp"),
        (class_names[1], positive, "tp + fn"),
        ("macro avg", macro, total),
        ("weighted avg", weighted, total),
    ]
    return compute_confusion_counts(scores, by, threshold, inclusive=True).select(
        *by,
        inline(
            {"report_line": literal(name), **metrics, "support": support}
            for name, metrics, support in report_rows
        ),
        *named(accuracy=f"(tp + tn) / {total}"),
    )
