"""Model grading and ranking. Inputs are metric tables with one or two rows per model, not row-level scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offerlens.functions import case, inline, literal, named
from offerlens.operators.distributions import TOLERANCE
from offerlens.operators.ordering import top_k

# Maps report metric names to the columns returned by ``metrics.evaluate``.
METRICS = {
    "roc_auc": "roc_auc",
    "avg_precision": "avg_precision",
    "precision": "precision_score",
    "recall": "recall_score",
    "f1": "f1",
}

# Overfitting policies: thresholds on the train-minus-test gap in ROC-AUC or average precision.
MAX_AUC_GAP = 0.05
MAX_AP_GAP = 0.05
MAX_AUC_GAP_BY_FAMILY = {"linear": 0.05, "trees": 0.10}
GRADE_THRESHOLDS = {"excellent": 0.03, "good": 0.06, "acceptable": 0.10}
SEARCH_GRADE_THRESHOLDS = {"excellent": 0.05, "good": 0.10}
TRAFFIC_LIGHT_THRESHOLDS = {"red": 0.08, "orange": 0.05}

# Weights of test ROC-AUC, generalisation and test F1 in a model's overall score.
OVERALL_WEIGHTS = (0.5, 0.3, 0.2)

# Metrics that are equal when rounded to this many decimals are treated as tied.
TIE_DECIMALS = 9


def compare_train_test(metrics: DataFrame) -> DataFrame:
    """Return one row per model with ``train_<metric>``, ``test_<metric>`` and the train-minus-test gaps."""
    pivot_exprs = {
        f"{split}_{column}": f"max(IF(split = '{split}', {column}, NULL))"
        for split in ("train", "test")
        for column in ("n_rows", *METRICS.values())
    }
    gaps = {"auc_gap": "roc_auc", "ap_gap": "avg_precision", "f1_gap": "f1"}
    pivoted = (
        metrics.filter("split IN ('train', 'test')")
        .groupBy("model")
        .agg(*named(**pivot_exprs))
    )
    return pivoted.select(
        "*",
        *named(
            **{gap: f"train_{column} - test_{column}" for gap, column in gaps.items()}
        ),
    )


def get_comparable_models(
    metrics: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join :func:`compare_train_test` results to the catalogue, for models with both classes in both splits."""
    return (
        compare_train_test(metrics)
        .filter("auc_gap IS NOT NULL")
        .join(catalog, "model", how)
    )


def with_overfitting_grades(models: DataFrame) -> DataFrame:
    """Grade each model from :func:`get_comparable_models` under every overfitting policy."""
    family_overfit_expr = case(
        (
            f"model_family = {literal(family)}",
            f"auc_gap > {literal(limit)} OR ap_gap > {literal(MAX_AP_GAP)}",
        )
        for family, limit in MAX_AUC_GAP_BY_FAMILY.items()
    )
    light_expr = case(
        [
            (f"auc_gap > {literal(gap)}", literal(name))
            for name, gap in TRAFFIC_LIGHT_THRESHOLDS.items()
        ],
        "'green'",
    )
    overfit_expr = f"auc_gap > {literal(MAX_AUC_GAP)}"
    return models.select(
        "*",
        *named(
            overfit=overfit_expr,
            overfit_for_family=family_overfit_expr,
            grade=_grade_expr(GRADE_THRESHOLDS),
            light=light_expr,
        ),
    )


def metric_table(metrics: DataFrame) -> DataFrame:
    """Return one ``(model, metric, train_value, test_value, gap)`` row per model and metric."""
    metric_rows = inline(
        {
            "metric": literal(name),
            "train_value": f"train_{column}",
            "test_value": f"test_{column}",
        }
        for name, column in METRICS.items()
    )
    return (
        compare_train_test(metrics)
        .select("model", metric_rows)
        .select("*", *named(gap="train_value - test_value"))
    )


def compare_with_incumbent(
    metrics: DataFrame, incumbent: str, challenger: str
) -> DataFrame:
    """Compare a challenger with the incumbent, returning one row per metric with both models' values.

    ``winner`` is the challenger only if its test value is strictly higher. ``steadier`` is the incumbent
    only if its train-minus-test gap is strictly smaller. ``best_model`` holds the ROC-AUC winner in every row.
    """
    model_splits = [
        (model, split)
        for model in (incumbent, challenger)
        for split in ("train", "test")
    ]
    pivot_exprs = {
        f"{column}_{i}": f"max(IF(model = {literal(model)} AND split = '{split}', {column}, NULL))"
        for column in METRICS.values()
        for i, (model, split) in enumerate(model_splits)
    }

    def winner_expr(margin: str, candidate: str, fallback: str) -> str:
        return f"IF({margin} IS NULL, NULL, IF({margin} >= {literal(TOLERANCE)}, {literal(candidate)}, {literal(fallback)}))"

    rows = {}
    for name, column in METRICS.items():
        old_train, old_test, new_train, new_test = value_columns = [
            f"{column}_{i}" for i in range(len(model_splits))
        ]
        rows[name] = {
            "metric": literal(name),
            **{
                f"{model}_{split}": value
                for (model, split), value in zip(model_splits, value_columns)
            },
            "winner": winner_expr(f"({new_test} - {old_test})", challenger, incumbent),
            "margin": f"abs({new_test} - {old_test})",
            "steadier": winner_expr(
                f"(({new_train} - {new_test}) - ({old_train} - {old_test}))",
                incumbent,
                challenger,
            ),
        }
    return metrics.agg(*named(**pivot_exprs)).select(
        inline(rows.values()), *named(best_model=rows["roc_auc"]["winner"])
    )


def select_best_models(models: DataFrame) -> DataFrame:
    """Select the best model by each of test ROC-AUC, signed gap and test F1, with its margin over the runner-up.

    ``models`` is the output of :func:`get_comparable_models`.
    """
    criteria = [
        ("test_auc", "test_roc_auc", -1),
        ("auc_gap", "auc_gap", 1),
        ("test_f1", "test_f1", -1),
    ]
    criterion_rows = inline(
        {
            "criterion": literal(name),
            "best_value": column,
            "cost": f"{sign} * round({column}, {TIE_DECIMALS})",
        }
        for name, column, sign in criteria
    )
    top_two = top_k(
        models.select("model", "list_order", criterion_rows),
        2,
        ["cost", "list_order", "model"],
        ["criterion"],
    )
    margin_expr = case(
        [("count(*) = 1", "NULL"), ("min(cost) = max(cost)", "0D")],
        "max(best_value) - min(best_value)",
    )
    return top_two.groupBy("criterion").agg(
        *named(
            model="min_by(model, place)",
            best_value="min_by(best_value, place)",
            margin=margin_expr,
        )
    )


def rank_models(
    models: DataFrame,
    baseline: str,
    weights: tuple[float, float, float] = OVERALL_WEIGHTS,
) -> DataFrame:
    """Rank models within each family by a weighted score, and compare them with a baseline.

    ``models`` is the output of :func:`get_comparable_models`. Test ROC-AUC, gap and test F1 are each
    normalised by their maximum within the family, or set to 0 if that maximum is not positive.
    """
    family_window = "PARTITION BY model_family"

    def normalize(column: str) -> str:
        return f"IF(max({column}) OVER ({family_window}) > 0, {column} / max({column}) OVER ({family_window}), 0D)"

    score_terms = (
        normalize("test_roc_auc"),
        f"(1 - {normalize('auc_gap')})",
        normalize("test_f1"),
    )
    scored = models.select(
        "*",
        *named(
            overall_score=" + ".join(
                f"{literal(weight)} * {term}"
                for weight, term in zip(weights, score_terms)
            ),
            baseline_auc=f"max(IF(model = {literal(baseline)}, test_roc_auc, NULL)) OVER ({family_window})",
        ),
    )
    rank_window = f"{family_window} ORDER BY round(overall_score, {TIE_DECIMALS}) DESC, list_order, model"
    return scored.select(
        "model",
        *named(
            n_test="test_n_rows", train_auc="train_roc_auc", test_auc="test_roc_auc"
        ),
        "auc_gap",
        "test_f1",
        "overall_score",
        *named(
            place=f"row_number() OVER ({rank_window})",
            improvement_pct="try_divide(100 * (test_roc_auc - baseline_auc), baseline_auc)",
            recommended_model=f"first(model) OVER ({rank_window})",
        ),
    )


def summarize_folds(fold_metrics: DataFrame) -> DataFrame:
    """Compute each candidate's validation ROC-AUC mean, population standard deviation and gap to training.

    The input has one row per candidate, fold and split. ``n_measured`` counts the rows with a non-null ROC-AUC.
    """
    validation_auc, train_auc = (
        f"IF(split = '{split}', roc_auc, NULL)" for split in ("validation", "train")
    )
    summary = fold_metrics.groupBy("candidate_id").agg(
        *named(
            n_measured=f"count({validation_auc}) + count({train_auc})",
            mean_auc=f"avg({validation_auc})",
            std_auc=f"stddev_pop({validation_auc})",
            mean_train_auc=f"avg({train_auc})",
            auc_gap=f"avg({train_auc}) - avg({validation_auc})",
        )
    )
    return summary.withColumn("verdict", expr(_grade_expr(SEARCH_GRADE_THRESHOLDS)))


def leaderboard(candidates: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of :func:`summarize_folds` by mean ROC-AUC. Tied candidates share a ``place``."""
    sort_key = f"-round(mean_auc, {TIE_DECIMALS})"
    return top_k(candidates, k, [sort_key, "candidate_id"]).withColumn(
        "place", expr(f"rank() OVER (ORDER BY {sort_key})")
    )


def _grade_expr(thresholds: Mapping[str, float]) -> str:
    branches = [
        (f"auc_gap < {literal(threshold)}", literal(grade))
        for grade, threshold in thresholds.items()
    ]
    return case([*branches, ("auc_gap IS NOT NULL", "'overfit'")])
