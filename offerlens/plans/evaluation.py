"""Jobs that evaluate models from their stored scores, regardless of which tool produced them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from offerlens import presets
from offerlens.functions import is_finite, is_in, literal
from offerlens.operators import (
    calibration,
    comparison,
    curves,
    diagnostics,
    histograms,
    metrics,
)
from offerlens.operators.joins import adaptive_broadcast_join
from offerlens.sources.schemas import ACCOUNT
from offerlens.sources.stages import StageStore
from offerlens.sources.tables import read_scores, read_table
from offerlens.sources.workspace import materialize

log = logging.getLogger(__name__)


def evaluate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ROC-AUC, average precision, confusion counts, precision, recall and F1 per model and split.

    Writes the result to ``model_metrics``. Logs a warning for each model whose train-test gap suggests overfitting.
    """
    metrics_df = metrics.evaluate(read_scores(spark, data_dir)).drop(
        "n_positive", "mean_score"
    )
    stored_df = StageStore(spark, output_dir).write("model_metrics", metrics_df)
    warn_if_overfitting(stored_df)
    return stored_df


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC-AUC to within 0.002. Cheap enough for frequent checks on very large tables."""
    return metrics.approx_roc_auc(read_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per model and split, dropping redundant points."""
    return curves.roc_curve(read_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve and base rate per model and split."""
    return curves.pr_curve(read_scores(spark, data_dir))


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = metrics.THRESHOLD
) -> DataFrame:
    """Compute the 2x2 confusion matrix of actual versus predicted class per model and split."""
    return metrics.confusion_matrix(read_scores(spark, data_dir), threshold=threshold)


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = metrics.THRESHOLD
) -> DataFrame:
    """Report precision, recall, F1 and support per class, with their averages and overall accuracy."""
    return metrics.classification_report(
        read_scores(spark, data_dir), threshold=threshold
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of each model's predicted probabilities on its test contracts."""
    values_df = read_scores(spark, data_dir, "test").selectExpr(
        "model", "score AS value"
    )
    return histograms.histogram(
        values_df, ["model"], bins, centre_single=True
    ).withColumnRenamed("n", "n_rows")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed upsell rates per model, split and score band to measure overestimation."""
    return calibration.calibration_table(read_scores(spark, data_dir))


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate live scores into probabilities using isotonic regression fitted on each model's test rows.

    Input rows are deduplicated. The fitted mappings are written to ``score_corrections``, then read back and
    applied; the result is written to ``calibrated_scores``. Models without test rows get null probabilities.
    """
    store = StageStore(spark, output_dir)
    test_df = (
        read_scores(spark, data_dir, "test")
        .select("model", ACCOUNT, "label", "score")
        .distinct()
    )
    calibration_df = store.write(
        "score_corrections", calibration.fit_isotonic(materialize(test_df))
    )
    live_df = (
        read_scores(spark, data_dir, "live")
        .filter(is_finite("score"))
        .select("model", ACCOUNT, "score")
        .distinct()
    )
    return store.write(
        "calibrated_scores", calibration.apply_isotonic(live_df, calibration_df)
    )


def compare_two_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    incumbent: str = "logistic",
    challenger: str = "boosted",
) -> DataFrame:
    """Compare two models on train and test, reporting per metric which performs better and which is more stable.

    Writes the result to ``model_comparison``, where ``best_model`` is the model with the higher test ROC-AUC.
    """
    scores_df = read_scores(spark, data_dir, "train", "test").filter(
        is_in("model", [incumbent, challenger])
    )
    comparison_df = comparison.compare_with_incumbent(
        metrics.evaluate(scores_df), incumbent, challenger
    )
    return (
        StageStore(spark, output_dir)
        .write("model_comparison", comparison_df)
        .drop("best_model")
    )


def compare_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report five metrics for every model on train and test, with the train-test gap."""
    return comparison.metric_table(
        metrics.evaluate(read_scores(spark, data_dir, "train", "test"))
    )


def generalization_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's train-test gaps and grade them under each overfitting policy."""
    metrics_df = metrics.evaluate(read_scores(spark, data_dir, "train", "test"))
    catalog_df = read_table(spark, data_dir, "model_catalog")
    graded_df = comparison.with_overfitting_grades(
        comparison.get_comparable_models(metrics_df, catalog_df, "left")
    )
    return graded_df.select(
        "model",
        "auc_gap",
        "ap_gap",
        "f1_gap",
        "overfit",
        "overfit_for_family",
        "grade",
        "light",
    )


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best registered model by test ROC-AUC, by smallest train-test gap and by test F1."""
    return comparison.select_best_models(_read_registered_models(spark, data_dir))


def rank_model_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "trees",
    baseline: str = "boosted",
) -> DataFrame:
    """Rank a family's registered models by a weighted score and report their gains over the baseline.

    Writes the result to ``variant_ranking``, where ``recommended_model`` is the top-ranked model.
    """
    variants_df = _read_registered_models(
        spark, data_dir, f"model_family = {literal(family)}"
    )
    stored_df = StageStore(spark, output_dir).write(
        "variant_ranking", comparison.rank_models(variants_df, baseline)
    )
    return stored_df.drop("n_test", "train_auc", "recommended_model")


def search_leaderboard(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top candidates of a stored hyperparameter search by validation ROC-AUC, with their overfitting gap.

    Candidates with a failed fit have no ROC-AUC for at least one fold and are excluded.
    """
    scores_df = read_table(spark, data_dir, "fold_scores")
    summary_df = comparison.summarize_folds(
        metrics.evaluate(scores_df, ["candidate_id", "fold", "split"])
    )
    n_folds = scores_df.selectExpr("count(DISTINCT fold)").scalar()
    complete_df = summary_df.withColumn("n_folds", n_folds).filter(
        "n_measured = 2 * n_folds"
    )
    leaderboard_df = comparison.leaderboard(complete_df, k).select(
        "candidate_id",
        "place",
        "mean_auc",
        "std_auc",
        "mean_train_auc",
        "auc_gap",
        "verdict",
    )
    params_df = read_table(spark, data_dir, "search_candidates").select(
        "candidate_id", "max_depth", "learning_rate"
    )
    return leaderboard_df.join(params_df, "candidate_id", "left")


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's ranking quality on its test contracts within each age, tenure and binding band."""
    contracts_df = read_table(spark, data_dir, "contracts")
    return diagnostics.segment_quality(
        read_scores(spark, data_dir, "test"), contracts_df, presets.BANDS
    )


def rule_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's ranking of its test contracts against a baseline of six business rules."""
    contracts_df = read_table(spark, data_dir, "contracts")
    return diagnostics.compare_with_rules(
        read_scores(spark, data_dir, "test"), contracts_df, presets.PROPENSITY_RULES
    )


def ensemble_evaluation(
    spark: SparkSession,
    data_dir: str,
    members: tuple[str, ...] = ("logistic", "boosted"),
) -> DataFrame:
    """Evaluate a mean-score ensemble against each of its member models on the same accounts."""
    metrics_df = metrics.evaluate(
        diagnostics.ensemble_scores(read_scores(spark, data_dir), members)
    )
    return metrics_df.selectExpr(
        "split", "model", "n_rows AS n_accounts", "roc_auc", "avg_precision"
    )


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored splits for leakage: customers with contracts in both a model's train and test sets."""
    return diagnostics.split_overlap(
        read_scores(spark, data_dir), read_table(spark, data_dir, "contracts")
    )


def warn_if_overfitting(metrics_df: DataFrame) -> None:
    """Log a warning for each model in a stored metrics table whose ROC-AUC gap exceeds ``MAX_AUC_GAP``."""
    gaps_df = comparison.compare_train_test(metrics_df).filter(
        f"auc_gap > {literal(comparison.MAX_AUC_GAP)}"
    )
    for model, gap in gaps_df.select("model", "auc_gap").toLocalIterator():
        log.warning(
            "%s may be overfitted: its train ROC-AUC exceeds its test ROC-AUC by %.4f",
            model,
            gap,
        )


def _read_registered_models(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    """Return metrics for registered models matching ``condition``. Other models' scores are dropped before ranking."""
    catalog_df = read_table(spark, data_dir, "model_catalog").filter(condition)
    scores_df = adaptive_broadcast_join(
        read_scores(spark, data_dir, "train", "test"),
        catalog_df.select("model"),
        ["model"],
    )
    return comparison.get_comparable_models(metrics.evaluate(scores_df), catalog_df)
