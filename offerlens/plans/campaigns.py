"""Jobs that build campaigns from stored scores and publish the results for downstream teams."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlens import presets
from offerlens.concurrency import run_concurrently
from offerlens.functions import is_finite, literal, named
from offerlens.operators import calibration, curves, drift, targeting
from offerlens.operators.metrics import THRESHOLD
from offerlens.operators.reshaping import union_with_source
from offerlens.sources import publishing
from offerlens.sources.schemas import ACCOUNT
from offerlens.sources.stages import StageStore
from offerlens.sources.tables import read_scores, read_table
from offerlens.sources.workspace import materialize


def campaign_targeting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: tuple[float, ...] = presets.TARGETING_THRESHOLDS,
) -> DataFrame:
    """Build the targeting plan: the number of test contracts selected at each threshold and their conversion rate.

    Writes the plan to ``targeting_plan`` and each model's ten highest-scoring test contracts to ``top_targets``.
    """
    scores_df = read_scores(spark, data_dir, "test")
    store = StageStore(spark, output_dir)
    plan_df = targeting.threshold_table(scores_df, thresholds).selectExpr(
        "model",
        "threshold",
        "n_targeted",
        "n_upsold",
        "precision_score AS conversion_rate",
    )
    stages = {
        "targeting_plan": plan_df,
        "top_targets": targeting.top_targets(scores_df),
    }
    return run_concurrently(
        spark, [partial(store.write, name, df) for name, df in stages.items()]
    )[0]


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[float, ...] = presets.SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute the precision-recall trade-off across thresholds on each model's test contracts."""
    return targeting.threshold_table(
        read_scores(spark, data_dir, "test"), thresholds
    ).drop("n_upsold")


def top_targets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each model's ``k`` highest-scoring test contracts, with predicted class and actual label."""
    return targeting.top_targets(read_scores(spark, data_dir, "test"), k)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains (upsells captured) by score decile on the test split."""
    return curves.gains_by_decile(read_scores(spark, data_dir, "test"), ["model"])


def score_drift(
    spark: SparkSession,
    data_dir: str,
    significance: float = drift.SIGNIFICANCE,
    min_distance: float = drift.MIN_DISTANCE,
) -> DataFrame:
    """Measure each model's score drift, to check that thresholds select the same share of test and live accounts."""
    return drift.compute_score_drift(
        read_scores(spark, data_dir), significance, min_distance
    )


def campaign_profit_curve(
    spark: SparkSession,
    data_dir: str,
    model: str = presets.CAMPAIGN_MODEL,
    economics: targeting.CampaignEconomics = targeting.CampaignEconomics(),
    n_steps: int = 20,
) -> DataFrame:
    """Estimate profit by targeting depth on live accounts from upsell probabilities, monthly charges and contact cost.

    Class-weighted scores overestimate the upsell probability, so they are first calibrated on the model's test rows.
    """

    def read_split_scores(split: str) -> DataFrame:
        scores_df = read_scores(spark, data_dir, split).filter(
            f"model = {literal(model)} AND {is_finite('score')}"
        )
        return scores_df.select("model", ACCOUNT, "label", "score").distinct()

    calibrated_df = calibration.apply_isotonic(
        read_split_scores("live"), calibration.fit_isotonic(read_split_scores("test"))
    )
    return targeting.profit_curve(
        calibrated_df, read_table(spark, data_dir, "contracts"), economics, n_steps
    )


def campaign_customer_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = presets.CAMPAIGN_MODEL,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Write the ranked ``call_list``, with one row per targeted customer and their highest-scoring contract."""
    targets_df = targeting.target_list(read_scores(spark, data_dir), model, threshold)
    call_list_df = targeting.call_list(
        targets_df, read_table(spark, data_dir, "contracts")
    )
    return StageStore(spark, output_dir).write("call_list", call_list_df)


def publish_versioned_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "campaign_targets",
    versions: Mapping[int, float] = presets.TARGET_LIST_VERSIONS,
    latest: int = presets.LATEST_TARGET_LIST,
    replace_table: bool = False,
) -> DataFrame:
    """Publish a target list per version and threshold, with a view pointing to the ``latest`` version.

    Later versions are previews. If ``name`` is an existing table, ``replace_table`` allows the view
    to replace it. Returns the row count and minimum score of each relation as read from the catalog.
    """
    if latest not in versions:
        raise ValueError(
            f"the latest version, {latest}, is not among those to publish: {list(versions)}"
        )
    store = StageStore(spark, output_dir)
    scores_df = read_scores(spark, data_dir)
    all_targets_df = materialize(
        targeting.target_list(scores_df, presets.CAMPAIGN_MODEL, min(versions.values()))
    )
    for version, threshold in versions.items():
        targets_df = all_targets_df.filter(f"score >= {literal(threshold)}")
        publishing.publish_version(
            store, targets_df, name, version, latest, replace_table
        )

    def summarize_relation(relation: str) -> DataFrame:
        is_view = literal(publishing.is_view(spark, relation))
        return spark.table(relation).agg(
            *named(is_view=is_view, n_rows="count(*)", min_score="min(score)")
        )

    relations = [
        name,
        *(publishing.versioned_name(name, version) for version in versions),
    ]
    return union_with_source(
        {relation: summarize_relation(relation) for relation in relations},
        "relation_name",
    )


def audited_score_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tables: int = publishing.MAX_EXPORTED_TABLES,
) -> DataFrame:
    """Export each registered model's scores to a separate table, recording its row count, definition and owner.

    The tables are written to the ``score_exports`` stage; ``score_export_audit`` also records their locations.
    A catalog with more than ``max_tables`` models is treated as an error, and the entire export is rejected.
    """
    store = StageStore(spark, output_dir)
    audit_df = publishing.export_with_audit(
        store.stage("score_exports"),
        read_scores(spark, data_dir).filter(is_finite("score")),
        "model",
        owners=read_table(spark, data_dir, "model_catalog"),
        definition="All rows of model_scores with a finite score",
        max_tables=max_tables,
    )
    return store.write("score_export_audit", audit_df).drop("location")
