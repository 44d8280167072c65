"""Streaming jobs that reuse the batch operators and therefore produce the same results.

Each job streams a source directory and returns its output table. When restarted with the same
``output_dir``, it resumes from its checkpoint. No job sets a watermark: billing corrections and retried
writes arrive months late and must still be processed, so state is kept per key rather than per time window.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from offerlens import presets
from offerlens.functions import finite, is_finite, named
from offerlens.models.saved import UpsellModel
from offerlens.operators import contacts, metrics, segments, usage
from offerlens.operators.joins import semi_join_batch
from offerlens.plans.study import Study
from offerlens.plans.training import scoring_model
from offerlens.sources.schemas import ACCOUNT, CUSTOMER, LABEL
from offerlens.sources.stages import Stage, StageStore
from offerlens.sources.tables import create_local_table, read_stream, read_table
from offerlens.sources.workspace import cached
from offerlens.streaming.copies import deduplicate_stream
from offerlens.streaming.sinks import Pace, batch_sink, file_sink, upsert_sink

CATCH_UP = Pace()


def stream_usage_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest billing rows into ``landed_usage``, partitioned by load date, and summarize by load and billing date.

    Rows with an invalid billing month go to ``landing_quarantine``. Both outputs are plain Parquet directories.
    """
    root = StageStore(spark, output_dir).root
    landing_path = f"{root}/landed_usage"
    quarantine_path = f"{root}/landing_quarantine"
    valid_df, invalid_df = usage.split_by_billing_date(
        read_stream(spark, data_dir, "monthly_usage", pace.files_per_batch)
    )
    dated_df = valid_df.select("*", *named(day_dt="date(loaded_at)"))
    pace.run(
        spark,
        file_sink(dated_df, landing_path, ["day_dt"]),
        file_sink(invalid_df, quarantine_path),
    )
    landed_df = spark.read.schema(dated_df.schema).parquet(landing_path)
    return landed_df.groupBy("day_dt", "billing_date").agg(
        *named(n_rows="count(*)", total_gb=usage.TOTAL_GB)
    )


def stream_usage_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each contract's mean data usage and usage-to-allowance ratio into the ``live_usage_features`` stage."""
    readings_df = read_stream(
        spark, data_dir, "monthly_usage", pace.files_per_batch
    ).filter(is_finite("used_gb"))
    allowances_df = read_table(spark, data_dir, "contracts").select(
        ACCOUNT, "available_gb"
    )

    @contextmanager
    def join_allowances(rollup_df: DataFrame) -> Iterator[DataFrame]:
        with cached(rollup_df):
            yield usage.attach_usage(
                semi_join_batch(allowances_df, rollup_df, ACCOUNT), rollup_df, "inner"
            ).drop("available_gb")

    stage = StageStore(spark, output_dir).stage("live_usage_features")
    pace.run(
        spark,
        upsert_sink(usage.usage_rollup(readings_df), stage, [ACCOUNT], join_allowances),
    )
    columns = {
        ACCOUNT: "bigint",
        "n_readings": "bigint",
        "used_gb_avg": "double",
        "usage_to_available_ratio": "double",
    }
    return _read_stage_or_empty(stage, columns)


def stream_interaction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each customer's contact features into the ``live_interaction_features`` stage."""
    features_df = contacts.contact_features(
        read_stream(spark, data_dir, "interactions", pace.files_per_batch)
    )
    return _run_upsert_stream(
        features_df, [CUSTOMER], "live_interaction_features", output_dir, pace
    )


def stream_segment_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert upsell rates by age, tenure and binding band into the ``live_segment_rates`` stage."""
    contracts_df = read_stream(spark, data_dir, "contracts", pace.files_per_batch)
    rates_df = segments.compute_observed_rates(contracts_df, LABEL, presets.BANDS)
    return _run_upsert_stream(
        rates_df, ["dimension", "segment"], "live_segment_rates", output_dir, pace
    )


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each model's daily volume, failures, mean score and confusion counts into the ``score_monitor`` stage.

    Duplicate scores are counted once, no matter how late they arrive.
    """
    scores_df = deduplicate_stream(
        read_stream(spark, data_dir, "model_scores", pace.files_per_batch),
        ["model", ACCOUNT],
    )
    daily_metrics_df = scores_df.groupBy(
        "model", "split", *named(scored_on="date(scored_at)")
    ).agg(
        *named(
            n_accounts="count(*)",
            n_failed=f"count_if({finite('score')} IS NULL)",
            mean_score=f"avg({finite('score')})",
            **metrics.confusion_count_exprs(),
        )
    )
    return _run_upsert_stream(
        daily_metrics_df,
        ["model", "split", "scored_on"],
        "score_monitor",
        output_dir,
        pace,
    )


def stream_score_contracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Score contracts as they arrive and append the results to the ``live_predictions`` stage.

    Uses the saved ``scoring_model`` and trains one only if none exists, so a restart never
    changes the model just because more contracts have arrived.
    """
    pipeline = Study(spark, data_dir, output_dir)
    model_stage = pipeline.store.stage("scoring_model")
    model = UpsellModel.load(
        model_stage if model_stage.head() else scoring_model(pipeline)
    )
    rollup_df = pipeline.usage.read()
    contact_features_df = pipeline.contacts.read()

    @contextmanager
    def score_batch(batch_df: DataFrame) -> Iterator[DataFrame]:
        with cached(batch_df):
            yield model.predict(
                batch_df,
                semi_join_batch(rollup_df, batch_df, ACCOUNT),
                semi_join_batch(contact_features_df, batch_df, CUSTOMER),
            )

    predictions_stage = pipeline.store.stage("live_predictions")
    pace.run(
        spark,
        batch_sink(
            read_stream(spark, data_dir, "contracts", pace.files_per_batch),
            predictions_stage,
            score_batch,
        ),
    )
    return _read_stage_or_empty(
        predictions_stage, {ACCOUNT: "bigint", "score": "double", "predicted": "int"}
    )


def _run_upsert_stream(
    aggregated_df: DataFrame,
    keys: list[str],
    stage_name: str,
    output_dir: str | None,
    pace: Pace,
) -> DataFrame:
    stage = StageStore(aggregated_df.sparkSession, output_dir).stage(stage_name)
    pace.run(stage.spark, upsert_sink(aggregated_df, stage, keys))
    return _read_stage_or_empty(stage, dict(aggregated_df.dtypes))


def _read_stage_or_empty(stage: Stage, columns: dict[str, str]) -> DataFrame:
    """Return the stream's output table, or an empty DataFrame if no source file has arrived yet."""
    df = stage.read()
    return (
        create_local_table(stage.spark, [], columns)
        if df is None
        else df.select(*columns)
    )
