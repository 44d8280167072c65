"""Jobs that load the source tables, report on billing deliveries and incrementally update usage tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from offerlens import presets
from offerlens.concurrency import run_concurrently
from offerlens.functions import literal, named, quote
from offerlens.operators import incremental, usage
from offerlens.sources.schemas import ACCOUNT, BILLING_MONTH, RAW_TABLES
from offerlens.sources.stages import StageStore
from offerlens.sources.tables import (
    clean_table,
    create_local_table,
    read_table,
    list_table_files,
)


def load_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each raw table to a stage of the same name, nulling non-finite numbers and parsing the month as a date.

    Returns each stage's row, column and null counts as read back, and the number of nulls introduced by cleaning.
    """
    store = StageStore(spark, output_dir)

    def load_table(name: str) -> tuple:
        source_df = read_table(spark, data_dir, name)
        observation = Observation()
        stored_df = store.write(
            name,
            clean_table(
                source_df.observe(observation, *_row_and_null_count_exprs(source_df))
            ),
        )
        n_rows, n_nulls = stored_df.agg(*_row_and_null_count_exprs(stored_df)).first()
        return (
            name,
            n_rows,
            len(stored_df.columns),
            n_nulls,
            n_nulls - observation.get["nulls"],
        )

    base_schema = {"table_name": "string", "n_rows": "bigint", "n_columns": "int"}
    load_stats = run_concurrently(
        spark, [partial(load_table, name) for name in RAW_TABLES]
    )
    return create_local_table(
        spark,
        load_stats,
        base_schema | {"n_null_cells": "bigint", "n_nulled_cells": "bigint"},
    )


def period_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and total usage per raw billing period string, so that malformed periods stay visible."""
    usage_df = read_table(spark, data_dir, "monthly_usage").filter(
        f"{BILLING_MONTH} IS NOT NULL"
    )
    totals_df = usage.aggregate_usage(usage_df, BILLING_MONTH)
    return totals_df.selectExpr(
        BILLING_MONTH, "n_rows", "n_readings", "used_gb_avg AS avg_gb", "total_gb"
    )


def usage_month_grid(
    spark: SparkSession,
    data_dir: str,
    first: date = presets.FIRST_MONTH,
    last: date = presets.LAST_MONTH,
) -> DataFrame:
    """Report usage for every contract and billing month, exposing missing and duplicate deliveries."""
    contracts_df = read_table(spark, data_dir, "contracts")
    return usage.build_month_grid(
        contracts_df, read_table(spark, data_dir, "monthly_usage"), first, last
    )


def usage_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data usage and the number of over-limit accounts per billing date and tariff allowance."""
    return usage.aggregate_usage_by_allowance(
        read_table(spark, data_dir, "contracts"),
        read_table(spark, data_dir, "monthly_usage"),
    )


def refresh_usage_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = presets.REFRESH_WINDOW[0],
    end: date = presets.REFRESH_WINDOW[1],
    date_column: str = "day_dt",
    first_built: datetime = presets.FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Overwrite the date partitions ``[start, end)`` of the ``dated_usage`` stage to include late-arriving rows.

    If the stage does not exist yet, it is initialized from the rows loaded before ``first_built``.
    Returns the row count, account count and total usage of each billing date after the refresh.
    """
    valid_df, _ = usage.split_by_billing_date(
        read_table(spark, data_dir, "monthly_usage"), date_column
    )
    target = StageStore(spark, output_dir).stage("dated_usage")
    if target.head() is None:
        incremental.refresh_date_partitions(
            target,
            valid_df.filter(f"loaded_at < {literal(first_built)}"),
            column=date_column,
        )
    # Valid date strings sort chronologically, and a filter on the raw string is pushed down to skip other months.
    in_range_df = valid_df.filter(
        f"{BILLING_MONTH} >= '{start}' AND {BILLING_MONTH} < '{end}'"
    )
    stored_df = incremental.refresh_date_partitions(
        target, in_range_df, start, end, date_column
    )
    is_refreshed = f"{quote(date_column)} >= {literal(start)} AND {quote(date_column)} < {literal(end)}"
    return stored_df.groupBy(date_column).agg(
        *named(
            n_rows="count(*)",
            n_accounts=f"count(DISTINCT {ACCOUNT})",
            total_gb=usage.TOTAL_GB,
            refreshed=is_refreshed,
        )
    )


def merge_usage_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = presets.DELIVERY_CUTOFF,
) -> DataFrame:
    """Build the ``running_usage_rollup`` stage from the rows loaded before ``cutoff``, then merge in the rest.

    The totals match a full rebuild, and ``merge_action`` records what the latest merge changed.
    The stage tracks processed files, so later runs read only new ones. If a processed file was
    modified or deleted, the rollup is rebuilt. In both cases the table is replaced in a single commit.
    """
    rollup = StageStore(spark, output_dir).stage("running_usage_rollup")
    files = list_table_files(spark, data_dir, "monthly_usage")
    read_usage = partial(read_table, spark, data_dir, "monthly_usage")
    is_late = f"loaded_at >= {literal(cutoff)}"
    # Track each file as two deliveries: rows loaded before the cutoff, and rows loaded at or after it.
    early, late = (
        {f"{file_id} {period} {cutoff}": path for file_id, path in files.items()}
        for period in ("before", "since")
    )
    if rollup.head() is None:
        incremental.merge_rollup(
            rollup, read_usage(list(early.values())).filter(f"NOT {is_late}"), *early
        )

    merged_ids = incremental.get_merged_delivery_ids(rollup)
    if merged_ids <= {*early, *late}:
        new_early_df, new_late_df = (
            read_usage(
                [paths[delivery_id] for delivery_id in paths.keys() - merged_ids]
            )
            for paths in (early, late)
        )
        delivery_df = new_early_df.filter(f"NOT {is_late}").unionByName(
            new_late_df.filter(is_late)
        )
        incremental.merge_rollup(rollup, delivery_df, *{*early, *late} - merged_ids)
    else:
        incremental.rebuild_rollup(
            rollup, read_usage(list(files.values())), is_late, [*early, *late]
        )
    return rollup.read().select(
        ACCOUNT, "n_rows", "n_readings", "used_gb_avg", "merge_action"
    )


def upsert_monthly_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = presets.DELIVERY_CUTOFF,
) -> DataFrame:
    """Upsert the rows loaded before ``cutoff``, then the rest, into the ``current_usage`` stage.

    The stage keeps the latest record per account and billing date. Rows with an invalid billing
    month are written to ``usage_quarantine``.
    """
    store = StageStore(spark, output_dir)
    target = store.stage("current_usage")
    quarantine = store.stage("usage_quarantine")
    for delivery_id, delivery_df in _split_deliveries(spark, data_dir, cutoff).items():
        incremental.upsert_usage(target, quarantine, delivery_df, delivery_id)
    return target.read().select(ACCOUNT, "billing_date", "has_used_roaming", "used_gb")


def _split_deliveries(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> dict[str, DataFrame]:
    usage_df = read_table(spark, data_dir, "monthly_usage")
    timestamp = f"{cutoff:%Y%m%dT%H%M%S}"
    return {
        f"before_{timestamp}": usage_df.filter(f"loaded_at < {literal(cutoff)}"),
        f"since_{timestamp}": usage_df.filter(f"loaded_at >= {literal(cutoff)}"),
    }


def _row_and_null_count_exprs(df: DataFrame) -> list[Column]:
    return named(
        n_rows="count(*)",
        nulls=" + ".join(f"count_if({quote(name)} IS NULL)" for name in df.columns),
    )
