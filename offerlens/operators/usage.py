"""Monthly data usage per account, period and allowance.

A *reading* is a usage row with a finite ``used_gb``. Usage is always aggregated before it is joined to
contracts, so a skewed key (a catch-all account with a large share of the rows) never overloads one task.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame

from offerlens.functions import (
    finite,
    is_binary,
    is_finite,
    is_in,
    literal,
    named,
    ratio_or_zero,
    strict_date,
)
from offerlens.session import get_shuffle_partitions
from offerlens.sources.schemas import ACCOUNT, BILLING_MONTH

READING = finite("used_gb")
TOTAL_GB = f"coalesce(sum({READING}), 0D)"

# Mean usage / (allowance + 1); 0 if there is no usage, no allowance (0) or an unlimited allowance (-1).
USAGE_RATIO = ratio_or_zero("used_gb_avg", "nullif(available_gb, 0) + 1D")

# Approximate upper bound on the rows a single task buffers and sorts when building the month grid.
GRID_ROWS_PER_TASK = 500_000


def aggregate_usage(usage: DataFrame, *by: str) -> DataFrame:
    """Compute ``n_rows``, ``n_readings``, ``total_gb`` and ``used_gb_avg`` per group. Supports streaming."""
    totals_df = usage.groupBy(*by).agg(
        *named(n_rows="count(*)", n_readings=f"count({READING})", total_gb=TOTAL_GB)
    )
    return with_mean_usage(totals_df)


def with_mean_usage(totals_df: DataFrame) -> DataFrame:
    """Derive ``used_gb_avg`` from the sum and count, which unlike a mean can be merged."""
    return totals_df.select("*", *named(used_gb_avg="try_divide(total_gb, n_readings)"))


def usage_rollup(usage: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_usage` per account, over all rows regardless of billing month."""
    return aggregate_usage(usage, ACCOUNT)


def attach_usage(
    contracts: DataFrame, rollup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Enrich contracts with ``n_readings``, ``used_gb_avg`` and ``usage_to_available_ratio``."""
    joined_df = contracts.join(
        rollup_df.select(ACCOUNT, "n_readings", "used_gb_avg"), ACCOUNT, how
    )
    return joined_df.select(
        *contracts.columns,
        *named(
            n_readings="coalesce(n_readings, 0)",
            used_gb_avg="used_gb_avg",
            usage_to_available_ratio=USAGE_RATIO,
        ),
    )


def split_by_billing_date(
    usage: DataFrame, date_column: str = "billing_date"
) -> tuple[DataFrame, DataFrame]:
    """Split usage into rows with valid and invalid billing months, adding the parsed date to the valid rows."""
    parsed_df = usage.select("*", *named(**{date_column: strict_date(BILLING_MONTH)}))
    return parsed_df.dropna(subset=[date_column]), usage.filter(
        f"{strict_date(BILLING_MONTH)} IS NULL"
    )


def list_month_starts(first: date, last: date) -> list[date]:
    """Return the month start dates between ``first`` and ``last``, inclusive."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [
        start
        for month in months
        if (start := date(month // 12, month % 12 + 1, 1)) >= first
    ]


def build_month_spine(keys: DataFrame, first: date, last: date) -> DataFrame:
    """Explode each row into one row per ``billing_month`` in :func:`list_month_starts`."""
    month_literals = ", ".join(map(literal, list_month_starts(first, last)))
    return keys.select(
        "*",
        *named(billing_month=f"explode(CAST(array({month_literals}) AS array<date>))"),
    )


def build_month_grid(
    contracts: DataFrame, usage: DataFrame, first: date, last: date
) -> DataFrame:
    """Compute ``n_rows`` and ``used_gb_avg`` for every contract and month, exposing gaps and duplicates.

    The (account, month) key is nearly unique, so aggregating a whole file or shuffle partition would hold all its
    rows in memory. The partition count therefore scales with the row count. Rows are first repartitioned by key,
    salted with the source partition ID to spread a skewed account; the subtotals are then repartitioned by key.
    """
    months = list_month_starts(first, last)
    key_cols = [ACCOUNT, "billing_month"]
    n_rows = max(usage.count(), contracts.count() * len(months))
    n_partitions = max(
        get_shuffle_partitions(usage.sparkSession),
        math.ceil(n_rows / GRID_ROWS_PER_TASK),
    )
    in_range_df = usage.filter(is_in(BILLING_MONTH, map(date.isoformat, months)))
    derived_cols = named(
        billing_month=f"try_cast({BILLING_MONTH} AS date)",
        source="spark_partition_id()",
    )
    salted_df = in_range_df.select(ACCOUNT, "used_gb", *derived_cols).repartition(
        n_partitions, *key_cols, "source"
    )
    subtotals_df = aggregate_usage(salted_df, *key_cols, "source").repartition(
        n_partitions, *key_cols
    )
    sum_exprs = named(
        n_rows="sum(n_rows)", n_readings="sum(n_readings)", total_gb="sum(total_gb)"
    )
    spine_df = build_month_spine(contracts.select(ACCOUNT), first, last).repartition(
        n_partitions, *key_cols
    )
    grid_df = spine_df.join(
        with_mean_usage(subtotals_df.groupBy(*key_cols).agg(*sum_exprs)),
        key_cols,
        "left",
    )
    return grid_df.select(
        *key_cols, *named(n_rows="coalesce(n_rows, 0)"), "used_gb_avg"
    )


def aggregate_usage_by_allowance(contracts: DataFrame, usage: DataFrame) -> DataFrame:
    """Aggregate usage, roaming and over-limit accounts by billing date and allowance, excluding unlimited plans."""
    readings_df, _ = split_by_billing_date(usage.filter(is_finite("used_gb")))
    per_account_df = readings_df.groupBy(ACCOUNT, "billing_date").agg(
        *named(
            readings="count(*)",
            total_gb="sum(used_gb)",
            peak_gb="max(used_gb)",
            roamed="count_if(has_used_roaming = 1)",
            roaming_known=f"count_if({is_binary('has_used_roaming')})",
        )
    )
    allowances_df = contracts.filter("available_gb >= 0").select(
        ACCOUNT, "available_gb"
    )
    return (
        per_account_df.join(allowances_df, ACCOUNT)
        .groupBy("billing_date", "available_gb")
        .agg(
            *named(
                n_readings="sum(readings)",
                n_accounts="count(*)",
                avg_gb="sum(total_gb) / sum(readings)",
                n_over_accounts="count_if(peak_gb > available_gb)",
                roaming_rate="try_divide(sum(roamed), sum(roaming_known))",
            )
        )
    )
