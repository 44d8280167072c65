"""Incremental updates to stored usage tables, avoiding a full rebuild from all billing rows.

Every update is a single atomic :class:`Stage` commit, so an interrupted run leaves the previous
version readable. All updates are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from offerlens.concurrency import run_concurrently
from offerlens.functions import case, is_in, literal, named, quote
from offerlens.operators.usage import READING, split_by_billing_date, with_mean_usage
from offerlens.sources.schemas import ACCOUNT
from offerlens.sources.stages import Stage

_ROLLUP_INPUT_EXPRS = {
    "n_rows": "1L",
    "n_readings": f"bigint({READING} IS NOT NULL)",
    "total_gb": f"coalesce({READING}, 0D)",
}


def refresh_date_partitions(
    target: Stage,
    source_df: DataFrame,
    start: date = date.min,
    end: date | None = None,
    column: str = "day_dt",
) -> DataFrame:
    """Overwrite the dates in ``[start, end)`` (all by default) of a table partitioned by ``column``.

    Partitions in the range that no longer have source rows are cleared. Other partitions are not rewritten.
    """
    filtered_df = source_df.filter(f"{quote(column)} >= {literal(start)}")
    if end is not None:
        filtered_df = filtered_df.filter(f"{quote(column)} < {literal(end)}")

    def in_range(day: str) -> bool:
        return start <= date.fromisoformat(day) and (
            end is None or date.fromisoformat(day) < end
        )

    target.replace_partitions(
        filtered_df.hint("rebalance", quote(column)), column, clear=in_range
    )
    return target.read()


def get_merged_delivery_ids(rollup: Stage) -> set[str]:
    """Return the IDs of the deliveries already merged into the rollup."""
    return set(rollup.details().get("deliveries", ()))


def merge_rollup(
    rollup: Stage, delivery_df: DataFrame, *delivery_ids: str
) -> DataFrame:
    """Merge the usage rows of one or more deliveries into the per-account rollup, unless already merged.

    ``merge_action`` records how the latest merge affected each account. Delivery IDs are committed
    atomically with the totals, so the two stay consistent if a run is interrupted.
    """
    merged_ids = get_merged_delivery_ids(rollup)
    existing_df = rollup.read()
    if existing_df is not None and merged_ids.issuperset(delivery_ids):
        return existing_df
    if duplicate_ids := merged_ids.intersection(delivery_ids):
        raise ValueError(
            f"some of these deliveries were merged before, such as {min(duplicate_ids)}"
        )
    inputs_df = _select_rollup_inputs(delivery_df, is_new="true")
    if existing_df is not None:
        inputs_df = inputs_df.unionByName(
            existing_df.select(ACCOUNT, *_ROLLUP_INPUT_EXPRS, *named(is_new="false"))
        )
    return _write_rollup(rollup, inputs_df, merged_ids.union(delivery_ids))


def rebuild_rollup(
    rollup: Stage, usage_df: DataFrame, is_new: str, delivery_ids: Iterable[str]
) -> DataFrame:
    """Overwrite the rollup in one commit, treating rows that match ``is_new`` as the latest delivery."""
    return _write_rollup(rollup, _select_rollup_inputs(usage_df, is_new), delivery_ids)


def upsert_usage(
    target: Stage, quarantine: Stage, delivery_df: DataFrame, delivery_id: str
) -> DataFrame:
    """Upsert a delivery into a table keyed by account and billing date.

    The latest row by ``loaded_at`` is kept, with ties broken by the greater ``used_gb``, then the greater
    roaming flag, so duplicates and delivery order do not affect the result. Only the billing dates in the
    delivery are rewritten. Rows without a valid month go to ``quarantine``, partitioned by delivery ID.
    """
    valid_df, invalid_df = split_by_billing_date(delivery_df)
    quarantine_df = invalid_df.select(
        "*", *named(delivery_id=literal(delivery_id))
    ).hint("rebalance")
    run_concurrently(
        delivery_df.sparkSession,
        [
            lambda: _upsert_date_partitions(target, valid_df),
            lambda: quarantine.replace_partitions(quarantine_df, "delivery_id"),
        ],
    )
    return target.read()


def _select_rollup_inputs(usage_df: DataFrame, is_new: str) -> DataFrame:
    return usage_df.select(ACCOUNT, *named(**_ROLLUP_INPUT_EXPRS, is_new=is_new))


def _write_rollup(
    rollup: Stage, inputs_df: DataFrame, delivery_ids: Iterable[str]
) -> DataFrame:
    action_expr = case(
        [("min(is_new)", "'inserted'"), ("max(is_new)", "'updated'")], "'unchanged'"
    )
    totals_df = inputs_df.groupBy(ACCOUNT).agg(
        *named(
            **{name: f"sum({name})" for name in _ROLLUP_INPUT_EXPRS},
            merge_action=action_expr,
        )
    )
    return rollup.write(
        with_mean_usage(totals_df), lambda: {"deliveries": sorted(delivery_ids)}
    )


def _upsert_date_partitions(target: Stage, updates_df: DataFrame) -> None:
    keys = [ACCOUNT, "billing_date"]
    usage_df = updates_df.select(
        *keys, "loaded_at", *named(used_gb=READING), "has_used_roaming"
    )
    existing_df = target.read()
    if existing_df is not None:
        affected_dates = [
            row.billing_date
            for row in usage_df.select("billing_date").distinct().collect()
        ]
        usage_df = usage_df.unionByName(
            existing_df.filter(is_in("billing_date", affected_dates))
        )
    latest_df = usage_df.groupBy(*keys).agg(
        *named(winner="max(struct(loaded_at, used_gb, has_used_roaming))")
    )
    target.replace_partitions(
        latest_df.select(*keys, "winner.*").hint("rebalance", "billing_date"),
        "billing_date",
    )
