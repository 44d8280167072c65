"""Exact running totals, ranks and top-k queries that avoid sorting a large group in a single task.

``Window.partitionBy("model")`` sends all of a model's rows to a single task. This module instead
range-partitions rows into slices of similar size. Each slice is sorted independently and offset by the
total of the preceding slices. Slice boundaries affect only task balance, never the result.

``order_by`` is a list of non-null expressions, sorted ascending; negate a number to sort it descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from offerlens.functions import array, constant, named, quote, struct
from offerlens.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 2**15
MIN_SLICE_ROWS = 20_000

_ONE_SLICE = "0"


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to keep each one smaller than a shuffle partition."""
    return min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)


def sort_key_expr(order_by: Sequence[str]) -> str:
    """Combine the ``order_by`` expressions into a single sort key with the same ordering."""
    return (
        order_by[0]
        if len(order_by) == 1
        else struct({f"k{i}": expr for i, expr in enumerate(order_by)})
    )


def compute_range_slice_expr(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> str:
    """Scan ``df`` once and return an expression that assigns each row a slice number in sort order.

    The key with the smallest hash in each hash bucket becomes a boundary. This samples distinct keys
    uniformly, regardless of their frequency, and collects at most :func:`get_slice_count` of them.
    Small tables get fewer slices, down to one.
    """
    keyed_df = df.select(
        *named(
            key=sort_key_expr(order_by),
            draw=f"xxhash64({', '.join([*map(quote, by), *order_by])})",
        )
    )
    buckets = keyed_df.groupBy(
        *named(slot=f"pmod(draw, {get_slice_count(df.sparkSession)})")
    )
    samples = sorted(
        buckets.agg(*named(key="min_by(key, draw)", n_rows="count(*)")).collect()
    )
    keys = sorted(
        {
            row.key
            for row in samples[: sum(row.n_rows for row in samples) // MIN_SLICE_ROWS]
        }
    )
    if not keys:
        return _ONE_SLICE
    cuts = [key.asDict() if isinstance(key, Row) else key for key in keys]
    return _binary_search_expr(
        sort_key_expr(order_by),
        constant(cuts, f"array<{dict(keyed_df.dtypes)['key']}>"),
        len(cuts),
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    *,
    slices: str | None = None,
    with_next: bool = False,
) -> DataFrame:
    """Add a running total ``cum_x`` and a group total ``all_x`` for each column ``x`` in ``value_cols``.

    ``order_by`` must be unique within a group, so aggregate ties first. ``with_next`` also adds
    ``next_x``, the next row's value. The ``slices`` expression can be computed from a table with the
    same keys that is cheaper to scan than ``df``, such as the rows before aggregation.
    """
    slices = slices or compute_range_slice_expr(df, order_by, by)
    keyed_df = df.select("*", *named(_key=sort_key_expr(order_by)))
    if slices == _ONE_SLICE:
        return _running_totals_single_window(keyed_df, value_cols, by, with_next).drop(
            "_key"
        )
    return _running_totals_by_slice(
        keyed_df.select("*", *named(_slice=slices)), value_cols, by, with_next
    ).drop("_key", "_slice")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number ``place`` and the group size ``n_places``. ``order_by`` must be unique."""
    numbered_df = with_running_totals(
        df.withColumn("_one", lit(1)), order_by, ["_one"], by
    )
    return numbered_df.withColumnsRenamed(
        {"cum__one": "place", "all__one": "n_places"}
    ).drop("_one")


def top_k(
    df: DataFrame, k: int, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``place``. ``order_by`` must be unique.

    For a small ``k``, Spark limits each input partition before the shuffle. Above
    ``windowGroupLimitThreshold`` that optimization does not apply, so all rows are ranked in slices.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_row_number(df, order_by, by).filter(f"place <= {k}")
        return ranked_df.withColumn("place", F.expr("int(place)")).drop("n_places")
    if not by:
        df = df.orderBy(*map(F.expr, order_by)).limit(k)
    return df.select(
        "*", *named(place=f"row_number() OVER ({_window_spec(by, *order_by)})")
    ).filter(f"place <= {k}")


def _binary_search_expr(key: str, cuts: str, n_cuts: int) -> str:
    """Build a binary search expression that counts the entries of the sorted array ``cuts`` at or below ``key``."""
    steps = array(str(2**power) for power in reversed(range(n_cuts.bit_length())))
    return f"aggregate({steps}, 0, (_n, _step) -> IF({key} >= get({cuts}, _n + _step - 1), _n + _step, _n))"


def _running_totals_single_window(
    rows: DataFrame, value_cols: Sequence[str], by: Sequence[str], with_next: bool
) -> DataFrame:
    window_exprs = {}
    for col in value_cols:
        window_exprs[f"cum_{col}"] = (
            f"sum({col}) OVER ({_window_spec(by, '_key')} ROWS UNBOUNDED PRECEDING)"
        )
        window_exprs[f"all_{col}"] = f"sum({col}) OVER ({_window_spec(by)})"
        if with_next:
            window_exprs[f"next_{col}"] = (
                f"lead({col}) OVER ({_window_spec(by, '_key')})"
            )
    return rows.select("*", *named(**window_exprs))


def _running_totals_by_slice(
    rows: DataFrame, value_cols: Sequence[str], by: Sequence[str], with_next: bool
) -> DataFrame:
    """Compute running totals per slice. A null-keyed offset row sorts first and supplies the cross-slice values."""
    group_window = _window_spec(by, "_slice")
    slice_window = _window_spec([*by, "_slice"], "_key NULLS FIRST")
    running_window = f"{slice_window} ROWS UNBOUNDED PRECEDING"
    agg_exprs, offset_exprs, window_exprs = {}, {}, {}
    for col in value_cols:
        agg_exprs[col] = f"sum({col})"
        offset_exprs[col] = (
            f"sum({col}) OVER ({group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        offset_exprs[f"all_{col}"] = f"sum({col}) OVER ({_window_spec(by)})"
        window_exprs[f"cum_{col}"] = f"sum({col}) OVER ({running_window})"
        window_exprs[f"all_{col}"] = f"first(all_{col}) OVER ({running_window})"
        if with_next:
            agg_exprs[f"first_{col}"] = f"min_by({col}, _key)"
            offset_exprs[f"next_{col}"] = f"lead(first_{col}) OVER ({group_window})"
            window_exprs[f"next_{col}"] = (
                f"coalesce(lead({col}) OVER ({slice_window}), first(next_{col}) OVER ({running_window}))"
            )

    slice_keys = [*map(quote, by), "_slice"]
    offsets_df = (
        rows.groupBy(*slice_keys)
        .agg(*named(**agg_exprs))
        .select(*slice_keys, *named(**offset_exprs))
    )
    combined_df = rows.unionByName(offsets_df, allowMissingColumns=True)
    return combined_df.select(*map(quote, rows.columns), *named(**window_exprs)).filter(
        "_key IS NOT NULL"
    )


def _window_spec(by: Sequence[str], *order_by: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    return (
        f"{partition_clause} ORDER BY {', '.join(order_by)}"
        if order_by
        else partition_clause
    )
