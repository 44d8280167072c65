"""Exact and approximate order statistics of numeric series.

The built-in ``percentile`` holds every distinct value of a column in one task's memory. The exact
statistics here use a *distribution* instead: a distributed frequency table with one row per series
and distinct ``value``, along with its count ``n``. The source is scanned only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from offerlens.functions import array, inline, is_finite, literal, named, quote
from offerlens.operators.ordering import with_running_totals
from offerlens.operators.reshaping import (
    unpivot_columns,
    column_name_expr,
    union_with_source,
)
from offerlens.session import get_shuffle_partitions
from offerlens.sources.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
COLUMN_KEY = ("column_name",)
TABLE_COLUMN_KEY = ("table_name", "column_name")

# Floating-point sums depend on summation order, so values within this tolerance are treated as equal.
TOLERANCE = 1e-9


def compute_distribution(
    df: DataFrame, columns: Sequence[str], data_type: str = "double"
) -> DataFrame:
    """Compute the distribution of each column, keyed by ``column_name``."""
    return materialize(_count_column_values(df, columns, data_type))


def compute_table_distributions(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]],
    data_type: str = "double",
) -> DataFrame:
    """Compute the distributions of the listed columns of several tables, keyed by table and column name."""
    return materialize(
        union_with_source(
            {
                name: _count_column_values(tables[name], columns[name], data_type)
                for name in columns
            }
        )
    )


def compute_quantiles(
    counts: DataFrame, by: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of a distribution: one row per series, one column per fraction."""
    cumulative = with_running_totals(counts, ["value"], ["n"], by)
    return cumulative.groupBy(*by).agg(
        *named(
            **{name: _quantile_expr(fraction) for name, fraction in fractions.items()}
        )
    )


def compute_column_quantiles(
    df: DataFrame, requested: Sequence[tuple[str, float]]
) -> dict[tuple[str, float], float | None]:
    """Return the exact quantile for each ``(column, fraction)``, or None if the column has no finite values."""
    if not requested:
        return {}
    counts = compute_distribution(df, sorted({column for column, _ in requested}))
    aliases = {
        fraction: f"q{i}"
        for i, fraction in enumerate(sorted({fraction for _, fraction in requested}))
    }
    quantiles = compute_quantiles(
        counts, COLUMN_KEY, {alias: fraction for fraction, alias in aliases.items()}
    )
    rows_by_column = {row.column_name: row.asDict() for row in quantiles.collect()}
    return {
        (column, fraction): rows_by_column.get(column, {}).get(aliases[fraction])
        for column, fraction in requested
    }


def describe(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per series of a distribution."""
    cumulative = with_running_totals(
        counts.select("*", *named(mass="n * value")), ["value"], ["n", "mass"], by
    )
    sum_of_squares = "IF(count(*) = 1, 0D, sum(n * pow(value - all_mass / all_n, 2)))"
    return cumulative.groupBy(*by).agg(
        *named(
            n_values="sum(n)",
            mean_value="sum(mass) / sum(n)",
            std_value=f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
            min_value="min(value)",
            **{name: _quantile_expr(fraction) for name, fraction in QUARTILES.items()},
            max_value="max(value)",
        )
    )


def compute_box_stats(
    df: DataFrame, column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return one row of box-plot statistics. Outliers lie more than ``iqr_multiplier`` IQRs outside the quartiles."""
    counts = compute_distribution(df, [column])
    quartiles = compute_quantiles(
        counts, COLUMN_KEY, QUARTILES
    ).first() or dict.fromkeys(QUARTILES)
    counts_with_quartiles = counts.select(
        "*",
        *named(**{name: f"double({literal(quartiles[name])})" for name in QUARTILES}),
    )
    fence_offset = f"({literal(iqr_multiplier)} * (p75 - p25) + {literal(TOLERANCE)})"
    is_low_outlier = f"value < p25 - {fence_offset}"
    is_high_outlier = f"value > p75 + {fence_offset}"
    inlier_value = f"IF({is_low_outlier} OR {is_high_outlier}, NULL, value)"
    return counts_with_quartiles.agg(
        *named(
            n_values="coalesce(sum(n), 0)",
            **{name: f"max({name})" for name in QUARTILES},
            whisker_low=f"least(min({inlier_value}), max(p25))",
            whisker_high=f"greatest(max({inlier_value}), max(p75))",
            n_low_outliers=f"coalesce(sum(IF({is_low_outlier}, n, 0)), 0)",
            n_high_outliers=f"coalesce(sum(IF({is_high_outlier}, n, 0)), 0)",
        )
    )


def compute_drift(df: DataFrame, columns: Sequence[str], is_known: str) -> DataFrame:
    """Measure drift per column between the reference rows matching ``is_known`` and the remaining (new) rows.

    The columns must not contain nulls. Returns both row counts and means, the exact Kolmogorov-Smirnov distance,
    and the number of new values outside the reference range. The last two compare values rounded to nine
    decimals, and are null if either sample is empty.
    """
    unpivoted = unpivot_columns(
        df.select(*map(quote, columns), *named(_known=f"({is_known}) IS TRUE")),
        columns,
        keep=["_known"],
    )
    count_exprs = {"known": "count_if(_known)", "new": "count_if(NOT _known)"}
    sum_exprs = {
        "known_sum": "sum(IF(_known, value, 0))",
        "new_sum": "sum(IF(_known, 0, value))",
    }
    # round() converts to decimal and is slow, so skip it for whole numbers.
    rounded_value = "IF(value = rint(value), value, round(value, 9))"
    counts = materialize(
        unpivoted.groupBy("position", *named(level=rounded_value)).agg(
            *named(**count_exprs, **sum_exprs)
        )
    )
    is_out_of_range = "known = 0 AND cum_known IN (0, all_known)"
    grouped = (
        with_running_totals(counts, ["level"], list(count_exprs), ["position"])
        .unionByName(
            df.sparkSession.range(0, len(columns), 1, 1).toDF("position"),
            allowMissingColumns=True,
        )
        .groupBy(*named(column_name=column_name_expr("int(position)", columns)))
    )
    return grouped.agg(
        *named(
            n_known="nvl(sum(known), 0)",
            n_new="nvl(sum(new), 0)",
            mean_known="try_divide(sum(known_sum), sum(known))",
            mean_new="try_divide(sum(new_sum), sum(new))",
            ks_distance="max(abs(try_divide(cum_known, all_known) - try_divide(cum_new, all_new)))",
            n_outside=f"IF(sum(known) > 0 AND sum(new) > 0, sum(IF({is_out_of_range}, new, 0)), NULL)",
        )
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    fractions: Sequence[float] = tuple(QUARTILES.values()),
    rank_error: float = 0.00025,
) -> DataFrame:
    """Return one ``(fraction, n_values, estimate)`` row per fraction, using a mergeable sketch of the finite values."""
    sketch_expr = f"percentile_approx(double({quote(column)}), {array(map(literal, fractions))}, {round(1 / rank_error)})"
    # Each task produces a sketch and a single task merges them all, so limit the scan to a few tasks per core.
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )
    summary = (
        df.filter(is_finite(quote(column)))
        .coalesce(n_partitions)
        .agg(*named(n_values="count(*)", estimates=sketch_expr))
    )
    return summary.select(
        inline(
            {
                "fraction": literal(fraction),
                "n_values": "n_values",
                "estimate": f"estimates[{i}]",
            }
            for i, fraction in enumerate(fractions)
        )
    )


def _count_column_values(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    non_null_values = unpivot_columns(df, columns, data_type).filter(
        "value IS NOT NULL"
    )
    counts = non_null_values.groupBy("position", "value").agg(*named(n="count(*)"))
    return counts.select(
        *named(column_name=column_name_expr("position", columns)), "value", "n"
    )


def _quantile_expr(fraction: float) -> str:
    """Build an aggregate over cumulative counts that interpolates the value at position ``fraction * (size - 1)``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a quantile's fraction lies from 0 to 1, got {fraction}")
    position = f"{literal(float(fraction))} * (all_n - 1)"
    lower = f"min(IF(cum_n > floor({position}), value, NULL))"
    upper = f"min(IF(cum_n > ceil({position}), value, NULL))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
