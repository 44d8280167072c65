"""Data profiling: row counts, missing values, distinct counts and value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from offerlens.functions import inline, literal, named
from offerlens.operators.ordering import with_running_totals
from offerlens.operators.reshaping import missing_to_null_exprs

_NUM_SKETCHES = 32
_SKETCH_ERROR = 0.035


def count_missing(df: DataFrame) -> DataFrame:
    """Return one row ``(column_name, data_type, n_rows, n_columns, n_missing)`` per column, without a full shuffle."""
    return _aggregate_per_column(df, n_missing="count_if({} IS NULL)")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the output of :func:`count_missing` plus ``n_distinct``, the exact count of distinct non-missing values."""
    return _aggregate_per_column(
        df, n_missing="count_if({} IS NULL)", n_distinct="count(DISTINCT {})"
    )


def approx_distinct(df: DataFrame, column: str) -> DataFrame:
    """Estimate the distinct count as one row ``(n_values, estimate)``, with a standard error of about 0.6%.

    Values are hashed into disjoint buckets whose estimates are summed. This is as accurate as one large
    HyperLogLog sketch, but query planning is much faster and no single task has to merge every sketch.
    Duplicates and row order do not affect the estimate.
    """
    value_expr = missing_to_null_exprs(df)[column]
    buckets_df = df.groupBy(F.expr(f"pmod(hash({value_expr}), {_NUM_SKETCHES})")).agg(
        *named(
            n_values=f"count({value_expr})",
            estimate=f"approx_count_distinct({value_expr}, {literal(_SKETCH_ERROR)})",
        )
    )
    return buckets_df.agg(
        *named(
            n_values="coalesce(sum(n_values), 0)", estimate="coalesce(sum(estimate), 0)"
        )
    )


def value_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row ``(*by, item, n_rows, row_share, place)`` per value of a distribution, ranked by descending count."""
    ranked_df = with_running_totals(
        counts_df.withColumn("one", lit(1)), ["-n", "value"], ["n", "one"], by
    )
    return ranked_df.select(
        *by, *named(item="value", n_rows="n", row_share="n / all_n", place="cum_one")
    )


def _aggregate_per_column(df: DataFrame, **agg_templates: str) -> DataFrame:
    """Apply aggregate templates to every column in one pass, and unpivot the result to one row per column."""
    value_exprs = list(missing_to_null_exprs(df).values())
    agg_exprs = {
        f"{name}_{i}": template.format(expr)
        for name, template in agg_templates.items()
        for i, expr in enumerate(value_exprs)
    }
    return df.agg(*named(n_rows="count(*)", **agg_exprs)).select(
        inline(
            {
                "column_name": literal(column),
                "data_type": literal(dtype.removesuffix("_ntz")),
                "n_rows": "n_rows",
                "n_columns": literal(len(value_exprs)),
                **{name: f"{name}_{i}" for name in agg_templates},
            }
            for i, (column, dtype) in enumerate(df.dtypes)
        )
    )
