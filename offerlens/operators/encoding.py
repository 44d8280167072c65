"""Categorical encoding for columns of any cardinality, with categories learned from the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offerlens.functions import flag, literal, named, quote
from offerlens.operators.joins import adaptive_broadcast_join
from offerlens.operators.ordering import with_row_number
from offerlens.sources.workspace import materialize


def index_categories(df: DataFrame, column: str) -> DataFrame:
    """Assign each distinct non-null value of a column a zero-based ``position``, in code-point order."""
    categories = materialize(df.select(quote(column)).dropna().distinct())
    return with_row_number(categories, [quote(column)]).select(
        quote(column), *named(position="int(place - 1)")
    )


def one_hot_exprs(column: str, categories: Mapping[str, str]) -> dict[str, str]:
    """Return a 0/1 indicator expression per ``name: category``. Null and unknown values encode as all zeros."""
    return {
        name: flag(f"{quote(column)} = {literal(category)}")
        for name, category in categories.items()
    }


def sparse_one_hot(
    df: DataFrame,
    column: str,
    categories: DataFrame,
    prefix: str,
    drop_first: bool = True,
) -> DataFrame:
    """Add a sparse one-hot encoding: ``n_indicators`` and the active ``indicator_no`` and ``indicator_name``.

    ``categories`` is a stored or materialized result of :func:`index_categories`. The indicator number and
    name are null for null values, unknown values and the dropped first category.
    """
    offset = int(drop_first)
    indicators = categories.filter(f"position >= {offset}").select(
        quote(column),
        *named(
            indicator_no=f"position - {offset}",
            indicator_name=f"concat({literal(prefix)}, {quote(column)})",
        ),
    )
    return adaptive_broadcast_join(df, indicators, [column], "left").withColumn(
        "n_indicators", lit(indicators.count())
    )


def pivot_totals(
    df: DataFrame, key: str, column: str, value_column: str, categories: DataFrame
) -> DataFrame:
    """Return one row per key with a ``totals`` array of ``value_column`` sums in category order, 0 if absent.

    ``categories`` is a stored or materialized result of :func:`index_categories`. Unlike pivoted columns,
    an array supports categories that are empty strings or differ only by case.
    """
    sums = df.groupBy(key, column).agg(*named(_total=f"sum({quote(value_column)})"))
    # The first aggregation leaves at most one entry per key and category, so collect_list is bounded by the output length.
    totals_by_key = (
        adaptive_broadcast_join(sums, categories, [column])
        .groupBy(key)
        .agg(*named(_found="map_from_entries(collect_list(struct(position, _total)))"))
    )
    dense_expr = f"transform(array_repeat(0, {categories.count()}), (zero, i) -> coalesce(_found[i], zero))"
    return totals_by_key.select(key, *named(totals=dense_expr))
