"""Unpivot and union helpers that produce long-format tables, so one aggregation can cover many columns or results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from offerlens.functions import array, finite, literal, named, quote


def missing_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Return an expression per column that maps missing values (null, NaN or infinite) to null."""
    return {
        name: finite(quote(name)) if dtype in ("double", "float") else quote(name)
        for name, dtype in df.dtypes
    }


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into one row ``(*keep, position, value)`` per cell, with missing values as null.

    Grouping by position and looking up column names afterwards is three times as fast as grouping by name.
    """
    value_exprs = missing_to_null_exprs(df)
    array_expr = array(f"CAST({value_exprs[name]} AS {data_type})" for name in columns)
    return df.selectExpr(
        *map(quote, keep), f"posexplode({array_expr}) AS (position, value)"
    )


def column_name_expr(position: str, columns: Sequence[str]) -> str:
    """Return an expression for the name of the column at ``position``."""
    return f"{array(map(literal, columns))}[{position}]"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames like :func:`union_all`, adding each one's mapping key as a leading ``source_col`` column."""
    return union_all(
        df.select(*named(**{source_col: literal(source)}), "*")
        for source, df in dfs.items()
    )
