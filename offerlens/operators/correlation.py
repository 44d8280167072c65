"""Pearson correlations that return null instead of failing when a column is constant or has too few values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from offerlens.functions import (
    array,
    finite,
    inline,
    is_finite,
    literal,
    named,
    quote,
    varies,
)
from offerlens.operators.reshaping import unpivot_columns, column_name_expr
from offerlens.sources.tables import create_local_table


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate. In each row, ``x`` and ``y`` must be both null or both non-null.

    Constant columns are detected from min and max, since merging partial variances can leave a small rounding error.
    """
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    clipped = f"IF(abs({coefficient}) > 1, signum({coefficient}), {coefficient})"
    return f"IF({varies(x)} AND {varies(y)}, {clipped}, NULL)"


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one ``(col_a, col_b, n_rows, correlation)`` row per pair, using pairwise complete observations."""
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    index_pairs = [(columns.index(a), columns.index(b)) for a, b in pairs]
    observations = (
        df.select(
            *named(values=array(finite(f"double({quote(name)})") for name in columns))
        )
        .select(
            "values", inline({"a": literal(a), "b": literal(b)} for a, b in index_pairs)
        )
        .select("a", "b", *named(x="values[a]", y="values[b]"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    all_pairs = create_local_table(
        df.sparkSession, index_pairs, {"a": "int", "b": "int"}
    )
    correlations = (
        observations.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(*named(n_rows="count(x)", r=pearson("x", "y")))
    )
    name_columns = named(
        col_a=column_name_expr("a", columns), col_b=column_name_expr("b", columns)
    )
    return correlations.select(
        *name_columns, "n_rows", *named(correlation="IF(a = b, signum(r), r)")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`correlate` results for every ordered column pair by mirroring the upper triangle."""
    upper_triangle = correlate(df, list(combinations_with_replacement(columns, 2)))
    mirrored_pairs = "array_distinct(array(struct(col_a, col_b), struct(col_b AS col_a, col_a AS col_b)))"
    return upper_triangle.selectExpr(
        f"inline({mirrored_pairs})", "n_rows", "correlation"
    )


def target_correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Correlate each column with the label, returning one ``(column_name, n_rows, correlation)`` row per column."""
    return (
        correlate(df, [(name, label) for name in columns])
        .drop("col_b")
        .withColumnRenamed("col_a", "column_name")
    )


def feature_statistics(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's mean, sample standard deviation, missing count and label correlation on labelled rows."""
    observations = unpivot_columns(df, features, keep=[label]).toDF(
        "y", "position", "x"
    )
    all_features = create_local_table(
        df.sparkSession, [(i,) for i in range(len(features))], {"position": "int"}
    )
    agg_exprs = named(
        mean_value="avg(x)",
        std_value="stddev_samp(x)",
        n_missing="count(y) - count(x)",
        label_corr=pearson("x", "IF(x IS NULL, NULL, y)"),
    )
    stats = (
        observations.unionByName(all_features, allowMissingColumns=True)
        .groupBy("position")
        .agg(*agg_exprs)
    )
    return stats.select(
        *named(feature=column_name_expr("position", features)), *stats.columns[1:]
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows that have a finite number in every listed column."""
    return df.filter(" AND ".join(is_finite(quote(name)) for name in columns))
