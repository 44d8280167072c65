"""Histograms whose bins include their lower edge; the last bin includes its upper edge too."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from offerlens.functions import inline, is_finite, literal, named, quote
from offerlens.operators.distributions import COLUMN_KEY, compute_distribution
from offerlens.operators.joins import adaptive_broadcast_join
from offerlens.sources.workspace import materialize


def histogram(
    values: DataFrame,
    by: Sequence[str],
    bins: int = 50,
    weight: str = "1",
    centre_single: bool = False,
) -> DataFrame:
    """Count each series' finite ``value`` entries in equal-width bins over its range, including empty bins.

    A constant series uses a range of 0.5 on either side of its value. This puts the value on the edge
    between the two middle bins; ``centre_single`` prevents rounding error from moving it into the lower one.
    Returns ``(*by, bin_no, lower_edge, upper_edge, n)``.
    """
    values = values.filter(is_finite("value"))
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = materialize(
        values.groupBy(*by).agg(
            *named(
                lo=f"min(value) - {padding}",
                hi=f"max(value) + {padding}",
                single="min(value) = max(value)",
            )
        )
    )
    equal_width_expr = (
        f"int(least(floor({bins} * (value - lo) / (hi - lo)), {bins - 1}))"
    )
    bin_expr = (
        f"IF(single, {bins // 2}, {equal_width_expr})"
        if centre_single
        else equal_width_expr
    )
    binned = adaptive_broadcast_join(values, ranges, by).select(
        *by, "lo", "hi", *named(bin_no=bin_expr, n=weight)
    )
    empty_bins = ranges.select(
        *by, "lo", "hi", *named(bin_no=f"explode(sequence(0, {bins - 1}))", n="0")
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy(*by, "bin_no")
        .agg(
            *named(
                lower_edge=f"min(lo) + bin_no * (max(hi) - min(lo)) / {bins}",
                upper_edge=f"min(lo) + (bin_no + 1) * (max(hi) - min(lo)) / {bins}",
                n="sum(n)",
            )
        )
    )


def compute_column_histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Compute the :func:`histogram` of one column from its value counts, so ``df`` is scanned only once."""
    return histogram(
        compute_distribution(df, [column]), COLUMN_KEY, bins, weight="n"
    ).drop(*COLUMN_KEY)


def compute_histogram_with_edges(
    df: DataFrame, column: str, edges: Sequence[float]
) -> DataFrame:
    """Compute a histogram with explicit bin edges, ignoring values outside the outer edges."""
    value, bins = quote(column), list(pairwise(edges))
    count_exprs = {
        f"n{i}": f"count_if({value} >= {literal(lo)} AND {value} {'<=' if hi == edges[-1] else '<'} {literal(hi)})"
        for i, (lo, hi) in enumerate(bins)
    }
    return df.agg(*named(**count_exprs)).select(
        inline(
            {"lower_edge": literal(lo), "upper_edge": literal(hi), "n": n}
            for (lo, hi), n in zip(bins, count_exprs)
        )
    )


def compute_key_total_histogram(
    df: DataFrame, key: str, column: str, bins: int = 30
) -> DataFrame:
    """Sum a column per non-null key, then compute a histogram of the totals."""
    totals = (
        df.dropna(subset=[key]).groupBy(key).agg(*named(total=f"sum({quote(column)})"))
    )
    return compute_column_histogram(totals, "total", bins)
