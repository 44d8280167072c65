"""Conversion rates by customer segment.

A *dimensions* mapping associates each dimension name with its :class:`Bands`, or with the name of a
categorical column whose distinct values are the segments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offerlens.functions import Bands, inline, literal, named, quote
from offerlens.operators.labels import filter_labelled
from offerlens.operators.ordering import top_k
from offerlens.sources.tables import create_local_table

Dimensions = Mapping[str, Bands | str]


def segment_exprs(dimensions: Dimensions) -> dict[str, str]:
    """Return a SQL expression per dimension for the row's segment as a string, or null if it has none."""
    return {
        name: spec.label() if isinstance(spec, Bands) else f"string({quote(spec)})"
        for name, spec in dimensions.items()
    }


def explode_segments(
    df: DataFrame, dimensions: Dimensions, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one ``(*id_cols, dimension, segment)`` row per input row and dimension, dropping null segments."""
    wide_df = df.select(*id_cols, *named(**segment_exprs(dimensions)))
    return wide_df.unpivot(list(id_cols), None, "dimension", "segment").filter(
        "segment IS NOT NULL"
    )


def compute_observed_rates(
    df: DataFrame, label: str, dimensions: Dimensions
) -> DataFrame:
    """Compute the row count, positive count and rate of each segment with labelled rows. Supports streaming."""
    segments_df = explode_segments(filter_labelled(df, label), dimensions, [label])
    return segments_df.groupBy("dimension", "segment").agg(
        *named(
            n_contracts="count(*)",
            n_upsold=f"sum({quote(label)})",
            upsell_rate=f"avg({quote(label)})",
        )
    )


def with_lift(rates_df: DataFrame, population_df: DataFrame, label: str) -> DataFrame:
    """Add the ``overall_rate`` of the labelled population, and each row's ``lift`` over it."""
    totals_df = filter_labelled(population_df, label).selectExpr(
        f"named_struct('n', count(*), 'upsold', sum({quote(label)}))"
    )
    # Divide two exact products once, so floating-point error cannot push a lift equal to a threshold past it.
    lift_expr = (
        "try_divide(double(n_upsold) * _all.n, double(n_contracts) * _all.upsold)"
    )
    return (
        rates_df.withColumn("_all", totals_df.scalar())
        .select(
            "*", *named(overall_rate="try_divide(_all.upsold, _all.n)", lift=lift_expr)
        )
        .drop("_all")
    )


def compute_segment_rates(
    df: DataFrame, label: str, dimensions: Dimensions
) -> DataFrame:
    """Extend :func:`compute_observed_rates` with lift, ``band_no`` and a row for every band, including empty ones."""
    band_rows = [
        (name, segment, band_no, 0, 0)
        for name, spec in dimensions.items()
        if isinstance(spec, Bands)
        for band_no, segment in enumerate(spec.labels)
    ]
    schema = {
        "dimension": "string",
        "segment": "string",
        "band_no": "int",
        "n_contracts": "long",
        "n_upsold": "long",
    }
    rates_df = (
        compute_observed_rates(df, label, dimensions)
        .unionByName(
            create_local_table(df.sparkSession, band_rows, schema),
            allowMissingColumns=True,
        )
        .groupBy("dimension", "segment")
        .agg(
            *(
                expr(f"max({name}) AS {name}")
                for name in ("band_no", "n_contracts", "n_upsold", "upsell_rate")
            )
        )
    )
    return with_lift(rates_df, df, label)


def select_top_segments(rates_df: DataFrame, min_lift: float) -> DataFrame:
    """Select each dimension's highest-rate row from :func:`compute_segment_rates`, if its lift exceeds ``min_lift``.

    Ties are broken by the lowest band, or by the first value in code-point order.
    """
    order_by = ["-upsell_rate", "coalesce(band_no, 0)", "segment"]
    return top_k(
        rates_df.filter(f"lift > {literal(min_lift)}"), 1, order_by, ["dimension"]
    ).drop("place")


def compute_flag_rates(
    df: DataFrame, label: str, flags: Mapping[str, str]
) -> DataFrame:
    """Compute the rate at flag values 0 (``No``) and 1 (``Yes``). ``flags`` maps output columns to flag columns."""
    states = {"No": 0, "Yes": 1}
    rate_exprs = {
        f"{name}_{value}": f"avg(IF({quote(column)} = {value}, {quote(label)}, NULL))"
        for name, column in flags.items()
        for value in states.values()
    }
    rows = (
        {
            "flag_state": literal(state),
            **{name: quote(f"{name}_{value}") for name in flags},
        }
        for state, value in states.items()
    )
    return filter_labelled(df, label).agg(*named(**rate_exprs)).select(inline(rows))
