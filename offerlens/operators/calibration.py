"""Probability calibration: reliability tables and isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offerlens.functions import flag, literal, named
from offerlens.operators.joins import adaptive_broadcast_join
from offerlens.operators.metrics import MODEL_SPLIT, filter_valid_scores
from offerlens.operators.ordering import compute_range_slice_expr, get_slice_count
from offerlens.sources.shipping import ship_library
from offerlens.sources.workspace import materialize

N_BANDS = 10

_SLICES_PER_MERGE = 64
_LOOKUP_CELLS = 256


def calibration_table(scores: DataFrame, by: Sequence[str] = MODEL_SPLIT) -> DataFrame:
    """Compare predicted and observed rates in ten equal-width score bins. Lower bin edges are inclusive."""
    bin_expr = " + ".join(
        flag(f"score >= {literal(edge / N_BANDS)}") for edge in range(1, N_BANDS)
    )
    return (
        filter_valid_scores(scores)
        .groupBy(*by, *named(band_no=bin_expr))
        .agg(
            *named(
                n_rows="count(*)",
                n_upsold="count_if(label = 1)",
                predicted_rate="avg(score)",
                observed_rate="avg(label)",
                overstatement="try_divide(avg(score), avg(label))",
            )
        )
    )


def fit_isotonic(scores: DataFrame) -> DataFrame:
    """Fit an exact isotonic regression per model, returning blocks of ``model, low, high, n_upsold, n_rows, chance``.

    Adjacent violators are pooled within each score range slice, then hierarchically across slices. Pooling never
    has to be undone, and because blocks have distinct rates, n rows produce at most about n^(2/3) of them. No
    single task therefore processes all of a model's scores.
    """
    ship_library(scores.sparkSession)
    valid_df = filter_valid_scores(scores)
    n_slices = get_slice_count(scores.sparkSession)
    score_counts = valid_df.groupBy("model", "score").agg(
        *named(n_upsold="count_if(label = 1)", n_rows="count(*)")
    )
    range_columns = named(
        part=compute_range_slice_expr(valid_df, ["score"], ["model"]),
        low="score",
        high="score",
    )
    blocks = score_counts.select("model", *range_columns, "n_upsold", "n_rows")
    while True:
        blocks = blocks.groupBy("model", "part").applyInPandas(
            _pool_violators, blocks.schema
        )
        if not n_slices:
            return blocks.drop("part").select("*", *named(chance="n_upsold / n_rows"))
        blocks = blocks.withColumn("part", expr(f"int(part DIV {_SLICES_PER_MERGE})"))
        n_slices //= _SLICES_PER_MERGE


def apply_isotonic(scores: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``calibrated_score``: constant within blocks and outside the fitted range, linear between blocks.

    The result is null for models without blocks. Each line segment is replicated to every grid cell it overlaps,
    which turns the range join into an equi-join.
    """
    window = "OVER (PARTITION BY model ORDER BY x, corner)"
    knots = blocks.selectExpr(
        "model", "chance", "posexplode(array(low, high)) AS (corner, x)"
    )
    segments = knots.select(
        "model",
        *named(
            _from=f"IF(lag(x) {window} IS NULL, double('-inf'), x)",
            _to=f"nvl(lead(x) {window}, double('inf'))",
            _left="chance",
            _right=f"nvl(lead(chance) {window}, chance)",
        ),
    )
    binned_segments = segments.select(
        "*", *named(_cell=f"explode(sequence({_cell('_from')}, {_cell('_to')}))")
    )
    binned_scores = scores.select("*", *named(_cell=_cell("score")))
    joined_df = adaptive_broadcast_join(
        binned_scores, materialize(binned_segments), ["model", "_cell"], "left"
    )
    interpolated = "_left + (_right - _left) * ((score - _from) / (_to - _from))"
    return joined_df.where("_from IS NULL OR (_from <= score AND score < _to)").select(
        *scores.columns,
        *named(
            calibrated_score=f"IF(_left = _right, _left, least({interpolated}, _right))"
        ),
    )


def _cell(score: str) -> str:
    return f"int({_LOOKUP_CELLS} * least(greatest({score}, 0D), 1D))"


def _pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until their rates strictly increase. Rates are compared by integer cross-multiplication."""
    pooled = []
    for model, part, low, high, n_upsold, n_rows in blocks.sort_values(
        "low"
    ).itertuples(index=False):
        while pooled and pooled[-1][-2] * n_rows >= n_upsold * pooled[-1][-1]:
            *_, low, _, prev_upsold, prev_rows = pooled.pop()
            n_upsold = n_upsold + prev_upsold
            n_rows = n_rows + prev_rows
        pooled.append((model, part, low, high, n_upsold, n_rows))
    return pd.DataFrame(pooled, columns=blocks.columns)
