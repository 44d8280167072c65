"""Tests that compressed scores produce the same ranking metrics as the original rows."""

import numpy as np
import pyarrow as pa
import pytest

from offerlens.models import ranking
from offerlens.operators.metrics import evaluate
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("slice_rows", [100, 400_000])
def test_compress_scores_reduces_rows_and_preserves_counts_and_metrics(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(ranking, "_SLICE_ROWS", slice_rows)
    x, draws = np.random.default_rng(0).random((2, 3000))
    df = spark.createDataFrame(
        pa.table({"x": x, "label": (draws < x / 10).astype("int32")})
    ).repartition(3)
    tied_exprs = ["round(x, 1)", "0.5", "IF(x < 0.5, -0D, 0D)"]
    missing_exprs = [
        "IF(label = 0, x, NULL)",
        "IF(label = 1, x, NULL)",
        "IF(x < 0.7, x, double('NaN'))",
        "NULL",
    ]
    score_exprs = ["x", *tied_exprs, *missing_exprs]
    metric_cols = ["series", "n_rows", "n_positive", "roc_auc", "avg_precision"]
    long_df = df.selectExpr(
        "label", f"posexplode(array({', '.join(score_exprs)})) AS (series, score)"
    )
    compressed_df = ranking.compress_scores(df, score_exprs)
    actual = collect_sorted_rows(
        evaluate(compressed_df, ["series"], copies="copies").select(*metric_cols)
    )
    expected = collect_sorted_rows(evaluate(long_df, ["series"]).select(*metric_cols))
    assert (
        actual == [pytest.approx(row, abs=1e-12) for row in expected]
        and len(actual) == 7
    )
    assert compressed_df.filter("series = 0").count() < 3000 / 5
