"""Tests that exact statistics match NumPy and pandas, and approximate ones stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerlens.operators import correlation, distributions, histograms, profiling
from offerlens.plans import exploration, exploration_sql
from tests.awkward import NAN
from tests.support import create_df, collect_sorted_rows, run_sql

quarter_multiples = st.integers(-400, 400).map(lambda n: n / 4)


@given(st.lists(quarter_multiples, min_size=2, max_size=60))
def test_describe_matches_pandas(spark, small_slices, values):
    df = create_df(spark, "x double", [(value,) for value in [*values, None, NAN]])
    counts_df = distributions.compute_distribution(df, ["x"])
    summary = distributions.describe(counts_df, ["column_name"]).first()
    assert list(summary[1:]) == pytest.approx(pd.Series(values).describe().tolist())


def test_quantiles_are_exact_for_high_cardinality_column(spark):
    df = spark.range(200_001).selectExpr("sqrt(id) AS x", "double(NULL) AS nothing")
    quantile_specs = [("x", 0.0), ("x", 0.123456), ("x", 1.0), ("nothing", 0.5)]
    *actual, null_column_median = distributions.compute_column_quantiles(
        df, quantile_specs
    ).values()
    assert actual == pytest.approx(
        np.quantile(np.sqrt(np.arange(200_001)), [0.0, 0.123456, 1.0]), rel=1e-12
    )
    assert null_column_median is None


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = create_df(spark, "x double", [(x,) for x in [0.0, 100.0, 100.0, 100.0]])
    assert distributions.compute_box_stats(df, "x").first() == (
        4,
        75.0,
        100.0,
        100.0,
        75.0,
        100.0,
        1,
        0,
    )


@given(st.lists(quarter_multiples, min_size=1, max_size=40))
def test_histogram_matches_numpy(spark, values):
    bins = collect_sorted_rows(
        histograms.histogram(
            create_df(spark, "g int, value double", [(1, v) for v in values]),
            ["g"],
            bins=8,
        )
    )
    counts, edges = np.histogram(values, bins=8)
    assert [row[2:] for row in bins] == list(zip(edges[:-1], edges[1:], counts))


@given(
    st.lists(st.tuples(*[st.none() | quarter_multiples] * 3), min_size=5, max_size=30)
)
def test_pairwise_correlation_matches_pandas(spark, rows):
    matrix_df = correlation.correlation_matrix(
        create_df(spark, "a double, b double, c double", rows), ["a", "b", "c"]
    )
    expected = pd.DataFrame(rows, dtype=float).corr().to_numpy().ravel()
    assert [
        NAN if row[3] is None else row[3] for row in collect_sorted_rows(matrix_df)
    ] == pytest.approx(expected, nan_ok=True)


@pytest.mark.parametrize(
    "value", ["IF(id < 0, 0D, 0.1D)", "IF(id < 500, 0.3D, 0.1D + 0.2D)"]
)
def test_correlation_is_null_for_constant_column_with_floating_point_noise(
    spark, value
):
    df = spark.range(0, 1003, numPartitions=7).selectExpr("id", f"{value} AS same")
    assert correlation.correlate(df, [("id", "same")]).first() == (
        "id",
        "same",
        1003,
        None,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference = run_sql(exploration_sql.SKETCHED_VALUES, data_dir).to_pandas()
    result = exploration.approx_quartiles(spark, data_dir).collect()
    assert len(result) == 12
    for series_name, quantile, n_values, estimate in result:
        values = reference.x[reference.series == series_name]
        assert n_values == len(values)
        assert (estimate is None) == (n_values == 0)
        if n_values:
            assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * n_values + 1
            assert (values <= estimate + 1e-9).sum() >= (
                quantile - 0.001
            ) * n_values - 1


@pytest.mark.parametrize(
    "folder", ["tiny_dir", "sample_dir", "awkward_dir", "empty_dir"]
)
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = sorted(
        tuple(row.values())
        for row in run_sql(exploration_sql.EXACT_ID_COUNTS, data_dir).to_pylist()
    )
    for row, expected in zip(
        collect_sorted_rows(exploration.approx_distinct_counts(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert row == (*expected[:3], pytest.approx(expected[3], rel=0.025, abs=2))


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    ids_df = spark.range(300_000)
    shuffled_df = ids_df.union(ids_df.where("id % 7 = 0")).repartition(5)
    assert (
        profiling.approx_distinct(ids_df, "id").first()[1]
        == profiling.approx_distinct(shuffled_df, "id").first()[1]
    )
