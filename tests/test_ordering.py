import random
from itertools import accumulate

import pytest

from offerlens.operators import ordering
from offerlens.operators.ordering import (
    compute_range_slice_expr,
    with_running_totals,
    top_k,
    with_row_number,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows


@pytest.fixture(params=[3, 10_000], ids=["many slices", "one slice"])
def any_slices(request, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", request.param)


def test_running_totals_match_python_reference(spark, any_slices):
    rng = random.Random(1)
    group_sizes = {"big": 150, "small": 2, None: 20, "": 1}
    values_by_group = {
        group: [rng.randint(-3, 9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, i / 7, x)
        for group, values in values_by_group.items()
        for i, x in enumerate(values)
    ]
    rng.shuffle(rows)
    result_df = with_running_totals(
        create_df(spark, "g string, k double, x bigint", rows),
        ["k"],
        ["x"],
        ["g"],
        with_next=True,
    )
    expected = {
        (group, i / 7, x, running_total, sum(values), next_x)
        for group, values in values_by_group.items()
        for i, (x, running_total, next_x) in enumerate(
            zip(values, accumulate(values), [*values[1:], None])
        )
    }
    assert result_df.columns == ["g", "k", "x", "cum_x", "all_x", "next_x"]
    assert set(collect_sorted_rows(result_df)) == expected


def test_row_number_breaks_ties_by_string_in_code_point_order(spark, any_slices):
    names = [
        "",
        "B",
        "a",
        "it's",
        "é",
        "Ｎ",
        "\U0001f4f1",
        *(f"n{i}" for i in range(40)),
    ]
    rows = [(len(name) % 2, name) for name in names]
    ranked_df = with_row_number(
        create_df(spark, "n int, name string", rows), ["-n", "name"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_sorted_rows(ranked_df) == sorted(
        (*row, rank, len(rows)) for rank, row in enumerate(sorted_rows, 1)
    )


def test_range_slices_stay_balanced_with_skewed_sort_key(spark):
    df = spark.range(1_000_000).selectExpr(
        "id", "IF(id % 3 = 0, 0.5D, 0.5D + id * 1e-15) AS score"
    )
    slice_sizes = (
        df.selectExpr(f"{compute_range_slice_expr(df, ['-score', 'id'])} AS s")
        .groupBy("s")
        .count()
        .collect()
    )
    assert max(size for _, size in slice_sizes) < 200_000


def test_running_totals_reuse_exchange_for_aggregated_input(spark, small_slices):
    counts_df = spark.range(1000).selectExpr("id % 100 AS k").groupBy("k").count()
    result_df = with_running_totals(counts_df, ["k"], ["count"])
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_per_group(spark, k):
    top_k_df = top_k(
        spark.range(3000).selectExpr("id % 2 AS g", "id"), k, ["-id"], ["g"]
    )
    assert top_k_df.dtypes == [("g", "bigint"), ("id", "bigint"), ("place", "int")]
    assert collect_sorted_rows(top_k_df) == sorted(
        (n % 2, n, 1500 - n // 2) for n in range(3000 - 2 * k, 3000)
    )


def test_top_k_applies_partial_limit_before_shuffle_for_small_k(spark):
    plan = get_physical_plan(
        top_k(spark.range(100).selectExpr("id % 2 AS g", "id"), 3, ["-id"], ["g"])
    )
    assert "3, Partial" in plan
