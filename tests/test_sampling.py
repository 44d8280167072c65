import math
from collections import Counter

import numpy as np
import pytest

from offerlens.operators.sampling import (
    allocate_quota,
    sample_exact_fraction,
    stratified_folds,
    stratified_split,
)
from offerlens.plans import sampling
from tests.support import create_df, get_physical_plan, collect_sorted_rows, run_sql


def make_labelled_df(spark, negatives, positives):
    labels = [0] * negatives + [1] * positives + [None, 2]
    return create_df(spark, "id bigint, label int", enumerate(labels))


@pytest.mark.parametrize(
    ("quota", "sizes", "shares"),
    [
        (20, {0: 93, 1: 7}, {0: 19, 1: 1}),
        (3, {0: 7, 1: 8}, {0: 1, 1: 2}),
        (1, {0: 2, 1: 2}, {0: 1, 1: 0}),
        (0, {}, {}),
    ],
)
def test_allocate_quota_uses_largest_remainder_method(quota, sizes, shares):
    assert allocate_quota(quota, sizes) == shares


@pytest.mark.parametrize(
    ("negatives", "positives", "expected"),
    [
        (93, 8, {"test": (19, 2), "validation": (15, 1), "train": (59, 5)}),
        (1, 1, {"test": (1, 0), "validation": (0, 1)}),
        (0, 6, {"test": (0, 2), "validation": (0, 1), "train": (0, 3)}),
        (0, 0, {}),
    ],
)
def test_split_sizes_are_exact(spark, negatives, positives, expected):
    split_df = stratified_split(
        make_labelled_df(spark, negatives, positives),
        "id",
        "label",
        {"test": 0.2, "validation": 0.2},
    )
    sizes = Counter((row.split, row.label) for row in split_df.collect())
    assert sizes == Counter(
        {
            (split, label): n
            for split, counts in expected.items()
            for label, n in enumerate(counts)
        }
    )


def test_split_size_is_not_inflated_by_floating_point_error(spark):
    split_df = stratified_split(
        make_labelled_df(spark, 100, 0), "id", "label", {"test": 0.07}
    )
    assert split_df.where("split = 'test'").count() == 7


def test_split_depends_on_seed_but_not_row_order(spark):
    df = spark.range(5000).selectExpr("id", "int(id % 10 = 0) AS label")
    split_df = stratified_split(df, "id", "label")
    assert "Exchange" not in get_physical_plan(split_df)
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        stratified_split(df.repartition(7), "id", "label")
    )
    assert collect_sorted_rows(split_df) != collect_sorted_rows(
        stratified_split(df, "id", "label", seed=1)
    )
    assert np.histogram(
        [key for key, _, split in collect_sorted_rows(split_df) if split == "test"], 5
    )[0] == pytest.approx(200, abs=50)


def test_folds_are_balanced_and_independent_of_split(spark, sample_dir):
    fold_rows = sampling.stratified_folds(spark, sample_dir).collect()
    for label in (0, 1):
        sizes = Counter(
            row.fold for row in fold_rows if row.has_done_upselling == label
        )
        assert sorted(sizes) == [0, 1, 2, 3, 4]
        assert max(sizes.values()) - min(sizes.values()) <= 1
    test_ids = {
        row[0]
        for row in sampling.stratified_split(spark, sample_dir)
        .where("split = 'test'")
        .collect()
    }
    assert len(test_ids) == math.ceil(len(fold_rows) / 5)
    assert (
        min(Counter(row.fold for row in fold_rows if row[0] in test_ids).values())
        > len(test_ids) / 6
    )


def test_class_with_fewer_rows_than_folds_is_assigned_to_first_folds(spark):
    folds_df = stratified_folds(
        make_labelled_df(spark, 7, 2), "id", "label", n_folds=3, shuffle=False
    )
    assert [fold for _, _, fold in collect_sorted_rows(folds_df)] == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("size", "share", "drawn"), [(1, 0.5, 0), (7, 0.5, 3), (7, 1.0, 7), (0, 0.5, 0)]
)
def test_sample_size_is_rounded_down(spark, size, share, drawn):
    assert sample_exact_fraction(spark.range(size), "id", share).count() == drawn


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_samples_half_of_customers_with_all_their_contracts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    contract_counts = Counter(
        run_sql("SELECT customer_id FROM contracts", data_dir).column(0).to_pylist()
    )
    sampled_rows = collect_sorted_rows(sampling.sample_customers(spark, data_dir))
    assert len(sampled_rows) == len(dict(sampled_rows)) == len(contract_counts) // 2
    assert set(sampled_rows) <= set(contract_counts.items())


def test_calibrated_draw_matches_base_rate(spark, sample_dir):
    draws = sampling.calibrated_draw(spark, sample_dir).toArrow().to_pandas()
    assert draws.probability.to_numpy() == pytest.approx(
        draws.rule_score * 0.07 / draws.first_draw.mean()
    )
    for outcomes, probabilities in [
        (draws.first_draw, draws.rule_score),
        (draws.drawn, draws.probability),
    ]:
        assert abs(outcomes.sum() - probabilities.sum()) <= 4 * math.sqrt(
            probabilities.sum()
        )
        assert not outcomes[probabilities == 0].any()
    expected_overlap = (draws.rule_score * draws.probability).sum()
    assert abs(
        (draws.first_draw & draws.drawn).sum() - expected_overlap
    ) <= 4 * math.sqrt(expected_overlap)
