import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.operators.grouped_split import allocate_balanced_quotas, grouped_split
from offerlens.plans.sampling import customer_grouped_split
from tests.support import collect_sorted_rows

small_or_large = st.integers(0, 2) | st.integers(0, 400)


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.tuples(small_or_large, small_or_large).filter(any),
        st.integers(1, 9) | st.integers(1, 900),
    )
)
def test_quotas_match_target_counts_for_both_classes(strata):
    sizes = np.array(list(strata), np.int64).reshape(-1, 2)
    counts = np.array(list(strata.values()), np.int64)
    quotas = allocate_balanced_quotas(sizes, counts, 0.2)
    target_counts = counts @ sizes / 5
    has_enough_singletons = (
        np.array([strata.get((1, 0), 0), strata.get((0, 1), 0)]) >= target_counts
    ).all()
    assert ((0 <= quotas) & (quotas <= counts)).all()
    assert np.abs(quotas @ sizes - target_counts).max() <= (
        0.5 if has_enough_singletons else sizes.sum(axis=1).max()
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir"])
def test_split_is_grouped_by_customer_and_stratified_by_label(
    spark, small_slices, request, folder
):
    split_df = customer_grouped_split(spark, request.getfixturevalue(folder))
    contracts = (
        split_df.toArrow().to_pandas().assign(is_test=lambda pdf: pdf.split == "test")
    )
    customer_stats = contracts.groupby("customer_id").is_test.agg(["mean", "size"])
    assert set(customer_stats["mean"]) == {0, 1}
    assert 0.1 <= customer_stats["mean"][customer_stats["size"] > 1].mean() <= 0.3
    for _, class_rows in contracts.groupby("has_done_upselling"):
        assert abs(class_rows.is_test.sum() - len(class_rows) / 5) <= 0.5
    resplit_df = grouped_split(
        split_df.drop("split").repartition(5), "customer_id", "has_done_upselling"
    )
    assert collect_sorted_rows(resplit_df) == collect_sorted_rows(split_df)


def test_split_is_empty_without_labelled_contracts(spark, empty_dir):
    assert customer_grouped_split(spark, empty_dir).count() == 0
