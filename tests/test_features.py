import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from offerlens.operators import encoding, segments
from offerlens.operators.preprocessing import Scaler
from offerlens.plans import exploration, features
from tests.support import create_df, collect_sorted_rows, write_tables

LOADED_AT = datetime(2024, 8, 1)

# Four synthetic contracts with values on the band boundaries and flag thresholds.
EDGE_CASES = {
    "contracts": [
        (1, "1.100010", 30, 364, -1, 0, 0, 10, 10.0, "ePlume", 1),
        (2, "1.100010", 35, 365, 0, 0, 0, 0, 20.0, "eplume", 0),
        (3, "2.200000", 55, 1095, 89, 0, 0, None, 30.0, None, 0),
        (4, "1.10001", None, 1096, 90, 0, 0, 50, 70.0, "Brevanto", None),
    ],
    "monthly_usage": [
        (account, "2024-04-01", 0, gb, LOADED_AT)
        for account, gb in [(1, 5.0), (1, 6.0), (2, 2.0), (3, 8.0), (4, 25.5)]
    ],
    "interactions": [
        ("1.100010", "renewal", 2, 29),
        ("1.100010", "invoice", 3, 100),
        ("2.200000", "renewal", 1, 30),
        ("5.999999", "renewal", 1, 5),
    ],
}


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edges"), EDGE_CASES)


def test_model_input_handles_boundary_values(spark, edge_dir, store):
    actual = (
        features.model_input(spark, edge_dir, store.root)
        .toArrow()
        .sort_by("rating_account_id")
        .to_pydict()
    )
    expected = {
        "age": [30, 35, 55, 35],
        "age_middle": [0, 1, 0, 0],
        "contract_new": [1, 0, 0, 0],
        "contract_long_term": [0, 0, 1, 1],
        "binding_ending_soon": [0, 1, 1, 0],
        "available_gb": [10, 0, 0, 50],
        "usage_to_available_ratio": [0.5, 0, 0, 0.5],
        "is_high_value": [0, 0, 0, 1],
        "is_low_usage": [0, 1, 0, 0],
        "total_interactions": [5, 5, 1, 0],
        "days_since_last_contact": [29, 29, 30, 0],
        "recent_contact": [1, 1, 0, 0],
        "has_recent_interaction": [1, 1, 0, 1],
        "brand_eplume": [1, 0, 0, 0],
    }
    assert {name: actual[name] for name in expected} == expected

    details = store.stage("model_input").details()
    assert details["features"] == list(actual)[4:]
    assert len(details["features"]) == 35
    expected_fill_counts = {
        "age": 1,
        "available_gb": 1,
        "gross_mrc": 0,
        "total_interactions": 1,
        "age_young": 0,
    }
    assert {
        name: details["n_filled"][name] for name in expected_fill_counts
    } == expected_fill_counts


def test_recent_flag_can_exclude_never_contacted_customers(spark, edge_dir):
    result_df = features.attach_interactions(
        spark, edge_dir, never_contacted_is_recent=False
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [1, 1, 0, 0]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_both_splits_are_scaled_with_train_statistics(spark, request, store, folder):
    data_dir = request.getfixturevalue(folder)
    scaled = (
        features.split_and_scale(spark, data_dir, store.root)
        .toArrow()
        .to_pandas()
        .set_index("rating_account_id")
    )
    raw = store.read("model_input").toArrow().to_pandas().set_index("rating_account_id")
    assert sorted(scaled.index) == sorted(
        raw.index[raw.has_done_upselling.isin([0, 1])]
    )

    feature_cols = list(scaled.columns[2:])
    train = raw.loc[scaled.index[scaled.split == "train"], feature_cols]
    expected = (raw.loc[scaled.index, feature_cols] - train.mean()) / train.std(
        ddof=0
    ).replace(0, 1)
    np.testing.assert_allclose(scaled[feature_cols], expected, atol=1e-9)
    assert store.stage("scaler").details()["means"] == pytest.approx(
        train.mean().to_dict()
    )
    test_labels = scaled.has_done_upselling[scaled.split == "test"]
    test_stats = store.stage("scaled_split").details()["test"]
    assert test_stats == {
        "n_rows": math.ceil(len(scaled) / 5),
        "positive_rate": test_labels.mean(),
    }


@pytest.mark.parametrize(
    "value", ["IF(id < 0, 0D, 0.1D)", "IF(id % 2 = 0, 0.3D, 0.1D + 0.2D)"]
)
def test_scaler_does_not_amplify_rounding_error_in_constant_column(spark, value):
    df = spark.range(0, 1003, numPartitions=7).selectExpr(f"{value} AS same")
    scaled_df = Scaler.fit(df, ["same"]).transform(df)
    assert scaled_df.selectExpr("min(same) = 0 AND max(same) < 1e-16").first()[0]


def test_frozen_feature_transform_requires_labelled_contracts(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled contracts"):
        features.frozen_feature_transform(spark, empty_dir)


def test_one_hot_matches_pandas_and_ignores_unseen_categories(spark):
    brands = ["b", "a", "B", "", "b", None]
    category_index = encoding.index_categories(
        create_df(spark, "brand string", [(brand,) for brand in brands]), "brand"
    )
    df = create_df(spark, "id int, brand string", enumerate([*brands, "new"]))
    encoded_rows = (
        encoding.sparse_one_hot(df, "brand", category_index, "x_")
        .orderBy("id")
        .collect()
    )
    dummies = pd.get_dummies(pd.Series(brands), prefix="x", drop_first=True)
    expected = [row.idxmax() if row.any() else None for _, row in dummies.iterrows()]
    assert [row.indicator_name for row in encoded_rows] == [*expected, None]
    assert {row.n_indicators for row in encoded_rows} == {dummies.shape[1]}


def test_stored_topic_list_matches_pivot_order(spark, edge_dir, store):
    counts = {
        row.customer_id: row.topic_counts
        for row in features.topic_pivot(spark, edge_dir, store.root).collect()
    }
    assert collect_sorted_rows(store.read("topic_list")) == [
        ("invoice", 0),
        ("renewal", 1),
    ]
    assert counts["1.100010"] == [3, 2]


def test_top_segments_lift_threshold_is_exclusive(spark):
    df = create_df(
        spark, "brand string, label int", [("a", 1)] * 2 + [("a", 0)] * 3 + [("b", 0)]
    )
    rates_df = segments.compute_segment_rates(df, "label", {"brand": "brand"})
    assert segments.select_top_segments(rates_df, 1.2).count() == 0
    assert segments.select_top_segments(rates_df, 1.19).first().segment == "a"


def test_exploration_stores_intermediate_tables(spark, edge_dir, store):
    exploration.exploration_findings(spark, edge_dir, store.root)
    for name in ("numeric_distributions", "category_distributions", "histograms"):
        assert {row.table_name for row in store.read(name).collect()} == {
            "contracts",
            "monthly_usage",
            "interactions",
        }
    assert ("age_group", "18-30") in collect_sorted_rows(
        store.read("high_rate_segments").select("dimension", "segment")
    )
