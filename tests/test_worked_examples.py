"""Tests that report jobs match hand-computed results on small input tables."""

from datetime import datetime

import pytest

from offerlens.cli import find_jobs
from offerlens.operators import comparison
from tests.support import create_df, collect_sorted_rows, write_tables

NAN, WHEN = float("nan"), datetime(2024, 8, 5)


def make_score_rows(model, split, *rows):
    return [
        (account_id, model, split, label, score, WHEN)
        for account_id, label, score in rows
    ]


def fit(candidate_id, fold, split, *scores):
    """Build ``fold_scores`` rows for one candidate, fold and split, labelling only the first row as positive."""
    return [
        (i, candidate_id, fold, split, int(i == 0), score)
        for i, score in enumerate(scores)
    ]


# Accounts 3 to 6 have rule-based scores of 0.85, 0, 0.2 and 0.45, respectively.
TABLES = {
    "contracts": [
        (1, "a", 25, 100, 100, 1, 0, 10, 40.0, "Nuvexi", 1),
        (2, "b", 25, 100, 100, 1, 0, 10, 40.0, "Nuvexi", 0),
        (3, "a", 25, 300, 10, 1, 1, 20, 10.0, "Nuvexi", 1),
        (4, "c", 70, 100, 100, 0, 0, 30, 40.0, "ePlume", 0),
        (5, "d", 70, 100, 100, 0, 0, -1, NAN, None, 0),
        (6, "d", 25, 300, 10, 9, 0, None, 40.0, "ePlume", None),
    ],
    "monthly_usage": [
        (1, "2024-04-01", 1, 12.0, WHEN),
        (1, "2024-04-01", 1, 12.0, WHEN),
        (2, "2024-04-01", 0, 10.0, WHEN),
        (2, "2024-04-01", 9, 2.0, WHEN),
        (3, "2024-4-1", 0, 5.0, WHEN),
        (5, "2024-04-01", 0, 99.0, WHEN),
        (7, None, None, NAN, WHEN),
    ],
    "interactions": [
        ("a", "renewal", 2, 29),
        ("b", "renewal", 1, 0),
        ("c", "renewal", 1, 30),
        ("c", "invoice", 0, 1),
        ("z", "invoice", 1, 1),
        (None, "invoice", 1, None),
    ],
    "model_scores": [
        *make_score_rows("boosted", "train", (1, 1, 0.9), (2, 0, 0.1)),
        *make_score_rows(
            "boosted", "test", (3, 1, 0.8), (4, 0, 0.5), (5, 1, 0.5), (6, 0, 0.6)
        ),
        *make_score_rows("logistic", "test", (3, 1, 0.2), (4, 0, 0.3), (5, 1, NAN)),
    ],
    "model_catalog": [("boosted", "trees", 1, None)],
    "fold_scores": [
        *(
            row
            for candidate_id in (1, 2, 3)
            for fold in (0, 1)
            for row in fit(candidate_id, fold, "train", 0.9, 0.1)
        ),
        *fit(1, 0, "validation", 0.9, 0.1),
        *fit(1, 1, "validation", 0.5, 0.5),
        *fit(2, 0, "validation", 0.9, 0.1),
        *fit(2, 1, "validation", 0.9, 0.1),
        *fit(3, 0, "validation", 0.9, 0.1),
        *fit(3, 1, "validation", None, None),
    ],
    "search_candidates": [(1, 4, None, None, None, None, 0.1, None, None)],
}

BOOSTED_TEST_FILTER = "model = 'boosted' AND split = 'test'"

# Job name -> (row filter, columns to compare, expected rows).
EXPECTED = {
    "generalization_gaps": (
        "true",
        "model auc_gap ap_gap f1_gap overfit overfit_for_family grade light",
        [
            (
                "boosted",
                1 - 2.5 / 4,
                1 - (1 + 2 / 4) / 2,
                1 - 2 / 4,
                True,
                True,
                "overfit",
                "red",
            )
        ],
    ),
    "search_leaderboard": (
        "true",
        "candidate_id place mean_auc std_auc mean_train_auc auc_gap verdict max_depth",
        [
            (1, 2, 0.75, 0.25, 1, 0.25, "overfit", 4),
            (2, 1, 1, 0, 1, 0, "excellent", None),
        ],
    ),
    "classification_report": (
        BOOSTED_TEST_FILTER,
        "report_line precision_score recall_score f1 support accuracy",
        [
            ("No Upsell", 0, 0, 0, 2, 0.5),
            ("Upsell", 0.5, 1, 2 / 3, 2, 0.5),
            ("macro avg", 0.25, 0.5, 1 / 3, 4, 0.5),
            ("weighted avg", 0.25, 0.5, 1 / 3, 4, 0.5),
        ],
    ),
    "pr_curve": (
        BOOSTED_TEST_FILTER,
        "n_targeted threshold precision_score recall_score base_rate",
        [
            (0, None, 1, 0, 0.5),
            (1, 0.8, 1, 0.5, 0.5),
            (2, 0.6, 0.5, 0.5, 0.5),
            (4, 0.5, 0.5, 1, 0.5),
        ],
    ),
    "gains_by_decile": (
        "model = 'boosted'",
        "decile n_rows n_upsold min_score lift captured_share",
        [(1, 1, 1, 0.8, 2, 0.5), (3, 1, 0, 0.6, 0, 0.5), (6, 2, 1, 0.5, 1, 1)],
    ),
    "threshold_sweep": (
        "model = 'logistic'",
        "threshold n_targeted precision_score recall_score f1",
        [(0.1, 2, 0.5, 1, 2 / 3), (0.2, 2, 0.5, 1, 2 / 3), (0.3, 1, 0, 0, 0)],
    ),
    "segment_model_quality": (
        "dimension = 'age_group'",
        "model segment n_rows upsell_rate mean_score roc_auc",
        [
            ("boosted", "18-30", 2, 0.5, 0.7, 1),
            ("boosted", "60+", 2, 0.5, 0.5, 0.5),
            ("logistic", "18-30", 1, 1, 0.2, None),
            ("logistic", "60+", 1, 0, 0.3, None),
        ],
    ),
    "rule_baseline_comparison": (
        "true",
        "model n_rows model_auc rule_auc auc_gain",
        [("boosted", 4, 0.625, 0.75, -0.125), ("logistic", 2, 0, 1, -1)],
    ),
    "ensemble_evaluation": (
        "true",
        "model split n_accounts roc_auc avg_precision",
        [
            ("boosted", "test", 2, 1, 1),
            ("ensemble", "test", 2, 1, 1),
            ("logistic", "test", 2, 0, 0.5),
        ],
    ),
    "split_overlap_audit": (
        "true",
        "model train_customers test_customers shared_customers test_contracts exposed_contracts exposed_share",
        [("boosted", 2, 3, 1, 4, 1, 0.25), ("logistic", 0, 3, 0, 3, 0, 0)],
    ),
    "campaign_customer_list": (
        "true",
        "place customer_id rating_account_id score n_targeted",
        [(1, "a", 1, 0.9, 2), (2, "d", 6, 0.6, 2), (3, "c", 4, 0.5, 1)],
    ),
    "score_calibration": (
        "split = 'test'",
        "band_no model n_rows n_upsold predicted_rate observed_rate overstatement",
        [
            (2, "logistic", 1, 1, 0.2, 1, 0.2),
            (3, "logistic", 1, 0, 0.3, 0, None),
            (5, "boosted", 2, 1, 0.5, 0.5, 1),
            (6, "boosted", 1, 0, 0.6, 0, None),
            (8, "boosted", 1, 1, 0.8, 1, 0.8),
        ],
    ),
    "topic_upsell_rates": (
        "true",
        "type_subtype recent n_contracts n_upsold upsell_rate lift",
        [("renewal", 0, 1, 0, 0, 0), ("renewal", 1, 3, 2, 2 / 3, (2 / 3) / (2 / 5))],
    ),
    "usage_by_allowance": (
        "true",
        "available_gb n_readings n_accounts avg_gb n_over_accounts roaming_rate",
        [(10, 4, 2, 9, 1, 2 / 3)],
    ),
    "key_coverage": (
        "true",
        "key_name only_in_contracts only_in_other in_both",
        [("customer_id", 1, 1, 3), ("rating_account_id", 2, 1, 4)],
    ),
    "duplicate_key_counts": (
        "true",
        "table_name key_name n_keys n_duplicates max_rows_per_key",
        [
            ("contracts", "account", 6, 0, 1),
            ("contracts", "customer", 4, 2, 2),
            ("interactions", "customer_topic", 6, 0, 1),
            ("interactions", "whole_row", 6, 0, 1),
            ("monthly_usage", "account_month", 5, 2, 2),
            ("monthly_usage", "whole_row", 6, 1, 2),
        ],
    ),
    "value_counts": (
        "column_name IN ('smartphone_brand', 'type_subtype')",
        "item n_rows row_share place",
        [
            ("Nuvexi", 3, 0.6, 1),
            ("ePlume", 2, 0.4, 2),
            ("invoice", 3, 0.5, 1),
            ("renewal", 3, 0.5, 2),
        ],
    ),
    "flag_rate_table": (
        "true",
        "flag_state special_offer_rate loyalty_rate",
        [("No", 0, 0.25), ("Yes", 2 / 3, 1)],
    ),
    "table_profile": (
        "column_name IN ('gross_mrc', 'used_gb', 'customer_id')",
        "table_name column_name data_type n_rows n_columns n_missing n_distinct",
        [
            ("contracts", "customer_id", "string", 6, 11, 0, 4),
            ("contracts", "gross_mrc", "double", 6, 11, 1, 2),
            ("interactions", "customer_id", "string", 6, 4, 1, 4),
            ("monthly_usage", "used_gb", "double", 7, 5, 1, 5),
        ],
    ),
    "class_weights": (
        "rating_account_id > 2",
        "rating_account_id balanced_weight pos_ratio_weight",
        [(3, 5 / 4, 1.5), (4, 5 / 6, 1), (5, 5 / 6, 1)],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, worked_dir, name):
    condition, columns, expected = EXPECTED[name]
    result_df = (
        find_jobs()[name](spark, worked_dir)
        .filter(condition)
        .select(columns.split())
        .orderBy(columns.split()[:2])
    )
    assert list(map(tuple, result_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


def test_overfitting_grades_at_threshold_boundaries(spark):
    cases = [
        ("linear", 0.0299, 0.05, False, False, "excellent", "green"),
        ("linear", 0.03, 0.0501, False, True, "good", "green"),
        ("linear", 0.05, 0.0, False, False, "good", "green"),
        ("linear", 0.0501, 0.0, True, True, "good", "orange"),
        ("trees", 0.06, 0.0, True, False, "acceptable", "orange"),
        ("trees", 0.08, 0.0, True, False, "acceptable", "orange"),
        ("trees", 0.0801, 0.0, True, False, "acceptable", "red"),
        ("trees", 0.10, 0.0, True, False, "overfit", "red"),
        ("trees", 0.1001, 0.0, True, True, "overfit", "red"),
        (None, -0.2, 0.0, False, None, "excellent", "green"),
    ]
    gaps_df = create_df(
        spark,
        "model_family string, auc_gap double, ap_gap double",
        [case[:3] for case in cases],
    )
    assert set(collect_sorted_rows(comparison.with_overfitting_grades(gaps_df))) == set(
        cases
    )
