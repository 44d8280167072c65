import logging

import pytest

from offerlens.operators import comparison, curves, metrics
from offerlens.plans import evaluation
from tests.awkward import INF, NAN
from tests.support import create_df, get_physical_plan, collect_sorted_rows

TIED_SCORE_ROWS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (1, 0.5),
    (0, 0.5),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]
INVALID_ROWS = [(None, 0.7), (2, 0.7), (1, None), (1, NAN), (0, INF)]


@pytest.fixture
def scores(spark, small_slices):
    return create_df(spark, "label int, score double", TIED_SCORE_ROWS + INVALID_ROWS)


def test_ranking_metrics_count_ties_as_half(scores):
    result = metrics.evaluate(scores, by=[]).first()
    assert (result.roc_auc, result.avg_precision) == pytest.approx((13 / 15, 34 / 45))
    assert (result.n_rows, result.tp, result.fp, result.fn, result.tn) == (
        8,
        2,
        1,
        1,
        4,
    )


def test_score_at_threshold_is_positive_only_when_inclusive(scores):
    assert metrics.compute_confusion_counts(scores, by=[]).first() == (2, 1, 1, 4)
    assert metrics.compute_confusion_counts(scores, by=[], inclusive=True).first() == (
        3,
        2,
        0,
        3,
    )


def test_roc_curve_drops_redundant_points(scores):
    assert collect_sorted_rows(curves.roc_curve(scores, by=[]).select("fp", "tp")) == [
        (0, 0),
        (0, 1),
        (2, 3),
        (5, 3),
    ]
    assert curves.roc_curve(scores, by=[], drop_redundant=False).count() == 7


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_roc_auc_is_close_to_exact_value(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_df = evaluation.evaluate_models(spark, data_dir).selectExpr(
        "model", "split", "tp + fn", "fp + tn", "roc_auc"
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(evaluation.approx_roc_auc(spark, data_dir)),
        collect_sorted_rows(exact_df),
        strict=True,
    ):
        assert approx_row == pytest.approx(exact_row, abs=0.002)


def test_approx_roc_auc_handles_clustered_and_tied_scores(spark):
    df = spark.range(90_000).selectExpr(
        "id % 3 AS model", "int(id % 7 = 0) AS label", "rand(1) AS u"
    )
    scores_df = df.selectExpr(
        "model",
        "label",
        """CASE model WHEN 0 THEN 0.5 + 1e-10 * (u + label / 4)
                      WHEN 1 THEN IF(u < 0.6, 0.3D, 0.3 + (u - 0.8 + label / 10) * 1e-9)
                      ELSE IF(label = 1, u, 0.40001D) END AS score""",
    )
    exact_aucs = collect_sorted_rows(
        metrics.evaluate(scores_df, ["model"]).select("model", "roc_auc")
    )
    approx_aucs = collect_sorted_rows(
        metrics.approx_roc_auc(scores_df, ["model"]).select("model", "auc_estimate")
    )
    assert dict(approx_aucs) == pytest.approx(dict(exact_aucs), abs=0.002)


def test_tie_selects_incumbent_as_winner_and_challenger_as_more_stable(spark):
    rows = [
        (model, split, *row)
        for model in ("old", "new")
        for split in ("train", "test")
        for row in TIED_SCORE_ROWS
    ]
    metrics_df = metrics.evaluate(
        create_df(spark, "model string, split string, label int, score double", rows)
    )
    comparison_df = comparison.compare_with_incumbent(metrics_df, "old", "new").select(
        "winner", "margin", "steadier", "best_model"
    )
    assert set(collect_sorted_rows(comparison_df)) == {("old", 0.0, "new", "old")}


def test_ranking_ignores_auc_gap_when_no_model_overfits(spark):
    schema = "model string, list_order int, test_roc_auc double, auc_gap double, test_f1 double"
    models_df = create_df(
        spark,
        schema,
        [("a", 2, 0.8, -0.1, 0.0), ("b", 1, 0.8, 0.0, 0.0), ("c", 3, 0.4, -0.2, 0.0)],
    )
    models_df = models_df.selectExpr(
        "*", "'trees' AS model_family", "1 AS test_n_rows", "0.7D AS train_roc_auc"
    )
    ranked_df = comparison.rank_models(models_df, baseline="c").select(
        "place", "model", "overall_score", "improvement_pct"
    )
    assert collect_sorted_rows(ranked_df) == [
        (1, "b", 0.8, 100.0),
        (2, "a", 0.8, 100.0),
        (3, "c", 0.55, 0.0),
    ]


def test_evaluation_stores_metrics_and_warns_for_each_overfitted_model(
    spark, sample_dir, store, caplog
):
    with caplog.at_level(logging.WARNING, "offerlens"):
        evaluation.evaluate_models(spark, sample_dir, store.root)
    gaps_df = comparison.compare_train_test(store.read("model_metrics"))
    overfitted_models = sorted(
        row.model for row in gaps_df.collect() if (row.auc_gap or 0) > 0.05
    )
    assert overfitted_models
    assert sorted(record.args[0] for record in caplog.records) == overfitted_models


def test_stored_comparisons_record_best_model(spark, sample_dir, store):
    winner = (
        evaluation.compare_two_models(spark, sample_dir, store.root)
        .filter("metric = 'roc_auc'")
        .first()
        .winner
    )
    assert {row.best_model for row in store.read("model_comparison").collect()} == {
        winner
    }
    top_model = (
        evaluation.rank_model_variants(spark, sample_dir, store.root)
        .filter("place = 1")
        .first()
        .model
    )
    assert {
        row.recommended_model for row in store.read("variant_ranking").collect()
    } == {top_model}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(evaluation.score_histogram(spark, sample_dir))
    assert "EqualTo(split,test)" in plan
    assert "struct<model:string,split:string,score:double>" in plan
