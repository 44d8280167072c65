"""Tests for trainers, cross-validation and early stopping against brute-force NumPy implementations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from offerlens.functions import is_in
from offerlens.models import newton, stopping
from offerlens.models.classifiers import TreeClassifier
from offerlens.models.examples import KEY, partition_for_fit, training_examples
from offerlens.models.regularized import RegularizedTrees
from offerlens.models.trainers import BoostedTrees, Logistic, MllibEstimatorAdapter
from offerlens.models.validation import cross_validate, out_of_fold_scores
from offerlens.operators.labels import ClassCounts
from offerlens.operators.sampling import stratified_folds
from tests.brute_force import fit_logistic, pairwise_auc, predict_probabilities
from tests.support import collect_sorted_rows

FEATURE_NAMES = ["signal", "noise", "twin_of_signal", "constant", "outlier"]


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(0)
    signal = rng.normal(size=400)
    noise = rng.normal(size=400)
    outlier = np.r_[20.0, np.full(399, -0.05)]
    labels = (signal + rng.normal(size=400) > 1.3).astype("int32")
    return np.column_stack([signal, noise, signal, np.zeros(400), outlier]), labels


@pytest.fixture(scope="module")
def examples(spark, data):
    x, y = data
    table = pa.table({"id": np.arange(len(y)), "y": y, **dict(zip(FEATURE_NAMES, x.T))})
    return training_examples(spark.createDataFrame(table), FEATURE_NAMES, "id", "y")


@pytest.fixture(scope="module")
def trees(examples):
    return BoostedTrees(n_trees=6, learning_rate=0.3).fit(examples)


def collect_scores(classifier, examples):
    return np.array(
        [
            score
            for _, score in collect_sorted_rows(
                classifier.with_score(examples).select(KEY, "score")
            )
        ]
    )


@pytest.mark.parametrize(
    "trainer",
    [Logistic(), Logistic(loss_weight=0.01), Logistic(0.5, max_newton_steps=1)],
)
def test_logistic_converges_to_reference_solution(examples, data, trainer):
    classifier = trainer.fit(examples)
    expected = fit_logistic(*data, trainer.loss_weight)
    assert [*classifier.coefficients, classifier.intercept] == pytest.approx(
        expected, abs=1e-4
    )
    assert classifier.coefficients[FEATURE_NAMES.index("constant")] == 0
    assert collect_scores(classifier, examples) == pytest.approx(
        predict_probabilities(data[0], expected), rel=1e-3
    )


def test_logistic_regularizes_large_coefficients_on_separable_data(examples, data):
    x, y = data
    separable_ids = np.flatnonzero((x[:, 0] > 0) == y)
    classifier = Logistic(loss_weight=100).fit(
        examples.filter(is_in(KEY, separable_ids.tolist()))
    )
    expected = fit_logistic(x[separable_ids], y[separable_ids], loss_weight=100)
    assert expected[0] > 10
    assert [*classifier.coefficients, classifier.intercept] == pytest.approx(
        expected, abs=1e-4
    )


def test_logistic_handles_two_separable_rows(examples, data):
    x, y = data
    row_ids = [int(y.argmin()), int(y.argmax())]
    classifier = Logistic().fit(examples.filter(examples[KEY].isin(row_ids)))
    assert [*classifier.coefficients, classifier.intercept] == pytest.approx(
        fit_logistic(x[row_ids], y[row_ids]), abs=1e-4
    )


@pytest.mark.parametrize("trainer", [Logistic(), BoostedTrees(), RegularizedTrees()])
def test_fit_rejects_single_class_input(examples, trainer):
    with pytest.raises(ValueError, match="needs both classes"):
        trainer.fit(examples.filter("label = 0"))


def test_trees_learn_signal_and_are_deterministic(spark, examples, data, trees):
    scores = collect_scores(trees, examples)
    assert pairwise_auc(data[1], scores) > 0.85
    assert collect_scores(
        BoostedTrees(n_trees=6, learning_rate=0.3).fit(examples), examples
    ) == pytest.approx(scores)
    importances = {
        row.feature: row.importance
        for row in trees.rank_features(spark, FEATURE_NAMES).collect()
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["signal"] + importances["twin_of_signal"] > 0.5
    assert importances["constant"] == 0


def test_seeded_trees_do_not_depend_on_parallelism(spark, data):
    table = pa.table(
        {"id": np.arange(400), "y": data[1], **dict(zip(FEATURE_NAMES, data[0].T))}
    )
    trainer = BoostedTrees(n_trees=5, rows_per_task=100, max_fit_rows=300)
    scores = []
    for n_partitions in (2, 7):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        train_df = training_examples(
            session.createDataFrame(table), FEATURE_NAMES[:2], "id", "y"
        ).repartition(n_partitions)
        scores.append(collect_scores(trainer.fit(train_df), train_df))
    assert scores[0] == pytest.approx(scores[1], abs=1e-12)


def test_downsampled_fit_preserves_class_ratio_and_scores_all_rows(examples, data):
    class_counts = ClassCounts.count(
        partition_for_fit(examples, 400, 100, rows_per_task=40, seed=1), "label"
    )
    assert (
        class_counts.total == 100
        and abs(class_counts.positive - data[1].sum() / 4) <= 1
    )
    scores = collect_scores(
        BoostedTrees(n_trees=4, max_fit_rows=100).fit(examples), examples
    )
    assert len(scores) == 400 and pairwise_auc(data[1], scores) > 0.75


@pytest.mark.parametrize(
    "changes", [{}, {"min_gain": 8.0, "learning_rate": 0.5, "n_trees": 8}]
)
def test_regularized_tree_node_statistics_match_reference(examples, data, changes):
    x, y = data
    trainer = replace(RegularizedTrees(n_trees=28, rows_per_task=150), **changes)
    classifier = trainer.fit(examples)
    hashes = np.array(
        [
            value
            for _, value in collect_sorted_rows(
                examples.selectExpr(KEY, f"xxhash64({KEY})")
            )
        ]
    ).view(np.uint64)
    weights, margins, node_masks = (
        np.where(y, (1 - y).sum() / y.sum(), 1),
        np.zeros(len(y)),
        {},
    )

    def compute_node_stats(mask):
        gradient, hessian = derivatives[:, mask & sample_mask].sum(axis=1)
        return gradient, hessian, np.sign(gradient) * max(abs(gradient) - 1.5, 0)

    for (
        tree_no,
        node_id,
        feature,
        threshold,
        gradient,
        hessian,
        gain,
        leaf_value,
    ) in classifier.nodes:
        if node_id == 1:
            p, sample_mask, node_masks = (
                1 / (1 + np.exp(-margins)),
                trainer.draws_row(tree_no, hashes),
                {1: y >= 0},
            )
            derivatives = weights * np.array([p - y, p * (1 - p)])
            assert 0.65 < sample_mask.mean() < 0.85
        mask = node_masks.pop(node_id)
        assert node_id < 16 and (gradient, hessian) == pytest.approx(
            compute_node_stats(mask)[:2]
        )
        if feature is None:
            assert leaf_value == pytest.approx(
                -trainer.learning_rate * compute_node_stats(mask)[2] / (hessian + 1)
            )
            margins[mask] += leaf_value
        else:
            node_masks |= {
                2 * node_id: mask & (x[:, feature] <= threshold),
                2 * node_id + 1: mask & (x[:, feature] > threshold),
            }
            left, right, parent = (
                compute_node_stats(node_mask)
                for node_mask in (
                    node_masks[2 * node_id],
                    node_masks[2 * node_id + 1],
                    mask,
                )
            )
            node_scores = [
                shrunk_gradient**2 / (hessian_sum + 1)
                for _, hessian_sum, shrunk_gradient in (left, right, parent)
            ]
            assert gain == pytest.approx(
                node_scores[0] + node_scores[1] - node_scores[2]
            )
            assert gain >= trainer.min_gain and min(left[1], right[1]) >= 5
    assert tree_no == trainer.n_trees and not node_masks
    assert collect_scores(classifier, examples) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_positive_weight_is_set_only_once():
    trainer = BoostedTrees().for_classes(ClassCounts(negative=90, positive=10))
    assert (
        trainer.positive_weight
        == trainer.for_classes(ClassCounts(negative=1, positive=1)).positive_weight
        == 9
    )


def test_auc_by_round_matches_truncated_models(spark, examples, data, trees):
    expected = [
        pairwise_auc(data[1], collect_scores(trees.first_trees(spark, n), examples))
        for n in range(1, 7)
    ]
    batched_aucs = stopping.auc_by_round(trees, examples, 0, 4) + stopping.auc_by_round(
        trees, examples, 4, 6
    )
    assert batched_aucs == pytest.approx(expected)


def test_truncated_model_save_load_round_trip(spark, examples, trees, tmp_path):
    truncated = trees.first_trees(spark, 3)
    truncated.save(spark, str(tmp_path / "model"))
    reloaded = TreeClassifier.load(spark, str(tmp_path / "model"))
    assert list(collect_scores(reloaded, examples)) == list(
        collect_scores(truncated, examples)
    )


@pytest.mark.parametrize(
    ("history", "best"),
    [
        ([0.5], 1),
        ([0.5, 0.5, 0.5], 1),
        ([0.5, 0.4, 0.6, 0.6], 3),
        ([0.5, 0.4, 0.4, 0.9], 1),
        ([0.1, 0.2, 0.3], 3),
    ],
)
def test_best_round_is_last_strict_improvement_within_patience(history, best):
    assert stopping.best_round(history, patience=2) == best


def test_tree_count_schedule_doubles_and_ends_at_max_rounds():
    assert list(stopping.tree_count_schedule(120, 500)) == [120, 240, 500]
    assert list(stopping.tree_count_schedule(120, 50)) == [50]


def test_early_stopping_is_independent_of_tree_count_schedule(examples, monkeypatch):
    trainer = BoostedTrees(n_trees=20, max_depth=1)
    splits = stopping.hold_out(examples)
    _, single_fit_history = stopping.fit_with_early_stopping(
        trainer, *splits, patience=3
    )
    round_ranges = []
    original_auc_by_round = stopping.auc_by_round
    monkeypatch.setattr(stopping, "FIRST_HORIZON", 1)
    monkeypatch.setattr(
        stopping,
        "auc_by_round",
        lambda *args: round_ranges.append(args[2:]) or original_auc_by_round(*args),
    )
    classifier, staged_history = stopping.fit_with_early_stopping(
        trainer, *splits, patience=3
    )
    assert staged_history == single_fit_history
    assert round_ranges == [
        (start, start + 3) for start in range(0, len(staged_history.aucs), 3)
    ]
    assert len(staged_history.aucs) == staged_history.best_round + 3
    assert classifier.model.getNumTrees == staged_history.best_round


def test_cross_validation_excludes_validation_fold_from_training(examples, data):
    x, y = data
    candidates = [Logistic(), Logistic(loss_weight=0.001)]
    folds = np.array(
        [
            fold
            for _, fold in collect_sorted_rows(
                stratified_folds(examples, KEY, "label", 3).select(KEY, "fold")
            )
        ]
    )
    cv_results = cross_validate(
        candidates, examples, n_folds=3, score_train=True
    ).collect()
    assert len(cv_results) == 12
    for row in cv_results:
        coefficients = fit_logistic(
            x[folds != row.fold],
            y[folds != row.fold],
            candidates[row.candidate_id].loss_weight,
        )
        split_mask = (folds == row.fold) == (row.split == "validation")
        assert (row.n_rows, row.n_positive) == (split_mask.sum(), y[split_mask].sum())
        assert row.roc_auc == pytest.approx(
            pairwise_auc(
                y[split_mask], predict_probabilities(x[split_mask], coefficients)
            )
        )


def test_any_mllib_classifier_can_be_cross_validated(examples):
    stump = MllibEstimatorAdapter(
        DecisionTreeClassifier(maxDepth=1, weightCol="weight")
    )
    assert all(
        row.roc_auc > 0.65
        for row in cross_validate([stump], examples, n_folds=2).collect()
    )


def test_newton_solver_aggregates_uneven_blocks_and_releases_cache(
    spark, examples, data, monkeypatch
):
    monkeypatch.setattr(Logistic, "_fit_by_lbfgs", None)
    monkeypatch.setattr(newton, "_MAX_COLLECTED", 2)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    replicated_df = examples.crossJoin(spark.range(6)).drop("id").coalesce(1)
    classifier = Logistic().fit(replicated_df.union(examples.repartition(5, "label")))
    assert [*classifier.coefficients, classifier.intercept] == pytest.approx(
        fit_logistic(*data, 7), abs=1e-6
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_stacking_base_models_share_class_counts_per_fold(examples, monkeypatch):
    count_calls = []
    original_count = ClassCounts.count
    monkeypatch.setattr(
        ClassCounts,
        "count",
        lambda *args: count_calls.append(1) or original_count(*args),
    )
    scores_df = out_of_fold_scores(
        {"linear": Logistic(), "trees": BoostedTrees(n_trees=1)}, examples, n_folds=2
    )
    assert len(count_calls) == 1 + 2 and scores_df.dropna().count() == 400
