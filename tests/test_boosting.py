"""Tests for boosted tree training passes: histogram aggregation, row sampling and execution cost."""

import re
from contextlib import closing, contextmanager
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier

from offerlens.functions import named
from offerlens.models import binned, boosted, stopping
from offerlens.models.boosted import BoostedTrees
from offerlens.models.classifiers import MllibTreeClassifier, TreeClassifier
from offerlens.models.examples import (
    KEY,
    enable_fit_cache,
    training_examples,
    with_inputs,
    with_vector,
)
from offerlens.models.regularized import RegularizedTrees
from offerlens.models.trees import Tree
from offerlens.models.validation import cross_validate
from offerlens.operators.sampling import stratified_folds
from tests.brute_force import pairwise_auc
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [rng.integers(n_values, size=900) for n_values in (30, 17, 5, 2, 2, 1, 9)]
    ).astype(float)
    return x, (
        x[:, 0] / 15 + x[:, 2] * x[:, 3] / 2 + rng.normal(size=900) > 2.2
    ).astype("int32")


@pytest.fixture(scope="module")
def examples(spark, data):
    x, y = data
    columns = dict(zip("abcdefg", x.T))
    table = pa.table({"id": np.arange(len(y)), "y": y, **columns})
    return training_examples(spark.createDataFrame(table), list(columns), "id", "y")


@pytest.fixture(scope="module")
def many_examples(spark):
    df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        f"id AS {KEY}", "int(id % 7 = 0) AS label", "id % 21 a"
    )
    return with_inputs(df, ["a"])


def collect_scores(classifier, examples):
    return np.array(
        [
            score
            for _, score in collect_sorted_rows(
                classifier.with_score(examples).select(KEY, "score")
            )
        ]
    )


@contextmanager
def counted_tasks(spark):
    """Yield a list that is populated on exit with the task count of each stage submitted inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += [
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]


def test_histograms_sum_sampled_rows_exactly_regardless_of_partitioning(
    examples, data, monkeypatch
):
    x, y = data
    tree = Tree.stump(3)
    edges = [np.unique(column)[:-1] for column in x.T]
    tree.features[1:8], tree.cuts[1:8] = [0, 1, 2, 3, 4, 6, 0], [14, 8, 2, 0, 0, 4, 22]
    trees = {depth + 1: tree.top(depth) for depth in range(4)}
    histograms = []
    monkeypatch.setattr(binned, "_MAX_COLLECTED", 1)
    for df, rows_per_task in ((examples, 900), (examples.repartition(5), 300)):
        trainer = RegularizedTrees(positive_weight=2.7, rows_per_task=rows_per_task)
        with closing(binned.BinnedRows(df, 900, edges, trainer)) as binned_rows:
            histograms.append(binned_rows.histograms(trees))

    hashes = np.array(
        [
            value
            for _, value in collect_sorted_rows(
                examples.selectExpr(KEY, f"xxhash64({KEY})")
            )
        ]
    ).view(np.uint64)
    for tree_id, partial_tree in trees.items():
        expected = np.zeros(histograms[0][tree_id].shape)
        sample_mask = trainer.draws_row(tree_id, hashes)
        for row, label in zip(x[sample_mask].astype(int), y[sample_mask]):
            node = 1
            while partial_tree.features[node] >= 0:
                node = 2 * node + int(
                    row[partial_tree.features[node]] > partial_tree.cuts[node]
                )
            expected[:, partial_tree.leaves().index(node), range(7), row] += (
                [[-1.35], [0.675]] if label else [[0.5], [0.25]]
            )
        np.testing.assert_allclose(histograms[0][tree_id], expected, atol=1e-8)
        np.testing.assert_array_equal(histograms[0][tree_id], histograms[1][tree_id])


def test_regularized_trees_read_all_rows_in_few_tasks(spark, many_examples):
    assert RegularizedTrees().max_fit_rows is None
    with counted_tasks(spark) as task_counts:
        root = (
            RegularizedTrees(n_trees=20, row_share=1, positive_weight=1)
            .fit(many_examples)
            .nodes[0]
        )
    assert root[5] == 100_000 / 4
    assert sum(task_counts) < 4 * 20


def test_closing_binned_rows_releases_cache_and_checkpoints(
    spark, examples, monkeypatch
):
    def get_persisted_resources():
        checkpoints = Path(
            urlparse(spark.sparkContext.getCheckpointDir()).path
        ).iterdir()
        return {*checkpoints, *spark.sparkContext._jsc.getPersistentRDDs()}

    monkeypatch.setattr(binned, "_TREES_PER_FOLD", 1)
    monkeypatch.setattr(binned, "_TREES_PER_CHECKPOINT", 2)
    before = get_persisted_resources()
    tree = Tree.stump(0)
    trainer = RegularizedTrees(positive_weight=1, row_share=1)
    tree.values[1] = 0.2
    with closing(
        binned.BinnedRows(examples, 900, [np.array([0.0])] * 7, trainer)
    ) as binned_rows:
        for _ in range(5):
            binned_rows.add(tree)
        assert binned_rows.histograms({1: tree})[1][1, 0, 0].sum() == pytest.approx(
            900 * np.e / (1 + np.e) ** 2
        )
        assert len(get_persisted_resources() - before) == 2
    assert get_persisted_resources() <= before


def test_trees_without_subsampling_match_reloaded_mllib_model(
    spark, examples, tmp_path
):
    trainer = BoostedTrees(
        10,
        3,
        0.1,
        row_share=1,
        feature_share=1,
        min_leaf=25,
        min_gain=0.02,
        positive_weight=2.5,
    )
    estimator = GBTClassifier(
        maxIter=10,
        maxDepth=3,
        minInstancesPerNode=25,
        minInfoGain=0.02,
        weightCol="weight",
    )
    fitted = estimator.fit(
        with_vector(examples.selectExpr("*", "1 + 1.5D * label AS weight"))
    )
    MllibTreeClassifier(fitted).save(spark, str(tmp_path / "model"))
    boosted_model = trainer.fit(examples)
    mllib_model = TreeClassifier.load(spark, str(tmp_path / "model"))
    assert collect_scores(boosted_model, examples) == pytest.approx(
        collect_scores(mllib_model, examples), abs=1e-9
    )
    importances = [
        dict(row[:2] for row in model.rank_features(spark, "abcdefg").collect())
        for model in (boosted_model, mllib_model)
    ]
    assert importances[0] == pytest.approx(importances[1], abs=1e-9)


def test_sketches_reduce_passes_without_changing_trees(examples, monkeypatch):
    trainer = BoostedTrees(n_trees=12)
    passes = []
    original_histograms = binned.BinnedRows.histograms
    monkeypatch.setattr(
        binned.BinnedRows,
        "histograms",
        lambda *args: passes.append(1) or original_histograms(*args),
    )
    classifier = trainer.fit(examples)
    n_sketch_passes = len(passes)
    monkeypatch.setattr(
        boosted, "bundled", lambda trees: [{min(trees): trees[min(trees)]}]
    )
    for tree, levelwise_tree in zip(
        classifier.model.trees, trainer.grow(examples), strict=True
    ):
        np.testing.assert_equal(vars(tree), vars(levelwise_tree))
    assert n_sketch_passes < len(passes) - n_sketch_passes == 3 * 12


def test_boosted_trees_read_all_rows_in_few_tasks(spark, many_examples):
    assert BoostedTrees().max_fit_rows is None
    with counted_tasks(spark) as task_counts:
        BoostedTrees(n_trees=10).fit(many_examples)
    assert sum(task_counts) < 10 * 10


def test_bins_split_at_quantiles_and_around_a_dominant_value(spark):
    df = spark.range(1000).selectExpr(
        "id a", "least(id, 9) b", "int(id = 7) c", "3 d", "nullif(id, 5) e"
    )
    edges = boosted._bin_edges(with_inputs(df, "abcd"), 1000, max_bins=4)
    assert [feature_edges.tolist() for feature_edges in edges] == [
        [249.5, 499.5, 749.5],
        [8.5],
        [0.5],
        [],
    ]
    with pytest.raises(ValueError, match="finite inputs"):
        boosted._bin_edges(with_inputs(df, "ae"), 1000, max_bins=4)


def test_early_stopping_grows_each_tree_once_and_computes_exact_auc_across_slices(
    spark, examples, data, monkeypatch
):
    grown_tree_ids = []
    original_complete = BoostedTrees._complete
    monkeypatch.setattr(
        BoostedTrees,
        "_complete",
        lambda *args: grown_tree_ids.append(args[1]) or original_complete(*args),
    )
    monkeypatch.setattr(stopping, "FIRST_HORIZON", 1)
    monkeypatch.setattr(stopping, "_SLICE_ROWS", 100)
    trainer = BoostedTrees(n_trees=4, learning_rate=0.2)
    model, history = stopping.fit_with_early_stopping(
        trainer, examples, examples.repartition(3), patience=2
    )
    assert grown_tree_ids == [1, 2, 3, 4]
    expected = [
        pairwise_auc(data[1], collect_scores(model.first_trees(spark, n), examples))
        for n in grown_tree_ids
    ]
    assert history.aucs == pytest.approx(expected, abs=1e-12)


def test_histograms_aggregate_only_smaller_child_of_new_split(examples, monkeypatch):
    row_counts = {}
    original_histograms = binned.BinnedRows.histograms

    def spy_histograms(binned_rows, trees, *leaves):
        histograms = original_histograms(binned_rows, trees, *leaves)
        row_counts.setdefault(min(trees), []).append(
            histograms[min(trees)][1:, :, 0].sum()
        )
        return histograms

    monkeypatch.setattr(binned.BinnedRows, "histograms", spy_histograms)
    BoostedTrees(n_trees=3, max_depth=4, row_share=1).fit(examples)
    assert len(row_counts[1]) == 4
    assert all(
        first == 900 and max(rest, default=0) <= 450
        for first, *rest in row_counts.values()
    )


def test_negated_duplicate_features_need_at_most_one_pass_per_level(
    examples, monkeypatch
):
    pass_budget = iter(range(3 * 12))
    original_histograms = binned.BinnedRows.histograms

    def enforce_pass_limit(*args):
        assert (
            next(pass_budget, None) is not None
        ), "two equally good splits keep replacing each other"
        return original_histograms(*args)

    columns = {f"x{i}": f"{'+-'[i // 7]}inputs[{i % 7}]" for i in range(14)}
    collinear_df = with_inputs(
        examples.select(KEY, "label", *named(**columns)), list(columns)
    )
    trainer = BoostedTrees(
        n_trees=12, row_share=1, feature_share=1, positive_weight=1.3
    )
    expected = collect_scores(trainer.fit(examples), examples)
    monkeypatch.setattr(binned.BinnedRows, "histograms", enforce_pass_limit)
    assert collect_scores(trainer.fit(collinear_df), collinear_df) == pytest.approx(
        expected, abs=1e-9
    )


def test_row_sampling_rng_is_created_once_per_tree(monkeypatch):
    rng_calls = []
    original_tree_random = binned.tree_random
    monkeypatch.setattr(
        binned,
        "tree_random",
        lambda *args: rng_calls.append(args) or original_tree_random(*args),
    )
    trainer = RegularizedTrees(seed=-77)
    hashes = np.random.default_rng(0).integers(2**64, size=9000, dtype=np.uint64)
    blockwise_mask = np.concatenate(
        [trainer.draws_row(1, block) for block in np.split(hashes, 3)]
    )
    np.testing.assert_array_equal(blockwise_mask, trainer.draws_row(1, hashes))
    assert (
        blockwise_mask.mean() == pytest.approx(0.75, abs=0.02) and len(rng_calls) == 1
    )


def test_histogram_cell_indices_can_exceed_uint16_range(spark):
    df = spark.range(1024).selectExpr(f"id AS {KEY}", "int(id % 2) AS label", "id AS a")
    tree = Tree.stump(7)
    trainer = RegularizedTrees(positive_weight=1, row_share=1)
    tree.features[1:128] = 0
    tree.cuts[1:128] = [
        (2 * node + 1) * 2 ** (10 - node.bit_length()) - 1025 for node in range(1, 128)
    ]
    with closing(
        binned.BinnedRows(with_inputs(df, ["a"]), 1024, [np.arange(1023.0)], trainer)
    ) as binned_rows:
        hessians = binned_rows.histograms({1: tree})[1][1, :, 0]
    np.testing.assert_array_equal(hessians, np.eye(128).repeat(8, axis=1) / 4)


def test_cross_validation_reuses_bins_across_candidates_and_matches_standalone_fits(
    examples, data, monkeypatch
):
    candidates = [
        BoostedTrees(n_trees=2),
        BoostedTrees(n_trees=2, max_depth=2),
        BoostedTrees(n_trees=2, max_bins=3),
    ]
    binning_calls = []
    packing_calls = []
    original_bin_edges = boosted._bin_edges
    original_pieces = binned._pieces
    monkeypatch.setattr(
        boosted,
        "_bin_edges",
        lambda *args: binning_calls.append(args[2]) or original_bin_edges(*args),
    )
    monkeypatch.setattr(
        binned,
        "_pieces",
        lambda *args: packing_calls.append(1) or original_pieces(*args),
    )
    actual = collect_sorted_rows(
        cross_validate(candidates, examples, 2)
        .filter("fold = 0")
        .select("candidate_id", "roc_auc")
    )
    assert sorted(binning_calls) == [3, 3, 32, 32] and len(packing_calls) == 4

    folds_df = stratified_folds(examples, KEY, "label", 2)
    validation_df = folds_df.filter("fold = 0")
    labels = data[1][[key for (key,) in collect_sorted_rows(validation_df.select(KEY))]]
    expected = [
        pairwise_auc(
            labels,
            collect_scores(candidate.fit(folds_df.filter("fold = 1")), validation_df),
        )
        for candidate in candidates
    ]
    assert [auc for _, auc in actual] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(("n_crowded", "sums_per_class"), [(0, 2), (1, 2), (2, 3)])
def test_exact_histograms_need_extra_sum_only_for_multiple_skewed_cells(
    n_crowded, sums_per_class, monkeypatch
):
    rng = np.random.default_rng(2)
    trainer = BoostedTrees(row_share=1, positive_weight=2.7)
    rounding_offset = 3.0 * 2**15
    bins = rng.integers(1024, size=(2, 5000))
    margins = rng.normal(scale=9, size=(2, 5000))
    bins[1, : 2000 * n_crowded] = np.arange(n_crowded).repeat(2000)
    layout = binned.BinLayout.of([np.arange(1023.0)] * 2)
    keys = np.arange(5000, dtype=np.uint64)
    blocks = [
        binned.Block(label, keys, layout.pack(bins), margins[label]) for label in (0, 1)
    ]
    residuals = (
        ([[0], [1]] - 1 / (1 + np.exp(-margins))) * [[1], [2.7]]
        + rounding_offset
        - rounding_offset
    )
    expected = [
        [np.bincount(feature_bins, weights, 1024) for feature_bins in bins]
        for weights in (residuals.sum(axis=0), None, None)
    ]

    calls, original_leaf_sums = [], binned._leaf_sums
    monkeypatch.setattr(
        binned, "_leaf_sums", lambda *args: calls.append(1) or original_leaf_sums(*args)
    )
    monkeypatch.setattr(binned, "_settle_worker", lambda: None)
    [actual] = binned._accumulate_histograms(
        trainer, layout, rounding_offset, [], {1: Tree.stump(0)}, (), 0, blocks
    )
    np.testing.assert_array_equal(actual.reshape(3, 2, 1024), expected)
    assert len(calls) == 2 * sums_per_class


def test_adding_trees_updates_cached_margins_lazily(spark, examples):
    tree = Tree.stump(0)
    trainer = RegularizedTrees(positive_weight=1, row_share=1)
    tree.values[1] = 1 / 16
    with closing(
        binned.BinnedRows(examples, 900, [np.array([0.0])] * 7, trainer)
    ) as binned_rows:
        with counted_tasks(spark) as task_counts:
            for _ in range(16):
                binned_rows.add(tree)
        assert not task_counts
        assert binned_rows.histograms({1: tree})[1][1, 0, 0].sum() == pytest.approx(
            900 * np.e / (1 + np.e) ** 2
        )


@pytest.mark.parametrize(
    ("depth", "share_of_leaves"), [(0, 0), (3, 0), (5, 0.3), (7, 0), (9, 0.05)]
)
def test_add_outputs_updates_margins_in_place_for_any_tree_shape(
    depth, share_of_leaves
):
    rng = np.random.default_rng(3)
    tree = Tree.stump(depth)
    n_rows = 20_000
    tree.features[1 : 2**depth] = rng.integers(40, size=2**depth - 1)
    tree.features[2:][rng.random(len(tree.features) - 2) < share_of_leaves] = -1
    tree.cuts[:], tree.values[:] = rng.normal(scale=0.3, size=(2, len(tree.cuts)))
    columns = rng.normal(size=(40, n_rows))
    nodes = np.ones(n_rows, int)
    margins = np.ones(n_rows)
    for _ in range(depth):
        above_threshold = (
            columns[tree.features[nodes], np.arange(n_rows)] > tree.cuts[nodes]
        )
        nodes = np.where(tree.features[nodes] < 0, nodes, 2 * nodes + above_threshold)
    tree.add_outputs(margins, lambda feature, threshold: columns[feature] > threshold)
    np.testing.assert_array_equal(margins, 1 + tree.values[nodes])


def test_early_stopping_grows_no_trees_beyond_current_batch(examples, monkeypatch):
    grown_tree_ids = []
    original_complete = BoostedTrees._complete
    monkeypatch.setattr(
        BoostedTrees,
        "_complete",
        lambda *args: grown_tree_ids.append(args[1]) or original_complete(*args),
    )
    monkeypatch.setattr(
        stopping,
        "auc_by_round",
        lambda *args: [min(n, 6) / 10 for n in range(*args[2:])],
    )
    _, history = stopping.fit_with_early_stopping(
        BoostedTrees(n_trees=30, max_depth=1), examples, examples, patience=2
    )
    assert (history.best_round, len(history.aucs), len(grown_tree_ids)) == (7, 9, 10)


def test_cross_validation_scores_all_models_in_one_scan(examples, stored_plans):
    cross_validate(
        [BoostedTrees(n_trees=1), BoostedTrees(n_trees=1, max_depth=1)],
        examples,
        2,
        score_train=True,
    )
    assert (
        sum(len(re.findall(r"ArrowEvalPython [\[(]", plan)) for plan in stored_plans)
        == 1
    )


def test_fit_cache_reuses_binned_folds_across_cross_validation_runs(
    examples, monkeypatch
):
    binning_calls = []
    original_bin_edges = boosted._bin_edges
    shared_df = enable_fit_cache(examples.select("*"))
    monkeypatch.setattr(
        boosted,
        "_bin_edges",
        lambda *args: binning_calls.append(1) or original_bin_edges(*args),
    )
    first_run, same_seed_run, other_seed_run = (
        collect_sorted_rows(
            cross_validate([BoostedTrees(n_trees=1)], shared_df, 2, seed=n)
        )
        for n in (1, 1, 2)
    )
    assert len(binning_calls) == 2 + 2
    assert (
        [row[:-1] for row in first_run]
        == [row[:-1] for row in same_seed_run]
        != [row[:-1] for row in other_seed_run]
    )
