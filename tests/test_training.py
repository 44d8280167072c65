"""End-to-end tests for the training and tuning jobs, which share an output folder to reuse computed features."""

from dataclasses import replace

import numpy as np
import pytest

from offerlens.models import boosted
from offerlens.models.regularized import RegularizedTrees
from offerlens.models.saved import ModelNotFoundError, UpsellModel
from offerlens.models.stopping import STOPPING_TREES
from offerlens.models.trainers import BoostedTrees
from offerlens.plans import evaluation, training
from offerlens.plans.features_sql import MODEL_INPUT
from offerlens.plans.study import Study
from offerlens.sources.stages import StageStore
from tests.awkward import make_edge_case_tables
from tests.brute_force import fit_logistic, pairwise_auc, predict_probabilities
from tests.support import add_parquet_file, run_sql, write_tables

SMALL_BOOSTED_TREES = BoostedTrees(n_trees=8, learning_rate=0.2)
SMALL_EARLY_STOPPING_TREES = replace(STOPPING_TREES, n_trees=10, max_depth=2)


@pytest.fixture(scope="module")
def shared(spark, tmp_path_factory):
    return StageStore(spark, str(tmp_path_factory.mktemp("study")))


def index_by_account(table):
    return table.to_pandas().set_index("rating_account_id").sort_index()


def assert_plausible_aucs(*aucs):
    """Assert that each AUC is in the range expected from the sample data's weak signal; higher suggests leakage."""
    assert all(0.62 < auc < 0.86 for auc in aucs), aucs


def test_logistic_scores_match_reference_solver(spark, sample_dir, shared):
    scored = index_by_account(
        training.train_logistic(spark, sample_dir, shared.root).toArrow()
    )
    scaled = index_by_account(shared.read("scaled_split").toArrow())
    train = scaled[scaled.split == "train"]
    test = scored[scored.split == "test"]
    reference_coefs = fit_logistic(train.iloc[:, 2:], train.has_done_upselling)
    np.testing.assert_allclose(
        scored.score,
        predict_probabilities(scaled.iloc[:, 2:], reference_coefs),
        rtol=1e-4,
    )
    assert 0.62 < pairwise_auc(test.has_done_upselling, test.score) < 0.86
    assert shared.read("logistic_feature_ranking").count() == 35

    folds = (
        training.cross_validate_logistic(spark, sample_dir, shared.root)
        .toArrow()
        .to_pandas()
    )
    assert (folds.n_rows.sum(), folds.n_positive.sum()) == (
        len(train),
        train.has_done_upselling.sum(),
    )
    assert (folds.mean_auc[0], folds.std_auc[0]) == pytest.approx(
        (folds.roc_auc.mean(), folds.roc_auc.std(ddof=0))
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_coefficients_match_reference_solver(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labelled = index_by_account(
        run_sql(f"FROM ({MODEL_INPUT}) WHERE has_done_upselling IN (0, 1)", data_dir)
    )
    x = labelled.iloc[:, 3:]
    reference_coefs = fit_logistic(
        (x - x.mean()) / x.std(ddof=0).replace(0, 1), labelled.has_done_upselling
    )
    ranking = training.coefficient_ranking(spark, data_dir).orderBy("place").collect()
    assert {row.feature: row.coefficient for row in ranking} == pytest.approx(
        dict(zip(x, reference_coefs)), abs=1e-4
    )
    assert ranking == sorted(
        ranking, key=lambda row: (-row.abs_coefficient, row.feature)
    )
    assert [row.in_top_15 for row in ranking] == [True] * 15 + [False] * 20


def test_new_contracts_are_scored_using_only_labelled_statistics(spark, tmp_path):
    tables = make_edge_case_tables()
    labelled = [row for row in tables["contracts"] if row[-1] in (0, 1)]
    features = index_by_account(
        run_sql(
            MODEL_INPUT,
            write_tables(tmp_path / "known", tables | {"contracts": labelled}),
        )
    )
    x = features.iloc[:, 3:]
    x = (x - x.mean()) / x.std(ddof=0).replace(0, 1)
    expected = predict_probabilities(x, fit_logistic(x, features.has_done_upselling))

    # Add an unlabelled copy of each labelled contract with the same usage, keeping the existing unlabelled contracts.
    tables["contracts"] += [(row[0] + 10_000, *row[1:-1], None) for row in labelled]
    tables["monthly_usage"] += [
        (row[0] + 10_000, *row[1:]) for row in tables["monthly_usage"]
    ]
    scored = index_by_account(
        training.score_new_contracts(
            spark, write_tables(tmp_path / "all", tables)
        ).toArrow()
    )
    assert len(scored) == len(tables["contracts"]) - len(labelled)
    np.testing.assert_allclose(
        scored.score[features.index + 10_000], expected, rtol=1e-4
    )
    assert (scored.predicted == (scored.score > 0.5)).all()


def test_score_reasons_are_ranked_by_log_odds_contribution(spark, tiny_dir, store):
    reasons = (
        training.score_reasons(spark, tiny_dir, store.root, k=35).toArrow().to_pandas()
    )
    model = UpsellModel.load(store.stage("scoring_model"))
    scores = index_by_account(
        training.score_new_contracts(spark, tiny_dir, store.root).toArrow()
    ).score
    means = reasons.feature.map(model.scaler.means)
    stddevs = reasons.feature.map(model.scaler.deviations)
    np.testing.assert_allclose(
        reasons.z_value, (reasons.feature_value - means) / stddevs
    )
    np.testing.assert_allclose(
        reasons.contribution, reasons.coefficient * reasons.z_value
    )
    assert len(reasons) == 35 * len(scores)
    for account_id, account_reasons in reasons.groupby("rating_account_id"):
        assert list(
            account_reasons.sort_values(
                ["contribution", "feature"], ascending=[False, True]
            ).place
        ) == list(range(1, 36))
        probability = 1 / (
            1 + np.exp(-account_reasons.contribution.sum() - model.classifier.intercept)
        )
        assert [probability, account_reasons.score.max()] == pytest.approx(
            [scores[account_id]] * 2
        )
    assert training.score_reasons(spark, tiny_dir, store.root).count() == 3 * len(
        scores
    )


def test_loading_missing_model_raises(store):
    with pytest.raises(ModelNotFoundError, match="scoring_model"):
        UpsellModel.load(store.stage("scoring_model"))


@pytest.mark.parametrize("job", [training.train_logistic, training.score_new_contracts])
def test_training_without_labels_raises(spark, empty_dir, job):
    with pytest.raises(ValueError, match="needs both classes"):
        job(spark, empty_dir)


def test_saved_boosted_model_reproduces_training_scores_from_raw_contracts(
    spark, sample_dir, shared
):
    scored = index_by_account(
        training.train_boosted_trees(
            spark, sample_dir, shared.root, SMALL_BOOSTED_TREES
        ).toArrow()
    )
    test = scored[scored.split == "test"]
    assert 0.62 < pairwise_auc(test.has_done_upselling, test.score) < 0.86

    pipeline = Study(spark, sample_dir, shared.root)
    model = UpsellModel.load(shared.stage("boosted_model"))
    rescored = index_by_account(
        model.predict(
            pipeline.table("contracts"), pipeline.usage.read(), pipeline.contacts.read()
        ).toArrow()
    )
    np.testing.assert_allclose(rescored.score[scored.index], scored.score)
    assert model.settings["n_trees"] == 8

    folds = (
        training.cross_validate_boosted_trees(
            spark, sample_dir, shared.root, SMALL_BOOSTED_TREES
        )
        .toArrow()
        .to_pandas()
    )
    assert sorted(folds.fold) == [0, 1, 2, 3, 4]
    assert_plausible_aucs(folds.mean_auc[0])
    assert folds.mean_ap[0] == pytest.approx(folds.avg_precision.mean())
    importance = training.tree_importance(
        spark, sample_dir, shared.root, SMALL_BOOSTED_TREES
    ).collect()
    assert {"interactions_change", "usage_to_available_ratio"} <= {
        row.feature for row in importance if row.in_top_15
    }


def test_pipeline_resumes_after_failure_and_rebuilds_only_stale_stages(
    spark, tmp_path, store, monkeypatch
):
    data_dir = write_tables(tmp_path / "in", make_edge_case_tables())
    stage_names = [
        "usage_rollup",
        "interaction_features",
        "model_input",
        "scaler",
        "logistic_model",
        "input_checks",
    ]

    def run_pipeline():
        return training.upsell_end_to_end(
            spark, data_dir, store.root, boosted=BoostedTrees(n_trees=2)
        ).collect()

    def get_commit_numbers():
        return [
            store.stage(name).head().number
            for name in [*stage_names, "boosted_model", "model_scores", "metrics"]
        ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BoostedTrees, "fit", lambda trainer, examples: 1 / 0)
        run_pipeline()
    assert store.stage("boosted_model").head() is None

    result = run_pipeline()
    assert get_commit_numbers() == [1] * 9
    scores = store.read("model_scores").toArrow().to_pandas()
    auc = {
        key: pairwise_auc(group.label, group.score)
        for key, group in scores.groupby(["model", "split"])
    }
    best_model = (
        "boosted" if auc["boosted", "test"] > auc["logistic", "test"] else "logistic"
    )
    assert len(result) == 4
    for row in result:
        gap = auc[row.model, "train"] - auc[row.model, "test"]
        assert (row.roc_auc, row.auc_gap) == pytest.approx(
            (auc[row.model, row.split], gap)
        )
        assert (row.overfit, row.is_winner) == (gap > 0.05, row.model == best_model)
    assert (
        evaluation.best_models(spark, store.root)
        .where("criterion = 'test_auc'")
        .first()
        .model
        == best_model
    )

    add_parquet_file(tmp_path / "in", "interactions", [("2.55", "renewal", 4, 2)])
    run_pipeline()
    assert get_commit_numbers() == [1] + [2] * 8


def test_stacked_model_matches_reference_fit_on_out_of_fold_scores(
    spark, sample_dir, shared
):
    scored = index_by_account(
        training.stacked_model(
            spark, sample_dir, shared.root, boosted=SMALL_BOOSTED_TREES, n_folds=3
        ).toArrow()
    )
    base_score_cols = ["logistic_score", "boosted_score"]
    train = scored[scored.split == "train"]
    assert (
        scored.index.is_unique
        and len(scored) == run_sql("FROM contracts", sample_dir).num_rows
    )
    assert (scored.fold.notna() == (scored.split == "train")).all()
    meta_learner_coefs = fit_logistic(train[base_score_cols], train.has_done_upselling)
    np.testing.assert_allclose(
        scored.score,
        predict_probabilities(scored[base_score_cols], meta_learner_coefs),
        atol=1e-4,
    )

    x = (
        index_by_account(shared.read("scaled_split").toArrow())
        .loc[train.index]
        .iloc[:, 2:]
    )
    fit_mask = train.fold != 0
    fold_coefs = fit_logistic(x[fit_mask], train.has_done_upselling[fit_mask])
    np.testing.assert_allclose(
        train.logistic_score[~fit_mask],
        predict_probabilities(x[~fit_mask], fold_coefs),
        atol=1e-4,
    )
    for subset in (train, scored[scored.split == "test"]):
        assert_plausible_aucs(
            *(
                pairwise_auc(subset.has_done_upselling, subset[column])
                for column in [*base_score_cols, "score"]
            )
        )


def test_regularized_tree_scores_are_reproducible_from_nodes_and_model_input(
    spark, sample_dir, shared
):
    nodes = training.train_regularized_trees(
        spark, sample_dir, shared.root, RegularizedTrees(n_trees=12)
    ).collect()
    scores = index_by_account(shared.read("regularized_scores").toArrow())
    features = index_by_account(shared.read("model_input").toArrow()).loc[scores.index]
    margins = 0
    node_masks = {}
    for node in sorted(nodes, key=lambda node: node[:2]):
        mask = node_masks.get((node.tree_no, node.node_no), True)
        if node.feature is None:
            margins = margins + mask * node.leaf_value
        else:
            node_masks[node.tree_no, 2 * node.node_no] = mask & (
                features[node.feature] <= node.cut
            )
            node_masks[node.tree_no, 2 * node.node_no + 1] = mask & (
                features[node.feature] > node.cut
            )
    np.testing.assert_allclose(scores.score, 1 / (1 + np.exp(-margins)))
    assert_plausible_aucs(
        shared.read("regularized_metrics").where("split = 'test'").first().roc_auc
    )
    assert shared.read("regularized_feature_ranking").count() == 35


def test_bin_edges_are_computed_once_per_training_set(
    spark, sample_dir, shared, monkeypatch
):
    row_counts = []
    original_bin_edges = boosted._bin_edges
    pipeline = Study(spark, sample_dir, shared.root)
    monkeypatch.setattr(
        boosted,
        "_bin_edges",
        lambda *args: row_counts.append(args[1]) or original_bin_edges(*args),
    )
    for train_df in (pipeline.examples, pipeline.hold_out[0]):
        for depth in (1, 2):
            BoostedTrees(n_trees=1, max_depth=depth).fit(train_df)
    assert row_counts == [pipeline.examples.count(), pipeline.hold_out[0].count()]
