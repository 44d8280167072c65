"""Jobs that train, validate and apply the logistic regression and boosted-tree models."""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlens.concurrency import run_concurrently
from offerlens.functions import literal, named
from offerlens.models.classifiers import StackedClassifier
from offerlens.models.examples import KEY, training_examples, with_inputs
from offerlens.models.regularized import RegularizedTrees
from offerlens.models.saved import UpsellModel, build_scored_table
from offerlens.models.trainers import BoostedTrees, Logistic, Trainer
from offerlens.models.validation import out_of_fold_scores
from offerlens.operators import comparison
from offerlens.operators.labels import filter_labelled, filter_unlabelled
from offerlens.operators.metrics import evaluate
from offerlens.operators.preprocessing import Scaler
from offerlens.plans.evaluation import warn_if_overfitting
from offerlens.plans.exploration import log_quality_problems, quality_report
from offerlens.plans.study import FEATURE_DEFINITIONS, TEST_SHARE, Study
from offerlens.sources.schemas import ACCOUNT, LABEL, RAW_TABLES
from offerlens.sources.stages import Stage
from offerlens.sources.tables import read_tables
from offerlens.sources.workspace import cached

log = logging.getLogger(__name__)

LOGISTIC = Logistic()
BOOSTED = BoostedTrees()


def upsell_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logistic: Logistic = LOGISTIC,
    boosted: BoostedTrees = BOOSTED,
    n_folds: int = 0,
) -> DataFrame:
    """Train and evaluate both models from the three raw tables and select the best one.

    Input checks, features, split, scaler, both models, scores and metrics are saved as stages.
    Rerunning with the same ``output_dir`` resumes after the last complete stage and rebuilds only
    the stages downstream of a changed input. A tie in test ROC-AUC goes to the simpler model.

    The output directory contains ``model_scores`` and ``model_catalog``, so it can be used as input to
    the evaluation and campaign jobs. If ``n_folds`` is non-zero, both models are also cross-validated,
    with the results written to ``logistic_folds`` and ``boosted_folds``.
    """
    study = Study(spark, data_dir, output_dir)
    trainers = {"logistic": logistic, "boosted": boosted}
    fit_tasks = [
        partial(study.model, name, trainer) for name, trainer in trainers.items()
    ]
    catalog = study.catalog(
        {name: trainer.family for name, trainer in trainers.items()}
    )
    report_tasks = [
        partial(_check_inputs, study),
        partial(study.store.write, "model_catalog", catalog),
    ]
    if n_folds:
        report_tasks += [
            partial(study.folds, name, trainer, n_folds)
            for name, trainer in trainers.items()
        ]
    models = run_concurrently(spark, fit_tasks + report_tasks)[: len(fit_tasks)]
    scores = study.scores("model_scores", dict(zip(trainers, models)))
    metrics = (
        study.store.stage("metrics", scores)
        .ensure(lambda: evaluate(scores.read()))
        .read()
    )
    warn_if_overfitting(metrics)

    best_model = comparison.compare_with_incumbent(metrics, *trainers).selectExpr(
        "max(best_model)"
    )
    auc_gaps = (
        comparison.compare_train_test(metrics)
        .select("model", "auc_gap")
        .withColumn("winner", best_model.scalar())
    )
    flag_columns = named(
        overfit=f"auc_gap > {literal(comparison.MAX_AUC_GAP)}",
        is_winner="model = winner",
    )
    columns = [
        "model",
        "split",
        "n_rows",
        "n_positive",
        "roc_auc",
        "avg_precision",
        "f1",
        "auc_gap",
    ]
    return study.store.write(
        "outcome", metrics.join(auc_gaps, "model").select(*columns, *flag_columns)
    )


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: Logistic = LOGISTIC,
) -> DataFrame:
    """Train the class-balanced logistic model and score the train and test sets.

    Writes ``logistic_model``, ``logistic_feature_ranking``, ``logistic_folds`` and ``logistic_scores``.
    """
    return _train_and_score(Study(spark, data_dir, output_dir), "logistic", trainer)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: BoostedTrees = BOOSTED,
) -> DataFrame:
    """Train the class-weighted boosted trees and score the train and test sets.

    Writes ``boosted_model``, ``boosted_feature_ranking``, ``boosted_folds`` and ``boosted_scores``.
    """
    return _train_and_score(Study(spark, data_dir, output_dir), "boosted", trainer)


def train_regularized_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: RegularizedTrees = RegularizedTrees(),
) -> DataFrame:
    """Train boosted trees with leaf penalties, minimum gain and minimum leaf weight, and return their nodes for audit.

    Features are left unscaled so that split thresholds are in the units of ``model_input``. Writes
    ``regularized_model``, ``regularized_feature_ranking``, ``regularized_scores`` and ``regularized_metrics``,
    and logs a warning if the gap between train and test ROC-AUC indicates overfitting.
    """
    study = Study(spark, data_dir, output_dir)
    split_df = study.unscaled_split
    features = study.feature_names
    stage = study.store.stage("regularized_model", study.features, TEST_SHARE, trainer)
    if not stage.is_current():
        fitted_classifier = trainer.fit(
            training_examples(
                split_df.filter("split = 'train'"), features, ACCOUNT, LABEL
            )
        )
        identity_scaler = Scaler(
            dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0)
        )
        UpsellModel(
            fitted_classifier, study.recipe, identity_scaler, asdict(trainer)
        ).save(stage)

    classifier = UpsellModel.load(stage).classifier
    study.store.write(
        "regularized_feature_ranking", classifier.rank_features(spark, features)
    )
    scores = study.store.write(
        "regularized_scores",
        build_scored_table({"regularized": classifier}, split_df, features),
    )
    metrics = study.store.write("regularized_metrics", evaluate(scores))
    log.info(
        "ROC-AUC of the regularized trees: %s",
        dict(metrics.select("split", "roc_auc").collect()),
    )
    warn_if_overfitting(metrics)
    return classifier.table(spark, features)


def stacked_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logistic: Logistic = LOGISTIC,
    boosted: BoostedTrees = BOOSTED,
    n_folds: int = 5,
) -> DataFrame:
    """Train a stacking ensemble on the two base models' out-of-fold scores and score every contract.

    Training rows contain the out-of-fold scores used to fit the meta-learner. Test and live contracts are scored
    by the ensemble reloaded from ``stacked_model``. The result is written to ``stacked_predictions``.
    """
    study = Study(spark, data_dir, output_dir)
    score_columns = StackedClassifier.MEMBER_SCORES
    oof_stage = study.store.stage(
        "out_of_fold_scores", study.split, logistic, boosted, n_folds
    )
    trainers = dict(zip(score_columns, (logistic, boosted)))
    fit_tasks = [
        partial(study.model, "logistic", logistic),
        partial(study.model, "boosted", boosted),
    ]
    oof_task = partial(
        oof_stage.ensure, lambda: out_of_fold_scores(trainers, study.examples, n_folds)
    )
    *base_models, _ = run_concurrently(spark, [*fit_tasks, oof_task])

    stage = study.store.stage("stacked_model", oof_stage, *base_models)
    if not stage.is_current():
        meta_learner = logistic.fit(
            training_examples(oof_stage.read(), score_columns, KEY, "label")
        )
        settings = {
            "logistic": asdict(logistic),
            "boosted": asdict(boosted),
            "n_folds": n_folds,
        }
        ensemble = StackedClassifier(*map(study.classifier, base_models), meta_learner)
        UpsellModel(ensemble, study.recipe, study.scaler, settings).save(stage)

    model = UpsellModel.load(stage)
    test_df = study.split.read().filter("split = 'test'")
    live_df = model.scaler.transform(
        filter_unlabelled(study.features.read(), LABEL)
    ).select("*", *named(split="'live'"))
    unseen_df = with_inputs(
        test_df.unionByName(live_df.select(*test_df.columns)), model.scaler.columns
    )
    scored = model.classifier.with_member_scores(unseen_df)
    scored = scored.select(
        ACCOUNT, "split", *named(fold="int(NULL)"), LABEL, *score_columns
    )
    train_df = oof_stage.read().select(
        *named(**{ACCOUNT: KEY, LABEL: "label"}, split="'train'"),
        "fold",
        *score_columns,
    )
    return study.store.write(
        "stacked_predictions", model.classifier.combine(scored.unionByName(train_df))
    )


def cross_validate_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: Logistic = LOGISTIC,
    n_folds: int = 5,
) -> DataFrame:
    """Return the logistic model's ROC-AUC per stratified training fold, with its mean and standard deviation."""
    fold_metrics = (
        Study(spark, data_dir, output_dir).folds("logistic", trainer, n_folds).read()
    )
    return fold_metrics.drop("avg_precision", "mean_ap", "std_ap")


def cross_validate_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: BoostedTrees = BOOSTED,
    n_folds: int = 5,
) -> DataFrame:
    """Return boosted-tree ROC-AUC and average precision per stratified fold, with means and standard deviations."""
    return Study(spark, data_dir, output_dir).folds("boosted", trainer, n_folds).read()


def tree_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: BoostedTrees = BOOSTED,
) -> DataFrame:
    """Rank features by their split gain importance in the boosted-tree model."""
    study = Study(spark, data_dir, output_dir)
    study.model("boosted", trainer)
    return study.store.read("boosted_feature_ranking")


def coefficient_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: Logistic = LOGISTIC,
) -> DataFrame:
    """Rank features by the standardised coefficients of a logistic model fitted on all labelled contracts."""
    study = Study(spark, data_dir, output_dir)
    labelled_df = filter_labelled(study.features.read(), LABEL)
    features = study.feature_names
    examples = training_examples(
        Scaler.fit(labelled_df, features).transform(labelled_df),
        features,
        ACCOUNT,
        LABEL,
    )
    return trainer.fit(examples).rank_features(spark, features)


def score_new_contracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: Trainer = LOGISTIC,
) -> DataFrame:
    """Predict the upsell probability of each unlabelled contract.

    The model is saved as ``scoring_model`` and reloaded for scoring. The result is written to ``predictions``.
    """
    study = Study(spark, data_dir, output_dir)
    model = UpsellModel.load(scoring_model(study, trainer))
    unlabelled_df = filter_unlabelled(study.table("contracts"), LABEL)
    return study.store.write(
        "predictions",
        model.predict(unlabelled_df, study.usage.read(), study.contacts.read()),
    )


def score_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: Logistic = LOGISTIC,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` features raising each unlabelled contract's ``scoring_model`` score, for campaign use."""
    study = Study(spark, data_dir, output_dir)
    model = UpsellModel.load(scoring_model(study, trainer))
    return model.reasons(
        filter_unlabelled(study.table("contracts"), LABEL),
        study.usage.read(),
        study.contacts.read(),
        k,
    )


def scoring_model(study: Study, trainer: Trainer = LOGISTIC) -> Stage:
    """Return the ``scoring_model`` stage, with the model and preprocessing fitted only on the full labelled set."""
    stage = study.store.stage(
        "scoring_model", *study.sources, FEATURE_DEFINITIONS, trainer
    )
    if not stage.is_current():
        joined, transformer = study.join_and_fit(
            filter_labelled(study.table("contracts"), LABEL)
        )
        with cached(
            transformer.transform(joined).select(ACCOUNT, LABEL, *transformer.features)
        ) as features_df:
            scaler = Scaler.fit(features_df, transformer.features)
            examples = training_examples(
                scaler.transform(features_df), transformer.features, ACCOUNT, LABEL
            )
        UpsellModel(trainer.fit(examples), transformer, scaler, asdict(trainer)).save(
            stage
        )
    return stage


def _train_and_score(study: Study, name: str, trainer: Trainer) -> DataFrame:
    def fit_and_score() -> Stage:
        return study.scores(f"{name}_scores", {name: study.model(name, trainer)})

    scores, _ = run_concurrently(
        study.spark, [fit_and_score, partial(study.folds, name, trainer)]
    )
    return scores.read().select(ACCOUNT, "split", *named(**{LABEL: "label"}), "score")


def _check_inputs(study: Study) -> None:
    stage = study.store.stage("input_checks", *map(study.fingerprint, RAW_TABLES))
    log_quality_problems(
        stage.ensure(
            lambda: quality_report(read_tables(study.spark, study.data_dir))
        ).read()
    )
