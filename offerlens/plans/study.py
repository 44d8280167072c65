"""Pipeline stages shared by the modelling jobs, from the raw tables to saved models and scores.

Each stage records its dependencies: source files, upstream stages and settings. Jobs that share
an output directory therefore reuse every stage that is complete and up to date, and rebuild only
the stages downstream of a change.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from offerlens import presets
from offerlens.concurrency import run_concurrently, locked_cached_property
from offerlens.functions import named
from offerlens.models.classifiers import Classifier
from offerlens.models.examples import enable_fit_cache, training_examples
from offerlens.models.saved import UpsellModel, build_scored_table
from offerlens.models.stopping import hold_out
from offerlens.models.trainers import Trainer
from offerlens.models.validation import fold_report
from offerlens.operators.contacts import contact_features
from offerlens.operators.features import FeatureRecipe, join_sources
from offerlens.operators.labels import compute_class_balance
from offerlens.operators.preprocessing import Scaler
from offerlens.operators.sampling import SEED, stratified_split
from offerlens.operators.usage import usage_rollup
from offerlens.sources.schemas import ACCOUNT, LABEL, SCHEMAS
from offerlens.sources.stages import Stage, StageStore
from offerlens.sources.tables import (
    create_local_table,
    read_table,
    compute_table_fingerprint,
)

log = logging.getLogger(__name__)

TEST_SHARE = 0.2

# Features are rebuilt when one of these definitions changes.
FEATURE_DEFINITIONS = (
    presets.CONTRACT_ATTRIBUTES,
    presets.RANGE_FLAGS,
    presets.QUANTILE_FLAGS,
    presets.FIXED_FILL_VALUES,
    presets.BRANDS,
    presets.NEVER_CONTACTED_IS_RECENT,
)


class Study:
    """Pipeline for one input and output directory. Missing or stale stages and dependencies are built on access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.store = StageStore(spark, output_dir)
        self._fingerprints: dict[str, str] = {}
        self._classifiers: dict[str, Classifier] = {}

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    def fingerprint(self, name: str) -> str:
        """Return the fingerprint of a source table's files, cached on first access."""
        if name not in self._fingerprints:
            self._fingerprints[name] = compute_table_fingerprint(
                self.spark, self.data_dir, name
            )
        return self._fingerprints[name]

    @locked_cached_property
    def usage(self) -> Stage:
        """The ``usage_rollup`` stage: data usage aggregated per account."""
        stage = self.store.stage("usage_rollup", self.fingerprint("monthly_usage"))
        return stage.ensure(lambda: usage_rollup(self.table("monthly_usage")))

    @locked_cached_property
    def contacts(self) -> Stage:
        """The ``interaction_features`` stage: contact features per customer."""
        inputs = self.fingerprint("interactions"), presets.TOPICS, presets.RECENT_DAYS
        stage = self.store.stage("interaction_features", *inputs)
        return stage.ensure(lambda: contact_features(self.table("interactions")))

    @locked_cached_property
    def sources(self) -> list:
        """The feature inputs, resolved concurrently: the contracts fingerprint and the usage and contact stages."""
        fingerprint_contracts = partial(self.fingerprint, "contracts")
        return run_concurrently(
            self.spark,
            [fingerprint_contracts, lambda: self.usage, lambda: self.contacts],
        )

    def join_and_fit(self, contracts: DataFrame) -> tuple[DataFrame, FeatureRecipe]:
        """Join usage and contact features to ``contracts`` and fit a feature transformer on those contracts only."""
        _, usage, contacts = self.sources
        rollup = usage.read()
        join = partial(join_sources, contracts, rollup, contacts.read())
        joined, transformer = run_concurrently(
            self.spark, [join, partial(FeatureRecipe.fit, contracts, rollup)]
        )
        return joined, transformer

    @locked_cached_property
    def features(self) -> Stage:
        """The ``model_input`` stage: the feature table, feature order, fitted transformer and imputation counts."""
        stage = self.store.stage("model_input", *self.sources, FEATURE_DEFINITIONS)
        if not stage.is_current():
            joined, transformer = self.join_and_fit(self.table("contracts"))
            # Count nulls during the write to avoid recomputing the joins.
            null_counts = Observation()
            features_df = transformer.transform(
                joined.observe(null_counts, *named(**transformer.gap_counts(joined)))
            )
            stage.write(
                features_df,
                lambda: {
                    "features": transformer.features,
                    "recipe": asdict(transformer),
                    "n_filled": null_counts.get,
                },
            )
            log.info(
                "nulls filled per feature: %s",
                {name: n for name, n in null_counts.get.items() if n},
            )
        return stage

    @locked_cached_property
    def feature_names(self) -> list[str]:
        """Feature names in the input order used by every model."""
        return self.features.details()["features"]

    @locked_cached_property
    def recipe(self) -> FeatureRecipe:
        """The fitted feature transformer, loaded from the stage metadata."""
        return FeatureRecipe.from_record(self.features.details()["recipe"])

    @locked_cached_property
    def unscaled_split(self) -> DataFrame:
        """The labelled rows of the model input with a ``split`` column, before scaling."""
        return stratified_split(
            self.features.read(), ACCOUNT, LABEL, {"test": TEST_SHARE}, SEED
        )

    @locked_cached_property
    def split(self) -> Stage:
        """The ``scaled_split`` stage: labelled rows, split and standardised with the train statistics in ``scaler``."""
        inputs = self.features, TEST_SHARE, SEED
        stage = self.store.stage("scaled_split", *inputs)
        scaler_stage = self.store.stage("scaler", *inputs)
        if not (stage.is_current() and scaler_stage.is_current()):
            split_df = self.unscaled_split
            scaler, class_balance = run_concurrently(
                self.spark,
                [
                    partial(
                        Scaler.fit,
                        split_df.filter("split = 'train'"),
                        self.feature_names,
                    ),
                    compute_class_balance(split_df, LABEL, ["split"]).collect,
                ],
            )
            stats = {
                r.split: {
                    "n_rows": r.n_positive + r.n_negative,
                    "positive_rate": r.base_rate,
                }
                for r in class_balance
            }
            log.info("size and positive rate per split: %s", stats)
            scaler_stage.save(**asdict(scaler))
            stage.write(
                scaler.transform(
                    split_df.select(ACCOUNT, "split", LABEL, *self.feature_names)
                ),
                lambda: stats,
            )
        return stage

    @property
    def scaler(self) -> Scaler:
        """The scaler fitted on the training set, as last saved by :attr:`split`."""
        return Scaler(**self.store.stage("scaler").details())

    @locked_cached_property
    def examples(self) -> DataFrame:
        """Training examples, with counts and bins cached across fits. Test rows are excluded."""
        train_df = self.split.read().filter("split = 'train'")
        return enable_fit_cache(
            training_examples(train_df, self.feature_names, ACCOUNT, LABEL)
        )

    @locked_cached_property
    def hold_out(self) -> tuple[DataFrame, DataFrame]:
        """The examples split into a training set and a stratified 20% validation set for early stopping."""
        train_df, validation_df = hold_out(self.examples)
        return enable_fit_cache(train_df), validation_df

    def model(self, name: str, trainer: Trainer) -> Stage:
        """Build ``<name>_model`` and ``<name>_feature_ranking`` by fitting ``trainer`` on the full training set."""
        return self.custom_model(
            name, [trainer], lambda: (trainer.fit(self.examples), asdict(trainer))
        )

    def custom_model(
        self, name: str, inputs: list, fit: Callable[[], tuple[Classifier, dict]]
    ) -> Stage:
        """Build the same stages as :meth:`model` from a callable that returns a classifier and its settings."""
        stage = self.store.stage(f"{name}_model", self.split, *inputs)
        if not stage.is_current():
            self._classifiers[stage.path], settings = fit()
            UpsellModel(
                self.classifier(stage), self.recipe, self.scaler, settings
            ).save(stage)
        ranking_stage = self.store.stage(f"{name}_feature_ranking", stage)
        ranking_stage.ensure(
            lambda: self.classifier(stage).rank_features(self.spark, self.feature_names)
        )
        return stage

    def folds(self, name: str, trainer: Trainer, n_folds: int = 5) -> Stage:
        """Return the ``<name>_folds`` stage: stratified cross-validation metrics on the training set."""
        stage = self.store.stage(f"{name}_folds", self.split, trainer, n_folds)
        return stage.ensure(lambda: fold_report(trainer, self.examples, n_folds))

    def scores(self, name: str, models: Mapping[str, Stage]) -> Stage:
        """Return a stage with each model's train and test scores, using the ``model_scores`` schema."""

        def build_scores() -> DataFrame:
            classifiers = {
                model_name: self.classifier(stage)
                for model_name, stage in models.items()
            }
            return build_scored_table(
                classifiers, self.split.read(), self.feature_names
            )

        return self.store.stage(name, self.split, *models, *models.values()).ensure(
            build_scores
        )

    def catalog(self, families: Mapping[str, str]) -> DataFrame:
        """Build a ``model_catalog`` DataFrame listing the models and their families in the given order."""
        rows = [
            (model, family, position, None)
            for position, (model, family) in enumerate(families.items(), 1)
        ]
        return create_local_table(self.spark, rows, SCHEMAS["model_catalog"])

    def classifier(self, model_stage: Stage) -> Classifier:
        """Return a saved model's classifier, loading it only if it is not already cached."""
        if model_stage.path not in self._classifiers:
            self._classifiers[model_stage.path] = UpsellModel.load(
                model_stage
            ).classifier
        return self._classifiers[model_stage.path]
