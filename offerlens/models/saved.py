"""Persistence and scoring for a trained model and its fitted preprocessing steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame

from offerlens.functions import array, inline, literal, named, quote
from offerlens.models.classifiers import Classifier, LinearClassifier
from offerlens.models.examples import INPUTS, with_inputs
from offerlens.operators.features import FeatureRecipe, join_sources
from offerlens.operators.metrics import predicted_class_expr
from offerlens.operators.preprocessing import Scaler
from offerlens.operators.reshaping import column_name_expr
from offerlens.sources.schemas import ACCOUNT, CUSTOMER, LABEL
from offerlens.sources.stages import Stage

_CLASSIFIERS = {cls.__name__: cls for cls in get_args(Classifier)}


class ModelNotFoundError(LookupError):
    """No model has been saved under the given name."""


@dataclass(frozen=True)
class UpsellModel:
    """A classifier bundled with its fitted percentiles, medians, category lists, scaler, feature order and settings."""

    classifier: Classifier
    recipe: FeatureRecipe
    scaler: Scaler
    settings: dict

    def save(self, stage: Stage) -> None:
        """Save all components in one commit, so a classifier is never loaded with another model's scaler."""
        stage.save(
            partial(self.classifier.save, stage.spark),
            classifier=type(self.classifier).__name__,
            features=self.scaler.columns,
            recipe=asdict(self.recipe),
            scaler=asdict(self.scaler),
            settings=self.settings,
        )

    @classmethod
    def load(cls, stage: Stage) -> UpsellModel:
        """Load a saved model."""
        head = stage.head()
        if head is None or "classifier" not in head.details:
            raise ModelNotFoundError(f"no model has been saved at {stage.path}")
        metadata = head.details
        classifier = _CLASSIFIERS[metadata["classifier"]].load(
            stage.spark, f"{stage.path}/{head.folders[0]}"
        )
        return cls(
            classifier,
            FeatureRecipe.from_record(metadata["recipe"]),
            Scaler(**metadata["scaler"]),
            metadata["settings"],
        )

    def predict(
        self, contracts: DataFrame, usage_rollup: DataFrame, contact_features: DataFrame
    ) -> DataFrame:
        """Return account and customer IDs, ``score`` and ``predicted`` for raw contracts, without refitting."""
        features = self.recipe.transform(
            join_sources(contracts, usage_rollup, contact_features)
        )
        scored = self.classifier.with_score(
            with_inputs(self.scaler.transform(features), self.scaler.columns)
        )
        return scored.select(
            ACCOUNT, CUSTOMER, "score", *named(predicted=predicted_class_expr())
        )

    def reasons(
        self,
        contracts: DataFrame,
        usage_rollup: DataFrame,
        contact_features: DataFrame,
        k: int,
    ) -> DataFrame:
        """Return the top ``k`` features by log-odds contribution for each raw contract.

        Only logistic models are supported. Ties are broken by feature name.
        """
        if not isinstance(self.classifier, LinearClassifier):
            raise TypeError(
                "only the score of a logistic model is a sum of feature contributions"
            )
        features = self.recipe.transform(
            join_sources(contracts, usage_rollup, contact_features)
        )
        columns = self.scaler.columns
        weights = array(map(literal, self.classifier.coefficients))
        df = features.select(
            ACCOUNT,
            *columns,
            *named(unscaled=array(f"double({quote(name)})" for name in columns)),
        )
        scored = self.classifier.with_score(
            with_inputs(self.scaler.transform(df), columns)
        )
        sort_key = f"struct(-({weights}[i] * z) AS cost, {column_name_expr('i', columns)} AS feature, i AS i)"
        top_k = f"slice(sort_array(transform({INPUTS}, (z, i) -> {sort_key})), 1, {k})"
        return scored.selectExpr(
            ACCOUNT, "unscaled", INPUTS, "score", f"posexplode({top_k}) AS (rank, best)"
        ).select(
            ACCOUNT,
            *named(
                place="rank + 1",
                feature="best.feature",
                feature_value="unscaled[best.i]",
                z_value=f"{INPUTS}[best.i]",
                coefficient=f"{weights}[best.i]",
                contribution="-best.cost",
            ),
            "score",
        )


def build_scored_table(
    classifiers: Mapping[str, Classifier], scaled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Score split and scaled rows with multiple models in one pass, using the ``model_scores`` output schema."""
    df = with_inputs(scaled_df, features).drop(*features)
    for i, classifier in enumerate(classifiers.values()):
        df = classifier.with_score(df, f"score_{i}")
    model_scores = inline(
        {"model": literal(name), "score": f"score_{i}"}
        for i, name in enumerate(classifiers)
    )
    return df.select(
        ACCOUNT,
        "split",
        *named(label=LABEL, scored_at="localtimestamp()"),
        model_scores,
    )
