"""Trainers for each model family. A trainer holds hyperparameters and fits a model to ``training_examples``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offerlens.functions import literal, named
from offerlens.models.boosted import BoostedTrees
from offerlens.models.classifiers import LinearClassifier, MllibClassifier
from offerlens.models.examples import INPUTS, class_sizes, with_vector
from offerlens.models.newton import minimize_log_loss
from offerlens.models.regularized import RegularizedTrees
from offerlens.operators.labels import ClassCounts
from offerlens.operators.sampling import SEED


@dataclass(frozen=True)
class Logistic:
    """Class-balanced logistic regression for standardized features.

    Minimizes ``loss_weight`` times the total weighted log-loss plus half the sum of squared
    coefficients; the intercept is not regularized. Several features are nearly collinear, so L-BFGS
    needs about 200 passes over the data where Newton's method needs fewer than ten. Falls back to
    L-BFGS only if Newton's method does not converge within ``max_newton_steps``.
    """

    family: ClassVar[str] = "linear"

    loss_weight: float = 1.0
    max_newton_steps: int = 25
    max_iterations: int = 1000

    def for_classes(self, counts: ClassCounts) -> Logistic:
        """Return this trainer unchanged, since each fold's fit computes its own class weights."""
        return self

    def fit(self, examples: DataFrame) -> LinearClassifier:
        """Fit the model to convergence."""
        counts = class_sizes(examples).require_both()
        weight = (
            f"{literal(float(self.loss_weight))} * {counts.balanced_weight('label')}"
        )
        weighted_df = examples.select(
            INPUTS, *named(label="double(label)", weight=weight)
        )
        return self._fit_by_newton(weighted_df) or self._fit_by_lbfgs(
            weighted_df, self.loss_weight * counts.total
        )

    def _fit_by_newton(self, weighted_df: DataFrame) -> LinearClassifier | None:
        """Fit with Newton's method, or return None if it does not converge."""
        params = minimize_log_loss(weighted_df, self.max_newton_steps)
        return (
            None
            if params is None
            else LinearClassifier(params[:-1].tolist(), float(params[-1]))
        )

    def _fit_by_lbfgs(
        self, weighted_df: DataFrame, total_weight: float
    ) -> LinearClassifier:
        """Fit with L-BFGS. MLlib divides the loss by the total weight, so the penalty is scaled to match."""
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / total_weight,
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-11,
        ).fit(with_vector(weighted_df))
        return LinearClassifier(model.coefficients.toArray().tolist(), model.intercept)


@dataclass(frozen=True)
class MllibEstimatorAdapter:
    """Adapter for cross-validating any MLlib classifier on the same folds as the two built-in model families."""

    estimator: Estimator

    def for_classes(self, counts: ClassCounts) -> MllibEstimatorAdapter:
        """Return this trainer unchanged, since each fold's fit computes its own class weights."""
        return self

    def fit(self, examples: DataFrame) -> MllibClassifier:
        """Fit the estimator. Set ``weightCol="weight"`` on it to use balanced class weights."""
        weight = (
            ClassCounts.count(examples, "label").require_both().balanced_weight("label")
        )
        return MllibClassifier(
            self.estimator.copy().fit(
                with_vector(examples).withColumn("weight", expr(weight))
            )
        )


Trainer = Logistic | BoostedTrees | RegularizedTrees
