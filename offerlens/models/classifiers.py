"""Fitted classifiers. All can score a DataFrame; the library's own models can also be saved."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, element_at, exp

from offerlens.functions import literal, named
from offerlens.models.examples import INPUTS, with_vector
from offerlens.models.trees import Ensemble, Tree
from offerlens.sources.files import FileStore
from offerlens.sources.shipping import ship_library
from offerlens.sources.tables import create_local_table

TOP_FEATURES = 15


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression model, scored with a native Spark SQL expression."""

    coefficients: list[float]
    intercept: float

    def with_score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add the positive-class probability, computed from the ``inputs`` column."""
        input_exprs = [f"{INPUTS}[{i}]" for i in range(len(self.coefficients))]
        return df.withColumn(score_col, F.expr(self.probability(input_exprs)))

    def probability(self, input_exprs: Sequence[str]) -> str:
        """Build a SQL expression for the positive-class probability from one expression per feature."""
        terms = [
            f"{literal(coef)} * ({expr})"
            for coef, expr in zip(self.coefficients, input_exprs, strict=True)
        ]
        return f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"

    def rank_features(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Rank features by absolute coefficient."""
        ranked_df = _rank_features(spark, features, self.coefficients, "coefficient")
        return ranked_df.select(
            "feature",
            "coefficient",
            *named(abs_coefficient="abs(coefficient)"),
            *ranked_df.columns[2:],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        FileStore(spark, path).create("model.json", json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearClassifier:
        """Load a saved model."""
        return cls(**json.loads(FileStore(spark, path).read_text("model.json")))


@dataclass(frozen=True)
class MllibClassifier:
    """Wrapper for any MLlib model that outputs class probabilities."""

    model: Model

    def with_score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add the positive-class probability, computed from the ``inputs`` column."""
        probability = element_at(vector_to_array("probability"), 2)
        return self.model.transform(with_vector(df)).select(
            *df.columns, probability.alias(score_col)
        )


@dataclass(frozen=True)
class MllibTreeClassifier(MllibClassifier):
    """Boosted trees in MLlib's format, as saved by earlier versions of this library."""

    model: GBTClassificationModel

    def rank_features(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Rank features by their share of the total split gain."""
        return _rank_features(
            spark,
            features,
            self.model.featureImportances.toArray().tolist(),
            "importance",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.model.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MllibTreeClassifier:
        """Load a saved model."""
        return cls(GBTClassificationModel.read().session(spark).load(path))


@dataclass(frozen=True)
class TreeClassifier:
    """A gradient-boosted tree classifier."""

    model: Ensemble

    def with_score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add the positive-class probability, computed from the ``inputs`` column."""
        return _with_tree_score(df, self.model, score_col)

    def with_margins(self, df: DataFrame, start: int, end: int) -> DataFrame:
        """Add a ``margins`` array with the cumulative margin after each tree from ``start + 1`` through ``end``."""
        ship_library(df.sparkSession)
        model = Ensemble(self.model.trees[:end])

        @arrow_udf("array<double>")
        def margins(inputs: pa.Array) -> pa.Array:
            values = np.column_stack(list(model.margins(inputs, start)))
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * values.shape[1], values.ravel()
            )

        return df.withColumn("margins", margins(INPUTS))

    def first_trees(self, spark: SparkSession, n_trees: int) -> TreeClassifier:
        """Return the model truncated to its first ``n_trees`` trees."""
        return TreeClassifier(Ensemble(self.model.trees[:n_trees]))

    def rank_features(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Rank features by their share of the total split gain."""
        gains = np.zeros(len(features))
        for tree in self.model.trees:
            np.add.at(
                gains, tree.features[tree.features >= 0], tree.gains[tree.features >= 0]
            )
        return _rank_features(
            spark, features, (gains / (gains.sum() or 1)).tolist(), "importance"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        trees = [
            {name: values.tolist() for name, values in vars(tree).items()}
            for tree in self.model.trees
        ]
        FileStore(spark, path).create(
            "model.json", json.dumps({"trees": trees}).encode()
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str
    ) -> TreeClassifier | MllibTreeClassifier:
        """Load a saved model, falling back to MLlib's format if there is no ``model.json``."""
        if not FileStore(spark, f"{path}/model.json").exists():
            return MllibTreeClassifier.load(spark, path)
        trees = json.loads(FileStore(spark, path).read_text("model.json"))["trees"]
        return cls(
            Ensemble(
                [
                    Tree(**{name: np.array(values) for name, values in tree.items()})
                    for tree in trees
                ]
            )
        )


@dataclass(frozen=True)
class NodeTableClassifier:
    """Boosted trees stored as a node table, with the statistics needed to audit each split and leaf value."""

    COLUMNS: ClassVar[dict[str, str]] = {
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
    } | dict.fromkeys(["cut", "grad_sum", "hess_sum", "gain", "leaf_value"], "double")

    nodes: list[Sequence]

    def with_score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add the positive-class probability, computed from the ``inputs`` column."""
        trees = defaultdict(
            partial(Tree.stump, max(node[1] for node in self.nodes).bit_length() - 1)
        )
        for tree_no, node, feature, threshold, *_, leaf_value in self.nodes:
            if feature is None:
                trees[tree_no].values[node] = leaf_value
            else:
                trees[tree_no].features[node], trees[tree_no].cuts[node] = (
                    feature,
                    threshold,
                )
        return _with_tree_score(df, Ensemble(list(trees.values())), score_col)

    def table(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return one row per node, with feature indices replaced by names."""
        rows = [
            (*node[:2], None if node[2] is None else features[node[2]], *node[3:])
            for node in self.nodes
        ]
        arrow_table = pa.table(dict(zip(self.COLUMNS, zip(*rows))))
        return spark.createDataFrame(
            arrow_table, ", ".join(map(" ".join, self.COLUMNS.items()))
        )

    def rank_features(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Rank features by their share of the total split gain."""
        gains = np.zeros(len(features))
        for _, _, feature, *_, gain, _ in self.nodes:
            if feature is not None:
                gains[feature] += gain
        return _rank_features(
            spark, features, (gains / (gains.sum() or 1)).tolist(), "importance"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        FileStore(spark, path).create("model.json", json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NodeTableClassifier:
        """Load a saved model."""
        return cls(**json.loads(FileStore(spark, path).read_text("model.json")))


@dataclass(frozen=True)
class StackedClassifier:
    """A stacking ensemble of logistic and boosted base models whose scores feed a logistic meta-model."""

    MEMBER_SCORES: ClassVar[tuple[str, str]] = ("logistic_score", "boosted_score")

    logistic: LinearClassifier
    boosted: TreeClassifier
    combiner: LinearClassifier

    def with_score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add the positive-class probability, computed from the ``inputs`` column."""
        return self.combine(self.with_member_scores(df), score_col).drop(
            *self.MEMBER_SCORES
        )

    def with_member_scores(self, df: DataFrame) -> DataFrame:
        """Add the base models' ``MEMBER_SCORES`` columns, computed from the ``inputs`` column."""
        return self.boosted.with_score(
            self.logistic.with_score(df, self.MEMBER_SCORES[0]), self.MEMBER_SCORES[1]
        )

    def combine(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add the meta-model's probability, computed from the ``MEMBER_SCORES`` columns."""
        return df.withColumn(
            score_col, F.expr(self.combiner.probability(self.MEMBER_SCORES))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all three models to a new directory."""
        for name, model in vars(self).items():
            model.save(spark, f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StackedClassifier:
        """Load a saved stacking ensemble."""
        model_classes = {
            "logistic": LinearClassifier,
            "boosted": TreeClassifier,
            "combiner": LinearClassifier,
        }
        return cls(
            **{
                name: model_cls.load(spark, f"{path}/{name}")
                for name, model_cls in model_classes.items()
            }
        )


Classifier = (
    LinearClassifier
    | TreeClassifier
    | MllibTreeClassifier
    | NodeTableClassifier
    | StackedClassifier
)


def _with_tree_score(df: DataFrame, model: Ensemble, score_col: str) -> DataFrame:
    ship_library(df.sparkSession)

    @arrow_udf("double")
    def margin(inputs: pa.Array) -> pa.Array:
        return pa.array(next(model.margins(inputs, len(model.trees) - 1)))

    return df.withColumn(score_col, 1 / (1 + exp(-margin(INPUTS))))


def _rank_features(
    spark: SparkSession,
    features: Sequence[str],
    values: Sequence[float],
    value_col: str,
) -> DataFrame:
    ranked = sorted(
        zip(features, values, strict=True), key=lambda pair: (-abs(pair[1]), pair[0])
    )
    rows = [
        (feature, value, rank, rank <= TOP_FEATURES)
        for rank, (feature, value) in enumerate(ranked, 1)
    ]
    return create_local_table(
        spark,
        rows,
        {
            "feature": "string",
            value_col: "double",
            "place": "int",
            f"in_top_{TOP_FEATURES}": "boolean",
        },
    )
