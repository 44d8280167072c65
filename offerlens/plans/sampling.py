"""Jobs that split, weight and sample contracts. Results are deterministic and independent of row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens import presets
from offerlens.functions import named
from offerlens.operators import labels, rules, sampling
from offerlens.operators.grouped_split import grouped_split
from offerlens.operators.sampling import SEED
from offerlens.sources.schemas import ACCOUNT, CUSTOMER, LABEL
from offerlens.sources.tables import read_table
from offerlens.sources.workspace import materialize


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    validation_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Split contracts into stratified train, validation and test sets of exact sizes.

    ``validation_share`` is a fraction of the contracts remaining after the test set is removed.
    """
    holdout_shares = {"test": test_share, "validation": validation_share}
    return sampling.stratified_split(
        _read_labels(spark, data_dir), ACCOUNT, LABEL, holdout_shares, seed
    )


def customer_grouped_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Split contracts into stratified train and test sets, grouped so that no customer appears in both."""
    contracts = read_table(spark, data_dir, "contracts").select(
        ACCOUNT, CUSTOMER, LABEL
    )
    return grouped_split(contracts, CUSTOMER, LABEL, test_share, seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign labelled contracts to shuffled, stratified cross-validation folds."""
    return sampling.stratified_folds(
        _read_labels(spark, data_dir), ACCOUNT, LABEL, n_folds, seed=seed
    )


def ordered_folds(spark: SparkSession, data_dir: str, n_folds: int = 3) -> DataFrame:
    """Assign stratified folds as contiguous ranges of account IDs, as used in hyperparameter tuning."""
    return sampling.stratified_folds(
        _read_labels(spark, data_dir), ACCOUNT, LABEL, n_folds, shuffle=False
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two training weights per labelled contract to correct for class imbalance."""
    return labels.with_class_weights(_read_labels(spark, data_dir), LABEL)


def sample_customers(
    spark: SparkSession, data_dir: str, share: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Sample an exact fraction of customers uniformly, regardless of their contract count."""
    customers = (
        read_table(spark, data_dir, "contracts")
        .groupBy(CUSTOMER)
        .agg(*named(n_contracts="count(*)"))
    )
    return sampling.sample_exact_fraction(materialize(customers), CUSTOMER, share, seed)


def calibrated_draw(
    spark: SparkSession,
    data_dir: str,
    target_rate: float = presets.BASE_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Draw contract outcomes with probability proportional to the rule score, calibrated to ``target_rate``."""
    scored = rules.with_rule_score(
        read_table(spark, data_dir, "contracts"), presets.PROPENSITY_RULES
    )
    return rules.draw_calibrated_outcomes(
        scored.select(ACCOUNT, "rule_score"), "rule_score", ACCOUNT, target_rate, seed
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contracts").select(ACCOUNT, LABEL)
