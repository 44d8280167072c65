"""Feature engineering jobs that build the model input, end to end or as individual steps."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from offerlens import presets
from offerlens.functions import is_binary, is_in, literal, named
from offerlens.operators import contacts, encoding, usage
from offerlens.operators.comparison import TIE_DECIMALS
from offerlens.operators.correlation import feature_statistics
from offerlens.operators.distributions import compute_drift
from offerlens.operators.labels import ClassCounts, filter_labelled, filter_unlabelled
from offerlens.operators.preprocessing import ColumnStatistics, Scaler
from offerlens.plans.study import Study
from offerlens.sources.schemas import ACCOUNT, BRAND, CUSTOMER, LABEL, TOPIC
from offerlens.sources.stages import StageStore
from offerlens.sources.tables import read_table
from offerlens.sources.workspace import materialize


def model_input(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one row per contract with 35 non-null features from contracts, usage and contacts.

    Stored as ``model_input``, with the ordered feature names and the number of nulls imputed per feature.
    """
    return Study(spark, data_dir, output_dir).features.read()


def split_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the labelled model input 80/20, stratified by class, and standardise it with training set statistics.

    Stored as ``scaled_split``, with each split's size and positive rate; the statistics are in ``scaler``.
    """
    return Study(spark, data_dir, output_dir).split.read()


def feature_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 15
) -> DataFrame:
    """Compute each feature's mean and standard deviation, and rank the top ``k`` by absolute label correlation.

    Brand indicators get summary statistics but a null correlation. Stored as ``feature_analysis``.
    """
    pipeline = Study(spark, data_dir, output_dir)
    stats = feature_statistics(
        filter_labelled(pipeline.features.read(), LABEL), pipeline.feature_names, LABEL
    )
    label_corr = f"IF({is_in('feature', presets.BRANDS)}, NULL, label_corr)"
    rank = f"row_number() OVER (ORDER BY round(abs({label_corr}), {TIE_DECIMALS}) DESC NULLS LAST, feature)"
    analysis = stats.select(
        "feature",
        "mean_value",
        "std_value",
        "n_missing",
        *named(
            label_corr=label_corr,
            top_place=f"IF({label_corr} IS NOT NULL AND {rank} <= {k}, {rank}, NULL)",
        ),
    )
    return pipeline.store.write("feature_analysis", analysis)


def feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each feature's drift between the labelled contracts used for modelling and new, unlabelled ones."""
    pipeline = Study(spark, data_dir, output_dir)
    renames = {
        "column_name": "feature",
        "n_known": "n_labelled",
        "mean_known": "mean_labelled",
    }
    return compute_drift(
        pipeline.features.read(), pipeline.feature_names, is_binary(LABEL)
    ).withColumnsRenamed(renames)


def interaction_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate service contacts into eleven features per customer. Stored as ``interaction_features``."""
    return Study(spark, data_dir, output_dir).contacts.read()


def usage_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute row and reading counts and total and mean data usage per billed account. Stored as ``usage_rollup``."""
    return Study(spark, data_dir, output_dir).usage.read()


def attach_interactions(
    spark: SparkSession,
    data_dir: str,
    never_contacted_is_recent: bool = presets.NEVER_CONTACTED_IS_RECENT,
) -> DataFrame:
    """Join customer contact totals and recency flags to contracts, zero-filling customers with no contacts."""
    columns = [
        "total_interactions",
        "has_any_interaction",
        "days_since_last_contact",
        "recent_contact",
    ]
    features = contacts.contact_features(read_table(spark, data_dir, "interactions"))
    joined_df = contacts.attach_contacts(
        read_table(spark, data_dir, "contracts"), features
    )
    fill_exprs = contacts.zero_filled_contacts(
        columns, never_contacted_is_recent=never_contacted_is_recent
    )
    return joined_df.select(ACCOUNT, CUSTOMER, *named(**fill_exprs))


def attach_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's mean monthly data usage and its ratio to the data allowance."""
    return _read_contracts_with_usage(spark, data_dir).select(
        ACCOUNT, "n_readings", "used_gb_avg", "usage_to_available_ratio"
    )


def quantile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-value and low-usage contracts, using exact quartiles over all contracts as thresholds."""
    contracts = materialize(
        _read_contracts_with_usage(spark, data_dir).select(
            ACCOUNT, "gross_mrc", "used_gb_avg"
        )
    )
    stats = ColumnStatistics.fit(contracts, flags=presets.QUANTILE_FLAGS)
    thresholds = {
        "charge_cut": stats.flags["is_high_value"].cut,
        "usage_cut": stats.flags["is_low_usage"].cut,
    }
    threshold_exprs = {
        name: f"double({literal(threshold)})" for name, threshold in thresholds.items()
    }
    return contracts.select(ACCOUNT, *named(**threshold_exprs, **stats.expressions()))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing contract attributes with the column median, or with 0 for the data allowance."""
    contracts = read_table(spark, data_dir, "contracts")
    stats = ColumnStatistics.fit(
        contracts, presets.CONTRACT_ATTRIBUTES, presets.FIXED_FILL_VALUES
    )
    return contracts.select(
        ACCOUNT, *named(**stats.expressions(), n_filled=stats.n_filled())
    )


def brand_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each contract's brand in sparse form over all observed brands, dropping the first."""
    contracts = read_table(spark, data_dir, "contracts")
    brand_index = materialize(encoding.index_categories(contracts, BRAND))
    encoded_df = encoding.sparse_one_hot(contracts, BRAND, brand_index, "brand_")
    return encoded_df.select(ACCOUNT, "n_indicators", "indicator_no", "indicator_name")


def topic_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot contact counts by topic into an array per customer. The ``topic_list`` stage maps indices to topics."""
    interactions = read_table(spark, data_dir, "interactions").dropna(
        subset=[CUSTOMER, TOPIC]
    )
    topic_index = StageStore(spark, output_dir).write(
        "topic_list", encoding.index_categories(interactions, TOPIC)
    )
    return encoding.pivot_totals(
        interactions, CUSTOMER, TOPIC, "n", topic_index
    ).select(
        CUSTOMER,
        *named(
            topic_counts="totals",
            interaction_diversity="size(filter(totals, n -> n > 0))",
        ),
    )


def frozen_feature_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, flag and scale unlabelled contracts using statistics fitted on labelled contracts only.

    The statistics are saved to ``frozen_statistics`` and reloaded before they are applied.
    """
    scaled_aliases = {
        "z_age": "age",
        "z_gross_mrc": "gross_mrc",
        "z_usage": "used_gb_avg",
        "z_available_gb": "available_gb",
    }
    columns = list(scaled_aliases.values())
    contracts = materialize(
        _read_contracts_with_usage(spark, data_dir).select(ACCOUNT, LABEL, *columns)
    )
    if not ClassCounts.count(contracts, LABEL).total:
        raise ValueError("there are no labelled contracts to fit the statistics on")

    labelled_df = filter_labelled(contracts, LABEL)
    stats = ColumnStatistics.fit(
        labelled_df, columns, presets.FIXED_FILL_VALUES, presets.QUANTILE_FLAGS
    )
    stage = StageStore(spark, output_dir).stage("frozen_statistics")
    stage.save(
        statistics=asdict(stats),
        scaler=asdict(Scaler.fit(stats.transform(labelled_df), columns)),
    )

    metadata = stage.details()
    imputed_df = ColumnStatistics.from_record(metadata["statistics"]).transform(
        filter_unlabelled(contracts, LABEL)
    )
    return (
        Scaler(**metadata["scaler"])
        .transform(imputed_df)
        .select(ACCOUNT, *named(**scaled_aliases), *presets.QUANTILE_FLAGS)
    )


def _read_contracts_with_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    rollup = usage.usage_rollup(read_table(spark, data_dir, "monthly_usage"))
    return usage.attach_usage(read_table(spark, data_dir, "contracts"), rollup)
