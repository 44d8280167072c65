"""Feature engineering: one row per contract with non-null features from contracts, usage and contacts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from offerlens import presets
from offerlens.functions import Interval, named
from offerlens.operators.contacts import (
    attach_contacts,
    contact_aggregates,
    zero_filled_contacts,
)
from offerlens.operators.encoding import one_hot_exprs
from offerlens.operators.preprocessing import ColumnStatistics
from offerlens.operators.reshaping import missing_to_null_exprs
from offerlens.operators.usage import attach_usage
from offerlens.sources.schemas import ACCOUNT, BRAND, CUSTOMER, LABEL

# Columns kept alongside the features but never used as model inputs.
PASSTHROUGH_COLUMNS = (ACCOUNT, CUSTOMER, BRAND, LABEL)


def join_sources(
    contracts: DataFrame, usage_rollup: DataFrame, contact_features: DataFrame
) -> DataFrame:
    """Join usage and contact aggregates onto every contract, without imputing missing values."""
    return attach_usage(attach_contacts(contracts, contact_features), usage_rollup)


@dataclass(frozen=True)
class FeatureRecipe:
    """Transforms the output of :func:`join_sources` into features, row by row, using fitted statistics."""

    statistics: ColumnStatistics
    topics: dict[str, str] = field(default_factory=presets.TOPICS.copy)
    brands: dict[str, str] = field(default_factory=presets.BRANDS.copy)
    range_flags: dict[str, Interval] = field(default_factory=presets.RANGE_FLAGS.copy)
    recent_days: int = presets.RECENT_DAYS
    never_contacted_is_recent: bool = presets.NEVER_CONTACTED_IS_RECENT

    @classmethod
    def fit(cls, contracts: DataFrame, usage_rollup: DataFrame) -> FeatureRecipe:
        """Fit medians and percentiles on the given contracts and their accounts' usage.

        Each statistic depends on a single column, so the inputs are unioned; only account IDs need to be joined.
        """
        usage = usage_rollup.join(contracts, ACCOUNT, "left_semi").select("used_gb_avg")
        numeric_df = contracts.select(*presets.CONTRACT_ATTRIBUTES).unionByName(
            usage, allowMissingColumns=True
        )
        return cls(
            ColumnStatistics.fit(
                numeric_df,
                numeric_df.columns,
                presets.FIXED_FILL_VALUES,
                presets.QUANTILE_FLAGS,
            )
        )

    @classmethod
    def from_record(cls, record: Mapping) -> FeatureRecipe:
        """Deserialize a transformer from the output of ``dataclasses.asdict``."""
        nested_fields = {
            "statistics": ColumnStatistics.from_record(record["statistics"]),
            "range_flags": {
                name: Interval(**interval)
                for name, interval in record["range_flags"].items()
            },
        }
        return cls(**{**record, **nested_fields})

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return list(self.expressions())

    def expressions(self) -> dict[str, str]:
        """Return each feature as an expression over the raw columns, so flags do not read imputed columns."""
        fitted_exprs = self.statistics.expressions()
        return {
            **{name: fitted_exprs[name] for name in self.statistics.fills},
            **zero_filled_contacts(
                contact_aggregates(self.topics),
                self.recent_days,
                self.never_contacted_is_recent,
            ),
            "usage_to_available_ratio": "usage_to_available_ratio",
            **{name: interval.flag() for name, interval in self.range_flags.items()},
            **{name: fitted_exprs[name] for name in self.statistics.flags},
            **one_hot_exprs(BRAND, self.brands),
        }

    def gap_counts(self, joined: DataFrame) -> dict[str, str]:
        """Return an aggregate per feature that counts the missing values to impute; 0 for derived features."""
        value_exprs = missing_to_null_exprs(joined)
        return {
            name: (
                f"count_if({value_exprs[name]} IS NULL)"
                if name in value_exprs
                else "0L"
            )
            for name in self.features
        }

    def transform(self, joined: DataFrame) -> DataFrame:
        """Select the account and customer IDs, raw brand, label and features in a single projection."""
        return joined.select(*PASSTHROUGH_COLUMNS, *named(**self.expressions()))
