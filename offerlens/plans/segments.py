"""Jobs that analyse upsell rates by customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens import presets
from offerlens.functions import named
from offerlens.operators import contacts, rules, segments
from offerlens.sources.schemas import ACCOUNT, LABEL
from offerlens.sources.stages import StageStore
from offerlens.sources.tables import read_table


def segment_upsell_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the upsell rate overall and by age, tenure, binding, brand, allowance, offer and loyalty.

    Empty bands are included. The result is written to ``segment_upsell_rates``.
    """
    rates = segments.compute_segment_rates(
        read_table(spark, data_dir, "contracts"), LABEL, presets.SEGMENT_DIMENSIONS
    )
    return StageStore(spark, output_dir).write(
        "segment_upsell_rates", rates.drop("band_no", "lift")
    )


def standout_segments(
    spark: SparkSession, data_dir: str, min_lift: float = presets.TOP_SEGMENT_MIN_LIFT
) -> DataFrame:
    """Return the top segment for each of age, tenure, binding and brand, if its lift exceeds ``min_lift``."""
    rates = segments.compute_segment_rates(
        read_table(spark, data_dir, "contracts"), LABEL, presets.TOP_SEGMENT_DIMENSIONS
    )
    top_segments = segments.select_top_segments(rates, min_lift)
    return top_segments.select(
        "dimension", "segment", "n_contracts", "upsell_rate", "lift"
    )


def flag_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upsell rates with and without a special offer and loyalty membership, one column per flag."""
    flags = {
        "special_offer_rate": "has_special_offer",
        "loyalty_rate": "is_loyalty_customer",
    }
    return segments.compute_flag_rates(
        read_table(spark, data_dir, "contracts"), LABEL, flags
    )


def topic_upsell_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upsell rate and lift by service topic and contact recency."""
    rates = contacts.topic_rates(
        read_table(spark, data_dir, "contracts"),
        read_table(spark, data_dir, "interactions"),
    )
    return rates.drop("overall_rate")


def contract_bands_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's reporting bands and its binding, age and tenure flags."""
    flags = {name: interval.flag() for name, interval in presets.RANGE_FLAGS.items()}
    contracts = read_table(spark, data_dir, "contracts")
    return contracts.select(
        ACCOUNT, *named(**segments.segment_exprs(presets.BANDS), **flags)
    )


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each contract's upsell propensity using the six weighted business rules instead of a model."""
    scored = rules.with_rule_score(
        read_table(spark, data_dir, "contracts"), presets.PROPENSITY_RULES
    )
    return scored.select(ACCOUNT, "rule_score", "n_rules")
