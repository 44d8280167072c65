"""Exploratory analysis jobs for the raw tables: profiles, distributions, correlations and data quality."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlens import presets
from offerlens.concurrency import run_concurrently
from offerlens.functions import inline, literal, named
from offerlens.operators import (
    correlation,
    distributions,
    histograms,
    labels,
    profiling,
    quality,
    segments,
    usage,
)
from offerlens.operators.comparison import TIE_DECIMALS
from offerlens.operators.distributions import (
    COLUMN_KEY,
    TABLE_COLUMN_KEY,
    compute_table_distributions,
)
from offerlens.operators.ordering import top_k
from offerlens.operators.reshaping import union_with_source, union_all
from offerlens.sources.schemas import (
    ACCOUNT,
    BILLING_MONTH,
    BRAND,
    CUSTOMER,
    LABEL,
    TOPIC,
)
from offerlens.sources.stages import StageStore
from offerlens.sources.tables import (
    create_local_table,
    read_scores,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

NUMERIC_COLUMNS = {
    "contracts": (
        "age",
        "contract_lifetime_days",
        "remaining_binding_days",
        "available_gb",
        "gross_mrc",
    ),
    "monthly_usage": ("has_used_roaming", "used_gb"),
    "interactions": ("n", "days_since_last"),
}
CATEGORICAL_COLUMNS = {
    "contracts": (
        LABEL,
        BRAND,
        "has_special_offer",
        "is_loyalty_customer",
        "available_gb",
    ),
    "monthly_usage": (BILLING_MONTH, "has_used_roaming"),
    "interactions": (TOPIC,),
}
SHARE_COLUMNS = {
    "contracts": (LABEL, BRAND, "has_special_offer", "is_loyalty_customer"),
    "monthly_usage": ("has_used_roaming",),
    "interactions": (TOPIC,),
}
ID_COLUMNS = {
    "contracts": (ACCOUNT, CUSTOMER),
    "monthly_usage": (ACCOUNT,),
    "interactions": (CUSTOMER,),
}
CORRELATED_COLUMNS = (*presets.CONTRACT_ATTRIBUTES, LABEL)

# Maps each join key in contracts to the table it joins to.
JOINED_ON = {ACCOUNT: "monthly_usage", CUSTOMER: "interactions"}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing count and exact distinct count of every column in the raw tables."""
    return union_with_source(
        {
            name: profiling.profile_columns(df)
            for name, df in read_tables(spark, data_dir).items()
        }
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts and customers per raw table to about 1%, without shuffling the keys."""
    tables = read_tables(spark, data_dir)

    def estimate_distinct_ids(table: str) -> DataFrame:
        estimates = {
            column: profiling.approx_distinct(tables[table], column)
            for column in ID_COLUMNS[table]
        }
        return union_with_source(estimates, "column_name")

    return union_with_source({table: estimate_distinct_ids(table) for table in tables})


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and frequency rank of each value in every categorical column."""
    return _compute_value_counts(read_tables(spark, data_dir), CATEGORICAL_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upsell class balance for all contracts and for each split of each stored model."""
    contract_balance = labels.compute_class_balance(
        read_table(spark, data_dir, "contracts"), LABEL
    )
    split_balance = labels.compute_class_balance(
        read_scores(spark, data_dir), "label", ["model", "split"]
    )
    return union_with_source(
        {
            "contracts": contract_balance.select(*named(model="''", split="''"), "*"),
            "model_scores": split_balance,
        }
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric attribute."""
    return _describe_distribution(
        compute_table_distributions(read_tables(spark, data_dir), NUMERIC_COLUMNS)
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of high-cardinality columns, for use when exact ones are too expensive."""
    monthly_usage = read_table(spark, data_dir, "monthly_usage")
    sources = {
        "gross_mrc": read_table(spark, data_dir, "contracts"),
        "used_gb": monthly_usage,
        "used_gb_avg": usage.usage_rollup(monthly_usage),
        "score": read_scores(spark, data_dir),
    }
    return union_with_source(
        {
            name: distributions.approx_quantiles(df, name)
            for name, df in sources.items()
        },
        "series",
    )


def attribute_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute equal-width histograms of the numeric contract attributes and monthly data usage."""
    columns = {"contracts": NUMERIC_COLUMNS["contracts"], "monthly_usage": ["used_gb"]}
    counts = compute_table_distributions(read_tables(spark, data_dir, columns), columns)
    return histograms.histogram(counts, COLUMN_KEY, bins, weight="n").withColumnRenamed(
        "n", "n_values"
    )


def contact_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of contact counts per customer and topic, with bin edges from 1 to 11."""
    counts = histograms.compute_histogram_with_edges(
        read_table(spark, data_dir, "interactions"), "n", range(1, 12)
    )
    return counts.withColumnRenamed("n", "n_rows")


def contact_recency_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram of days since the last contact per customer and topic."""
    counts = histograms.compute_column_histogram(
        read_table(spark, data_dir, "interactions"), "days_since_last", bins
    )
    return counts.withColumnRenamed("n", "n_rows")


def customer_contact_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of total contacts per customer."""
    counts = histograms.compute_key_total_histogram(
        read_table(spark, data_dir, "interactions"), CUSTOMER, "n", bins
    )
    return counts.withColumnRenamed("n", "n_customers")


def usage_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for monthly data usage: quartiles, whiskers and outlier counts."""
    return distributions.compute_box_stats(
        read_table(spark, data_dir, "monthly_usage"), "used_gb"
    )


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in each table's join keys and expected unique keys."""
    tables = read_tables(spark, data_dir)
    keys = {
        "contracts": {"account": [ACCOUNT], "customer": [CUSTOMER]},
        "monthly_usage": {
            "account_month": [ACCOUNT, BILLING_MONTH],
            "whole_row": tables["monthly_usage"].columns,
        },
        "interactions": {
            "customer_topic": [CUSTOMER, TOPIC],
            "whole_row": tables["interactions"].columns,
        },
    }

    def count_duplicate_keys(table: str) -> DataFrame:
        counts_by_key = {
            name: quality.count_duplicates(tables[table], columns)
            for name, columns in keys[table].items()
        }
        return union_with_source(counts_by_key, "key_name")

    return union_with_source({table: count_duplicate_keys(table) for table in keys})


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched join keys between contracts and the usage and interaction tables."""
    tables = read_tables(spark, data_dir)
    coverage_by_key = {
        key: quality.key_coverage(tables["contracts"], tables[right_table], key)
        for key, right_table in JOINED_ON.items()
    }
    unmatched_columns = named(only_in_contracts="only_left", only_in_other="only_right")
    return union_with_source(coverage_by_key, "key_name").select(
        "key_name", *unmatched_columns, "in_both"
    )


def domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass, fail or have missing values for each documented domain rule."""
    tables = read_tables(spark, data_dir)
    return union_with_source(
        {
            name: quality.check_domains(df, presets.DOMAIN_RULES[name])
            for name, df in tables.items()
        }
    )


def corr_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the contract attributes and label, with pairwise deletion of nulls."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "contracts"), CORRELATED_COLUMNS
    )


def corr_listwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the contract attributes and label, using complete rows only."""
    complete_df = correlation.drop_incomplete(
        read_table(spark, data_dir, "contracts"), CORRELATED_COLUMNS
    )
    return correlation.correlation_matrix(complete_df, CORRELATED_COLUMNS)


def exploration_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the raw tables in long format: row counts, nulls, distributions, label correlations and key checks.

    Stored as ``exploration_summary``. Duplicate and unmatched keys are logged but do not fail the job.
    """
    tables = read_tables(spark, data_dir)
    sections = run_concurrently(
        spark,
        [
            partial(quality_report, tables),
            partial(_build_size_and_label_report, tables),
            partial(_build_numeric_report, tables),
            lambda: _to_report_rows(
                _compute_value_counts(tables, SHARE_COLUMNS),
                {"share": "row_share"},
                item="item",
            ),
        ],
    )
    report = StageStore(spark, output_dir).write(
        "exploration_summary", union_all(sections).hint("rebalance")
    )
    log_quality_problems(report)
    return report


def exploration_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Report contract and customer counts, upsell rate, class imbalance and the top ``k`` label correlations.

    Stored as ``exploration_findings``, along with the supporting distributions and high-rate segments.
    """
    tables = read_tables(spark, data_dir)
    store = StageStore(spark, output_dir)
    segment_rates = segments.compute_segment_rates(
        tables["contracts"], LABEL, presets.SEGMENT_DIMENSIONS
    )
    numeric_counts = compute_table_distributions(tables, NUMERIC_COLUMNS)
    stage_builders = {
        "exploration_findings": partial(_build_findings, tables["contracts"], k),
        "numeric_distributions": partial(_describe_distribution, numeric_counts),
        "category_distributions": partial(
            _compute_value_counts, tables, CATEGORICAL_COLUMNS
        ),
        "histograms": partial(
            histograms.histogram, numeric_counts, TABLE_COLUMN_KEY, weight="n"
        ),
        "high_rate_segments": partial(
            segment_rates.where, f"lift > {literal(presets.TOP_SEGMENT_MIN_LIFT)}"
        ),
    }

    def write_stage(name: str) -> DataFrame:
        return store.write(name, stage_builders[name]())

    return run_concurrently(
        spark, [partial(write_stage, name) for name in stage_builders]
    )[0]


def quality_report(tables: Tables) -> DataFrame:
    """Build the report rows for join quality: counts of nulls and of distinct, duplicate and unmatched keys."""
    contracts = tables["contracts"]
    sections = [
        _to_report_rows(
            profiling.count_missing(contracts),
            {"nulls": "n_missing"},
            table="'contracts'",
        )
    ]
    for key, right_table in JOINED_ON.items():
        metric_specs = [
            ("contracts", "duplicates", "left_repeats"),
            ("contracts", "unmatched", "only_left"),
            (right_table, "unmatched", "only_right"),
            (right_table, "distinct", "only_right + in_both"),
        ]
        row_exprs = (
            _report_row_exprs(literal(table), literal(key), metric, value)
            for table, metric, value in metric_specs
        )
        sections.append(
            quality.key_coverage(contracts, tables[right_table], key).select(
                inline(row_exprs)
            )
        )
    return union_all(sections)


def log_quality_problems(report: DataFrame) -> None:
    """Log a warning for each problem in a stored :func:`quality_report` (at most one per column and check)."""
    problems = report.filter(
        "metric IN ('nulls', 'duplicates', 'unmatched') AND metric_value > 0"
    )
    for row in sorted(problems.collect()):
        log.warning(
            "%s.%s: %d %s",
            row.table_name,
            row.column_name,
            row.metric_value,
            row.metric,
        )


def _describe_distribution(counts: DataFrame) -> DataFrame:
    column_keys = [
        (table, column)
        for table, columns in NUMERIC_COLUMNS.items()
        for column in columns
    ]
    columns_df = create_local_table(
        counts.sparkSession, column_keys, dict.fromkeys(TABLE_COLUMN_KEY, "string")
    )
    stats = columns_df.join(
        distributions.describe(counts, TABLE_COLUMN_KEY), list(TABLE_COLUMN_KEY), "left"
    )
    return stats.fillna({"n_values": 0})


def _compute_value_counts(
    tables: Tables, columns: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    return profiling.value_counts(
        compute_table_distributions(tables, columns, "string"), TABLE_COLUMN_KEY
    )


def _build_size_and_label_report(tables: Tables) -> DataFrame:
    row_counts = union_with_source(
        {name: df.selectExpr("count(*) AS n") for name, df in tables.items()}
    )
    month_profile = profiling.profile_columns(
        tables["monthly_usage"].select(BILLING_MONTH)
    )
    label_correlations = correlation.target_correlations(
        tables["contracts"], CORRELATED_COLUMNS, LABEL
    )
    return union_all(
        [
            _to_report_rows(row_counts, {"rows": "n"}, column="''"),
            _to_report_rows(
                month_profile, {"distinct": "n_distinct"}, table="'monthly_usage'"
            ),
            _to_report_rows(
                label_correlations, {"label_corr": "correlation"}, table="'contracts'"
            ),
        ]
    )


def _build_numeric_report(tables: Tables) -> DataFrame:
    metrics = {name: f"{name}_value" for name in ("mean", "std", "min", "max")}
    stats = _describe_distribution(compute_table_distributions(tables, NUMERIC_COLUMNS))
    return _to_report_rows(
        stats, metrics | {name: name for name in distributions.QUARTILES}
    )


def _build_findings(contracts: DataFrame, k: int) -> DataFrame:
    counts = contracts.selectExpr(
        "count(*) AS contracts", f"count(DISTINCT {CUSTOMER}) AS customers"
    )
    balance = labels.compute_class_balance(contracts, LABEL).selectExpr(
        "base_rate AS upsell_rate", "imbalance"
    )
    summary = union_all(
        df.unpivot([], None, "finding", "finding_value") for df in (counts, balance)
    )
    label_correlations = correlation.target_correlations(
        contracts, presets.CONTRACT_ATTRIBUTES, LABEL
    ).dropna()
    top_correlations = top_k(
        label_correlations, k, [f"-round(correlation, {TIE_DECIMALS})", "column_name"]
    )
    return summary.selectExpr(
        "finding", "'' AS item", "finding_value", "int(NULL) AS place"
    ).union(
        top_correlations.selectExpr(
            "'top_correlation'", "column_name", "correlation", "place"
        )
    )


def _to_report_rows(
    df: DataFrame,
    metrics: Mapping[str, str],
    table: str = "table_name",
    column: str = "column_name",
    item: str = "''",
) -> DataFrame:
    """Unpivot each row into one report row per metric. ``table``, ``column`` and ``item`` are SQL expressions."""
    return df.select(
        inline(
            _report_row_exprs(table, column, metric, value, item)
            for metric, value in metrics.items()
        )
    )


def _report_row_exprs(
    table: str, column: str, metric: str, value: str, item: str = "''"
) -> dict[str, str]:
    key_exprs = {"table_name": table, "column_name": column}
    return key_exprs | {
        "metric": literal(metric),
        "item": item,
        "metric_value": f"double({value})",
    }
