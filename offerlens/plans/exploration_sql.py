"""DuckDB SQL equivalents of the exploration jobs."""

from offerlens.plans.shared_sql import (
    ATTRIBUTES,
    CLEAN_CONTRACTS,
    CLEAN_USAGE,
    unpivot_sql,
    equal_width_histogram_sql,
    pearson_sql,
)
from offerlens.sources.schemas import SCHEMAS

_SOURCES = {
    "contracts": CLEAN_CONTRACTS,
    "monthly_usage": CLEAN_USAGE,
    "interactions": "interactions",
}
_CORRELATION_COLUMNS = [*ATTRIBUTES.split(", "), "has_done_upselling"]


def _unpivot_tables_sql(data_type: str, **columns_by_table: str) -> str:
    return f"({' UNION ALL '.join(unpivot_sql(table, _SOURCES[table], columns, data_type) for table, columns in columns_by_table.items())})"


_NUMERIC_VALUES = _unpivot_tables_sql(
    "DOUBLE",
    contracts="age, contract_lifetime_days, remaining_binding_days, available_gb, gross_mrc",
    monthly_usage="has_used_roaming, used_gb",
    interactions="n, days_since_last",
)
_CATEGORICAL_VALUES = _unpivot_tables_sql(
    "VARCHAR",
    contracts="has_done_upselling, smartphone_brand, has_special_offer, is_loyalty_customer, available_gb",
    monthly_usage="billed_period_month_d, has_used_roaming",
    interactions="type_subtype",
)

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type.removesuffix("_ntz")}' AS data_type,
               count(*) AS n_rows, {len(SCHEMAS[table])} AS n_columns, count(*) - count({column}) AS n_missing,
               count(DISTINCT {column}) AS n_distinct FROM {source}"""
    for table, source in _SOURCES.items()
    for column, data_type in SCHEMAS[table].items()
)

EXACT_ID_COUNTS = f"""
    SELECT table_name, column_name, n_rows - n_missing AS n_values, n_distinct
    FROM ({TABLE_PROFILE}) WHERE column_name IN ('rating_account_id', 'customer_id')"""

SKETCHED_VALUES = """
    FROM (SELECT 'gross_mrc' AS series, gross_mrc AS x FROM contracts
          UNION ALL SELECT 'used_gb', used_gb FROM monthly_usage
          UNION ALL SELECT 'used_gb_avg', avg(used_gb) FILTER (isfinite(used_gb)) FROM monthly_usage
                    GROUP BY rating_account_id
          UNION ALL SELECT 'score', score FROM model_scores)
    WHERE isfinite(x)"""

VALUE_COUNTS = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY table_name, column_name) AS row_share,
           row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, item) AS place
    FROM (SELECT table_name, column_name, x AS item, count(*) AS n_rows
          FROM {_CATEGORICAL_VALUES} WHERE x IS NOT NULL GROUP BY ALL)"""

CLASS_BALANCE = """
    WITH counts AS (
        SELECT 'contracts' AS table_name, '' AS model, '' AS split, count(*) AS n,
               count(*) FILTER (has_done_upselling = 1) AS n_positive,
               count(*) FILTER (has_done_upselling = 0) AS n_negative
        FROM contracts
        UNION ALL
        SELECT 'model_scores', model, split, count(*), count(*) FILTER (label = 1), count(*) FILTER (label = 0)
        FROM model_scores GROUP BY model, split)
    SELECT * EXCLUDE (n), n - n_positive - n_negative AS n_unlabelled,
           n_positive / nullif(n_positive + n_negative, 0) AS base_rate, n_negative / nullif(n_positive, 0) AS imbalance
    FROM counts"""

DESCRIBE_NUMERIC = f"""
    SELECT table_name, column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (VALUES ('contracts', 'age'), ('contracts', 'contract_lifetime_days'), ('contracts', 'remaining_binding_days'),
                 ('contracts', 'available_gb'), ('contracts', 'gross_mrc'), ('monthly_usage', 'has_used_roaming'),
                 ('monthly_usage', 'used_gb'), ('interactions', 'n'), ('interactions', 'days_since_last')
         ) AS listed(table_name, column_name)
    LEFT JOIN {_NUMERIC_VALUES} USING (table_name, column_name) GROUP BY ALL"""

ATTRIBUTE_HISTOGRAMS = f"""
    SELECT series AS column_name, bin_no, lower_edge, upper_edge, n AS n_values
    FROM {equal_width_histogram_sql(f"SELECT column_name, x FROM {_NUMERIC_VALUES}", 50)}
    WHERE series NOT IN ('has_used_roaming', 'n', 'days_since_last')"""

CONTACT_COUNT_HISTOGRAM = """
    SELECT edge::INT AS lower_edge, edge::INT + 1 AS upper_edge, count(n) AS n_rows
    FROM range(1, 11) AS edges(edge) LEFT JOIN interactions ON edge = CASE WHEN n = 11 THEN 10 ELSE n END
    GROUP BY edge"""

CONTACT_RECENCY_HISTOGRAM = f"""
    SELECT bin_no, lower_edge, upper_edge, n AS n_rows
    FROM {equal_width_histogram_sql("SELECT 1, days_since_last FROM interactions", 30)}"""

CUSTOMER_CONTACT_HISTOGRAM = f"""
    WITH totals AS (SELECT sum(n) AS total FROM interactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
    SELECT bin_no, lower_edge, upper_edge, n AS n_customers
    FROM {equal_width_histogram_sql("SELECT 1, total FROM totals", 30)}"""

USAGE_BOX_STATS = """
    WITH readings AS (
        SELECT used_gb AS x, quantile_cont(used_gb, [0.25, 0.5, 0.75]) OVER () AS q
        FROM monthly_usage WHERE isfinite(used_gb)),
    fenced AS (
        SELECT *, q[1] - 1.5 * (q[3] - q[1]) - x > 1e-9 AS low, x - (q[3] + 1.5 * (q[3] - q[1])) > 1e-9 AS high
        FROM readings)
    SELECT count(*) AS n_values, min(q[1]) AS p25, min(q[2]) AS p50, min(q[3]) AS p75,
           least(min(x) FILTER (NOT low AND NOT high), p25) AS whisker_low,
           greatest(max(x) FILTER (NOT low AND NOT high), p75) AS whisker_high,
           count(*) FILTER (low) AS n_low_outliers, count(*) FILTER (high) AS n_high_outliers
    FROM fenced"""

DUPLICATE_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS key_name, count(*) AS n_keys,
               (coalesce(sum(size), 0) - count(*))::BIGINT AS n_duplicates, coalesce(max(size), 0) AS max_rows_per_key
        FROM (SELECT {key}, count(*) AS size FROM {table} GROUP BY ALL)"""
    for table, name, key in [
        ("contracts", "account", "rating_account_id"),
        ("contracts", "customer", "customer_id"),
        ("monthly_usage", "account_month", "rating_account_id, billed_period_month_d"),
        ("monthly_usage", "whole_row", "*"),
        ("interactions", "customer_topic", "customer_id, type_subtype"),
        ("interactions", "whole_row", "*"),
    ]
)

KEY_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_name, count(*) FILTER (o.k IS NULL) AS only_in_contracts,
               count(*) FILTER (c.k IS NULL) AS only_in_other, count(*) FILTER (c.k = o.k) AS in_both
        FROM (SELECT DISTINCT {key} AS k FROM contracts) AS c
        FULL JOIN (SELECT DISTINCT {key} AS k FROM {right_table} WHERE {key} IS NOT NULL) AS o ON c.k = o.k"""
    for key, right_table in [
        ("rating_account_id", "monthly_usage"),
        ("customer_id", "interactions"),
    ]
)

DOMAIN_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS rule_name, count(*) FILTER (ok) AS n_passed,
               count(*) FILTER (NOT ok) AS n_failed, count(*) FILTER (ok IS NULL) AS n_missing
        FROM (SELECT {predicate} AS ok FROM {_SOURCES[table]})"""
    for table, name, predicate in [
        ("contracts", "age", "age BETWEEN 18 AND 100"),
        (
            "contracts",
            "binding",
            "abs(remaining_binding_days::HUGEINT) < contract_lifetime_days",
        ),
        ("contracts", "charge", "gross_mrc BETWEEN 5 AND 70"),
        ("contracts", "allowance", "available_gb BETWEEN 0 AND 50"),
        ("contracts", "offer", "has_special_offer IN (0, 1)"),
        ("contracts", "loyalty", "is_loyalty_customer IN (0, 1)"),
        ("contracts", "label", "has_done_upselling IN (0, 1)"),
        (
            "monthly_usage",
            "month",
            "regexp_full_match(billed_period_month_d, '[0-9]{4}-(0[1-9]|10|11|12)-01')",
        ),
        ("monthly_usage", "usage", "used_gb BETWEEN 0 AND 70"),
        ("monthly_usage", "roaming", "has_used_roaming IN (0, 1)"),
        ("interactions", "contacts", "n BETWEEN 1 AND 10"),
        ("interactions", "recency", "days_since_last BETWEEN 0 AND 180"),
    ]
)


def _correlation_matrix_sql(source: str) -> str:
    return f"""
        WITH wide AS (SELECT rating_account_id, {", ".join(f"{c}::DOUBLE AS {c}" for c in _CORRELATION_COLUMNS)} FROM {source}),
        long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (rating_account_id)) INTO NAME col VALUE x),
        pairs AS (
            SELECT a.col AS col_a, b.col AS col_b, count(*) AS n_rows, {pearson_sql("a.x", "b.x")} AS correlation
            FROM long AS a JOIN long AS b USING (rating_account_id) GROUP BY a.col, b.col),
        grid AS (SELECT col_a, unnest({_CORRELATION_COLUMNS}) AS col_b FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS col_a))
        SELECT col_a, col_b, coalesce(n_rows, 0) AS n_rows, correlation
        FROM grid LEFT JOIN pairs USING (col_a, col_b)"""


CORR_PAIRWISE = _correlation_matrix_sql(CLEAN_CONTRACTS)

CORR_LISTWISE = _correlation_matrix_sql(
    f"(SELECT * FROM {CLEAN_CONTRACTS} WHERE {' AND '.join(f'{name} IS NOT NULL' for name in _CORRELATION_COLUMNS)})"
)

EXPLORATION_SUMMARY = f"""
    WITH profile AS ({TABLE_PROFILE}), coverage AS ({KEY_COVERAGE})
    SELECT DISTINCT table_name, '' AS column_name, 'rows' AS metric, '' AS item, n_rows::DOUBLE AS metric_value
    FROM profile
    UNION ALL SELECT table_name, column_name, 'nulls', '', n_missing FROM profile WHERE table_name = 'contracts'
    UNION ALL SELECT table_name, column_name, 'distinct', '', n_distinct FROM profile
              WHERE table_name <> 'contracts'
                AND column_name IN ('rating_account_id', 'billed_period_month_d', 'customer_id')
    UNION ALL SELECT table_name, column_name, 'duplicates', '', n_rows - n_distinct FROM profile
              WHERE table_name = 'contracts' AND column_name IN ('rating_account_id', 'customer_id')
    UNION ALL SELECT table_name, column_name, unnest(['mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']), '',
                     unnest([mean_value, std_value, min_value, p25, p50, p75, max_value]) FROM ({DESCRIBE_NUMERIC})
    UNION ALL SELECT table_name, column_name, 'share', item, row_share FROM ({VALUE_COUNTS})
              WHERE column_name NOT IN ('available_gb', 'billed_period_month_d')
    UNION ALL SELECT 'contracts', col_a, 'label_corr', '', correlation FROM ({CORR_PAIRWISE})
              WHERE col_b = 'has_done_upselling'
    UNION ALL SELECT 'contracts', key_name, 'unmatched', '', only_in_contracts FROM coverage
    UNION ALL SELECT CASE key_name WHEN 'customer_id' THEN 'interactions' ELSE 'monthly_usage' END,
                     key_name, 'unmatched', '', only_in_other FROM coverage"""

EXPLORATION_FINDINGS = f"""
    SELECT unnest(['contracts', 'customers', 'upsell_rate', 'imbalance']) AS finding, '' AS item,
           unnest([n, customers, ones / nullif(ones + zeros, 0), zeros / nullif(ones, 0)]) AS finding_value,
           NULL::INT AS place
    FROM (SELECT count(*) AS n, count(DISTINCT customer_id) AS customers,
                 count(*) FILTER (has_done_upselling = 1) AS ones, count(*) FILTER (has_done_upselling = 0) AS zeros
          FROM contracts)
    UNION ALL
    SELECT 'top_correlation', col_a, correlation,
           (row_number() OVER (ORDER BY round(correlation, 9) DESC, col_a))::INT AS place
    FROM ({CORR_PAIRWISE}) WHERE col_b = 'has_done_upselling' AND col_a <> col_b AND correlation IS NOT NULL
    QUALIFY place <= 5"""
