"""DuckDB SQL fragments that several result definitions share.

The SQL spells out every limit and name itself instead of importing the presets, so that a slip in
either place shows up as a difference between the two.
"""

ATTRIBUTES = (
    "age, contract_lifetime_days, remaining_binding_days, has_special_offer, is_loyalty_customer, "
    "available_gb, gross_mrc"
)

CLEAN_CONTRACTS = "(SELECT * REPLACE (CASE WHEN isfinite(gross_mrc) THEN gross_mrc END AS gross_mrc) FROM contracts)"

CLEAN_USAGE = """(
    SELECT * REPLACE (CASE WHEN isfinite(used_gb) THEN used_gb END AS used_gb),
           CASE WHEN regexp_full_match(billed_period_month_d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND billed_period_month_d NOT LIKE '0000%'
                THEN try_cast(billed_period_month_d AS DATE) END AS billing_date
    FROM monthly_usage)"""

BANDED_CONTRACTS = """(
    SELECT *,
           CASE WHEN age <= 0 THEN NULL WHEN age <= 30 THEN '18-30' WHEN age <= 45 THEN '31-45'
                WHEN age <= 60 THEN '46-60' WHEN age <= 100 THEN '60+' END AS age_group,
           CASE WHEN contract_lifetime_days <= 0 THEN NULL WHEN contract_lifetime_days <= 365 THEN '0-1yr'
                WHEN contract_lifetime_days <= 730 THEN '1-2yr' WHEN contract_lifetime_days <= 1095 THEN '2-3yr'
                WHEN contract_lifetime_days <= 5000 THEN '3yr+' END AS contract_group,
           CASE WHEN remaining_binding_days <= -1000 THEN NULL WHEN remaining_binding_days <= 0 THEN 'Past binding'
                WHEN remaining_binding_days <= 180 THEN '0-6mo' WHEN remaining_binding_days <= 365 THEN '6-12mo'
                WHEN remaining_binding_days <= 1000 THEN '12mo+' END AS binding_status
    FROM contracts)"""

RANGE_FLAGS = """
    ((remaining_binding_days < 0) IS TRUE)::INT AS is_out_of_binding,
    ((remaining_binding_days BETWEEN 0 AND 89) IS TRUE)::INT AS binding_ending_soon,
    ((age < 35) IS TRUE)::INT AS age_young,
    ((age BETWEEN 35 AND 54) IS TRUE)::INT AS age_middle,
    ((age >= 55) IS TRUE)::INT AS age_senior,
    ((contract_lifetime_days < 365) IS TRUE)::INT AS contract_new,
    ((contract_lifetime_days BETWEEN 365 AND 1094) IS TRUE)::INT AS contract_established,
    ((contract_lifetime_days >= 1095) IS TRUE)::INT AS contract_long_term"""

VALID_SCORES = "(SELECT * FROM model_scores WHERE label IN (0, 1) AND isfinite(score))"
TEST_SCORES = f"(SELECT * FROM {VALID_SCORES} WHERE split = 'test')"


def unpivot_sql(table: str, source: str, columns: str, data_type: str) -> str:
    """One row ``(table_name, column_name, x)`` per cell of the comma-separated columns."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {name}::{data_type} AS x FROM {source}"
        for name in columns.split(", ")
    )


def pearson_sql(x: str, y: str) -> str:
    """An aggregate for the correlation over rows with both values; null if either is constant there."""
    both = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    varied = " AND ".join(
        f"count(DISTINCT round({side}, 10)) {both} > 1" for side in (x, y)
    )
    return f"CASE WHEN {varied} THEN corr({x}, {y}) END"


def equal_width_histogram_sql(
    values: str, bins: int, centre_single: bool = False
) -> str:
    """The histogram ``(series, bin_no, lower_edge, upper_edge, n)`` of a query's rows ``(series, x)``."""
    return f"""(
        WITH v AS (SELECT series, x::DOUBLE AS x FROM ({values}) AS t(series, x) WHERE isfinite(x::DOUBLE)),
        r AS (SELECT series, min(x) = max(x) AS single,
                     min(x) - 0.5 * single::INT AS lo, max(x) + 0.5 * single::INT AS hi FROM v GROUP BY series),
        c AS (SELECT series, count(*) AS n,
                     CASE WHEN single AND {centre_single} THEN {bins // 2}
                          ELSE least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1}) END AS bin_no
              FROM v JOIN r USING (series) GROUP BY ALL),
        b AS (SELECT *, unnest(range({bins})) AS bin_no FROM r)
        SELECT series, b.bin_no::INT AS bin_no, lo + b.bin_no * (hi - lo) / {bins} AS lower_edge,
               lo + (b.bin_no + 1) * (hi - lo) / {bins} AS upper_edge, coalesce(n, 0) AS n
        FROM b LEFT JOIN c USING (series, bin_no))"""


def metrics_sql(scores: str, by: str) -> str:
    """The metrics of each group of measurable scores. ROC-AUC comes from the rank sum of the positives."""
    return f"""(
        SELECT {by}, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive, avg(score) AS mean_score,
               (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
               avg(precision_here) FILTER (label = 1) AS avg_precision,
               count(*) FILTER (label = 1 AND score > 0.5) AS tp, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
               n_positive - tp AS fn, n_rows - n_positive - fp AS tn,
               coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
               coalesce(tp / nullif(n_positive, 0), 0) AS recall_score,
               coalesce(2 * tp / nullif(tp + fp + n_positive, 0), 0) AS f1
        FROM (SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
                     avg(label) OVER (PARTITION BY {by} ORDER BY score DESC) AS precision_here
              FROM {scores} WINDOW upward AS (PARTITION BY {by} ORDER BY score))
        GROUP BY {by})"""
