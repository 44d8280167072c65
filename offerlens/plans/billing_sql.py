"""DuckDB reference queries for the loading and billing jobs."""

from offerlens.plans.shared_sql import CLEAN_USAGE
from offerlens.sources.schemas import SCHEMAS

_NULLIFIED_COUNT_QUERIES = {
    "contracts": "SELECT count(*) FROM contracts WHERE NOT isfinite(gross_mrc)",
    "monthly_usage": f"""
        SELECT count(billed_period_month_d) - count(billing_date)
               + (SELECT count(*) FROM monthly_usage WHERE NOT isfinite(used_gb))
        FROM {CLEAN_USAGE}""",
    "interactions": "SELECT 0",
}

LOAD_SOURCE_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, {len(SCHEMAS[table])} AS n_columns,
               {" + ".join(f"count(*) - count({name})" for name in SCHEMAS[table])} + ({nullified_query}) AS n_null_cells,
               ({nullified_query})::BIGINT AS n_nulled_cells
        FROM {table}"""
    for table, nullified_query in _NULLIFIED_COUNT_QUERIES.items()
)

PERIOD_USAGE = f"""
    SELECT billed_period_month_d, count(*) AS n_rows, count(used_gb) AS n_readings, avg(used_gb) AS avg_gb,
           coalesce(sum(used_gb), 0) AS total_gb
    FROM {CLEAN_USAGE} WHERE billed_period_month_d IS NOT NULL GROUP BY ALL"""

USAGE_MONTH_GRID = f"""
    SELECT grid.rating_account_id, billing_month, count(loaded_at) AS n_rows, avg(used_gb) AS used_gb_avg
    FROM (SELECT rating_account_id, make_date(2024, unnest([4, 5, 6, 7]), 1) AS billing_month FROM contracts) AS grid
    LEFT JOIN {CLEAN_USAGE} AS billed
           ON billed.rating_account_id = grid.rating_account_id AND billing_date = billing_month
    GROUP BY ALL"""

USAGE_BY_ALLOWANCE = f"""
    SELECT billing_date, available_gb, count(*) AS n_readings, count(DISTINCT rating_account_id) AS n_accounts,
           avg(used_gb) AS avg_gb, count(DISTINCT rating_account_id) FILTER (used_gb > available_gb) AS n_over_accounts,
           avg(has_used_roaming) FILTER (has_used_roaming IN (0, 1)) AS roaming_rate
    FROM {CLEAN_USAGE} JOIN contracts USING (rating_account_id)
    WHERE used_gb IS NOT NULL AND billing_date IS NOT NULL AND available_gb >= 0 GROUP BY billing_date, available_gb"""

REFRESH_USAGE_WINDOW = f"""
    SELECT billing_date AS day_dt, count(*) AS n_rows, count(DISTINCT rating_account_id) AS n_accounts,
           coalesce(sum(used_gb), 0) AS total_gb, refreshed
    FROM (SELECT *, billing_date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30' AS refreshed FROM {CLEAN_USAGE})
    WHERE billing_date IS NOT NULL AND (refreshed OR loaded_at < TIMESTAMP '2024-08-03') GROUP BY ALL"""

MERGE_USAGE_ROLLUP = f"""
    SELECT rating_account_id, count(*) AS n_rows, count(used_gb) AS n_readings, avg(used_gb) AS used_gb_avg,
           CASE WHEN min(loaded_at) >= TIMESTAMP '2024-08-01' THEN 'inserted'
                WHEN max(loaded_at) < TIMESTAMP '2024-08-01' THEN 'unchanged' ELSE 'updated' END AS merge_action
    FROM {CLEAN_USAGE} GROUP BY rating_account_id"""

UPSERT_MONTHLY_USAGE = f"""
    SELECT rating_account_id, billing_date, has_used_roaming, used_gb
    FROM {CLEAN_USAGE} WHERE billing_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rating_account_id, billing_date
        ORDER BY loaded_at DESC, used_gb DESC NULLS LAST, has_used_roaming DESC NULLS LAST) = 1"""
