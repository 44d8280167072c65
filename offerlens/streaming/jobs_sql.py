"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from offerlens.plans.features_sql import ATTACH_USAGE, INTERACTION_FEATURES
from offerlens.plans.segments_sql import SEGMENT_UPSELL_RATES
from offerlens.plans.shared_sql import CLEAN_USAGE

STREAM_USAGE_LANDING = f"""
    SELECT loaded_at::DATE AS day_dt, billing_date, count(*) AS n_rows, coalesce(sum(used_gb), 0) AS total_gb
    FROM {CLEAN_USAGE} WHERE billing_date IS NOT NULL GROUP BY ALL"""

STREAM_USAGE_FEATURES = f"SELECT * FROM ({ATTACH_USAGE}) WHERE n_readings > 0"

STREAM_INTERACTION_FEATURES = INTERACTION_FEATURES

STREAM_SEGMENT_RATES = f"""
    SELECT * EXCLUDE (overall_rate) FROM ({SEGMENT_UPSELL_RATES})
    WHERE dimension IN ('age_group', 'contract_group', 'binding_status') AND n_contracts > 0"""

STREAM_SCORE_MONITOR = """
    SELECT model, split, scored_at::DATE AS scored_on, count(*) AS n_accounts, count(*) - count(score) AS n_failed,
           avg(score) AS mean_score,
           count(*) FILTER (label = 1 AND score > 0.5) AS tp, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
           count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 0 AND score <= 0.5) AS tn
    FROM (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(score) THEN score END AS score) FROM model_scores)
    GROUP BY model, split, scored_on"""
