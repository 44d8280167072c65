"""DuckDB reference queries for the campaign jobs."""

from offerlens.plans.shared_sql import TEST_SCORES

CAMPAIGN_TARGETING = f"""
    SELECT model, threshold, count(*) AS n_targeted, sum(label)::BIGINT AS n_upsold, avg(label) AS conversion_rate
    FROM (SELECT *, unnest([0.1, 0.2, 0.3, 0.5])::DOUBLE AS threshold FROM {TEST_SCORES})
    WHERE score >= threshold GROUP BY model, threshold"""

THRESHOLD_SWEEP = f"""
    SELECT model, threshold, count(*) AS n_targeted, avg(label) AS precision_score,
           coalesce(sum(label) / nullif(positives, 0), 0) AS recall_score, 2 * sum(label) / (count(*) + positives) AS f1
    FROM (SELECT *, unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7])::DOUBLE AS threshold
          FROM (SELECT *, sum(label) OVER (PARTITION BY model) AS positives FROM {TEST_SCORES}))
    WHERE score >= threshold GROUP BY model, threshold, positives"""

TOP_TARGETS = """
    SELECT model, (row_number() OVER (PARTITION BY model ORDER BY score DESC, rating_account_id))::INT AS place,
           rating_account_id, score, (score > 0.5)::INT AS predicted, label
    FROM (SELECT DISTINCT * FROM model_scores WHERE split = 'test' AND isfinite(score))
    QUALIFY place <= 10"""

GAINS_BY_DECILE = f"""
    SELECT model, decile, count(*) AS n_rows, sum(label)::BIGINT AS n_upsold, min(score) AS min_score,
           avg(label) / nullif(positives / n, 0) AS lift,
           sum(sum(label)) OVER (PARTITION BY model ORDER BY decile) / nullif(positives, 0) AS captured_share
    FROM (SELECT *, count(*) OVER whole AS n, sum(label) OVER whole AS positives,
                 (1 + 10 * (rank() OVER (PARTITION BY model ORDER BY score DESC) - 1) // n)::INT AS decile
          FROM {TEST_SCORES} WINDOW whole AS (PARTITION BY model))
    GROUP BY model, decile, n, positives"""

SCORE_DRIFT = """
    WITH shares AS (
        SELECT *, count(*) FILTER (split = 'test') OVER so_far / nullif(count(*) FILTER (split = 'test') OVER whole, 0)
                - count(*) FILTER (split = 'live') OVER so_far / nullif(count(*) FILTER (split = 'live') OVER whole, 0)
                  AS difference
        FROM (SELECT DISTINCT model, rating_account_id, split, score FROM model_scores
              WHERE split IN ('test', 'live') AND isfinite(score))
        WINDOW whole AS (PARTITION BY model), so_far AS (PARTITION BY model ORDER BY score))
    SELECT model, count(*) FILTER (split = 'test') AS n_test, count(*) FILTER (split = 'live') AS n_live,
           avg(score) FILTER (split = 'test') AS mean_test, avg(score) FILTER (split = 'live') AS mean_live,
           max(abs(difference)) AS distance,
           sqrt(ln(200) / 2 * (n_test + n_live) / nullif(n_test * n_live, 0)) AS chance_distance,
           distance > chance_distance AND distance > 0.02 AS drifted
    FROM shares GROUP BY model"""

_CANDIDATES = """(
    SELECT DISTINCT rating_account_id, score FROM model_scores WHERE model = 'boosted' AND isfinite(score))"""

CAMPAIGN_CUSTOMER_LIST = f"""
    SELECT *, row_number() OVER (ORDER BY score DESC, rating_account_id) AS place
    FROM (SELECT customer_id, rating_account_id, score, count(*) OVER (PARTITION BY customer_id) AS n_targeted
          FROM {_CANDIDATES} JOIN contracts USING (rating_account_id) WHERE score >= 0.5
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, rating_account_id) = 1)"""

PUBLISH_VERSIONED_TARGETS = " UNION ALL ".join(
    f"""SELECT 'campaign_targets{suffix}' AS relation_name, {not suffix} AS is_view, count(*) AS n_rows,
               min(score) AS min_score
        FROM {_CANDIDATES} WHERE score >= {threshold}"""
    for suffix, threshold in [("", 0.3), ("_v1", 0.2), ("_v2", 0.3), ("_v3", 0.5)]
)

EXPORTED_ROW_COUNTS = """
    SELECT model, count(*) FILTER (isfinite(score)) AS rows_written, nullif(owner_team, '') AS owner_team
    FROM model_catalog LEFT JOIN model_scores USING (model) GROUP BY model, owner_team"""
