"""DuckDB reference queries for the sampling jobs that do not use randomness."""

ORDERED_FOLDS = """
    SELECT rating_account_id, has_done_upselling,
           (ntile(3) OVER (PARTITION BY has_done_upselling ORDER BY rating_account_id) - 1)::INT AS fold
    FROM contracts WHERE has_done_upselling IN (0, 1)"""

CLASS_WEIGHTS = """
    SELECT rating_account_id, has_done_upselling, n / (2 * own) AS balanced_weight,
           CASE WHEN has_done_upselling = 1 THEN (n - own) / own ELSE 1 END AS pos_ratio_weight
    FROM (SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY has_done_upselling) AS own
          FROM contracts WHERE has_done_upselling IN (0, 1))"""
