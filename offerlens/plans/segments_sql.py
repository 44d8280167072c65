"""DuckDB reference queries for the segment jobs."""

from offerlens.plans.shared_sql import BANDED_CONTRACTS, CLEAN_CONTRACTS, RANGE_FLAGS

_OVERALL_RATE = (
    "(SELECT avg(has_done_upselling) FROM contracts WHERE has_done_upselling IN (0, 1))"
)

_BANDS = """(
    SELECT dimension, unnest(segments) AS segment, unnest([1, 2, 3, 4]) AS band_no
    FROM (VALUES ('age_group', ['18-30', '31-45', '46-60', '60+']),
                 ('contract_group', ['0-1yr', '1-2yr', '2-3yr', '3yr+']),
                 ('binding_status', ['Past binding', '0-6mo', '6-12mo', '12mo+'])) AS t(dimension, segments))"""

_OBSERVED_SEGMENT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name}::VARCHAR AS segment, count(*) AS n, sum(has_done_upselling) AS upsold
        FROM {BANDED_CONTRACTS} WHERE has_done_upselling IN (0, 1) AND {name} IS NOT NULL GROUP BY {name}"""
    for name in [
        "age_group",
        "contract_group",
        "binding_status",
        "smartphone_brand",
        "available_gb",
        "has_special_offer",
        "is_loyalty_customer",
    ]
)

SEGMENT_UPSELL_RATES = f"""
    SELECT dimension, segment, coalesce(n, 0) AS n_contracts, coalesce(upsold, 0)::BIGINT AS n_upsold,
           upsold / n AS upsell_rate, {_OVERALL_RATE} AS overall_rate
    FROM ({_OBSERVED_SEGMENT_COUNTS}) FULL JOIN {_BANDS} USING (dimension, segment)"""

STANDOUT_SEGMENTS = f"""
    SELECT dimension, segment, n AS n_contracts, upsold / n AS upsell_rate, upsell_rate / {_OVERALL_RATE} AS lift
    FROM ({_OBSERVED_SEGMENT_COUNTS}) LEFT JOIN {_BANDS} USING (dimension, segment)
    WHERE dimension IN ('age_group', 'contract_group', 'binding_status', 'smartphone_brand')
    QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY upsold / n DESC, band_no, segment) = 1
        AND 5 * upsold * (SELECT count(*) FROM contracts WHERE has_done_upselling IN (0, 1))
            > 6 * n * (SELECT count(*) FROM contracts WHERE has_done_upselling = 1)"""

FLAG_RATE_TABLE = " UNION ALL ".join(
    f"""SELECT '{state}' AS flag_state,
               avg(has_done_upselling) FILTER (has_special_offer = {value}) AS special_offer_rate,
               avg(has_done_upselling) FILTER (is_loyalty_customer = {value}) AS loyalty_rate
        FROM contracts WHERE has_done_upselling IN (0, 1)"""
    for value, state in enumerate(["No", "Yes"])
)

TOPIC_UPSELL_RATES = f"""
    SELECT type_subtype, recent, count(*) AS n_contracts, sum(has_done_upselling)::BIGINT AS n_upsold,
           avg(has_done_upselling) AS upsell_rate, upsell_rate / nullif({_OVERALL_RATE}, 0) AS lift
    FROM contracts
    JOIN (SELECT customer_id, type_subtype, ((min(days_since_last) < 30) IS TRUE)::INT AS recent
          FROM interactions WHERE type_subtype IS NOT NULL GROUP BY ALL HAVING sum(n) > 0) USING (customer_id)
    WHERE has_done_upselling IN (0, 1) GROUP BY type_subtype, recent"""

CONTRACT_BANDS_AND_FLAGS = f"""
    SELECT rating_account_id, age_group, contract_group, binding_status, {RANGE_FLAGS} FROM {BANDED_CONTRACTS}"""

RULE_SCORE = f"""
    SELECT rating_account_id, coalesce(list_sum(points), 0) / 100 AS rule_score, list_count(points)::INT AS n_rules
    FROM (SELECT rating_account_id,
                 [CASE WHEN age < 45 THEN 20 END, CASE WHEN contract_lifetime_days BETWEEN 300 AND 1460 THEN 15 END,
                  CASE WHEN remaining_binding_days < 60 THEN 10 END, CASE WHEN is_loyalty_customer = 1 THEN 10 END,
                  CASE WHEN available_gb <= 20 THEN 20 END, CASE WHEN gross_mrc < 35 THEN 10 END] AS points
          FROM {CLEAN_CONTRACTS})"""
