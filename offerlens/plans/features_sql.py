"""DuckDB reference queries for the feature engineering jobs."""

from offerlens.plans.shared_sql import (
    ATTRIBUTES,
    CLEAN_CONTRACTS,
    CLEAN_USAGE,
    RANGE_FLAGS,
    pearson_sql,
)

INTERACTION_FEATURES = """
    SELECT customer_id, sum(n)::BIGINT AS total_interactions, avg(n) AS avg_interactions_per_type,
           max(n) AS max_interactions_type, min(days_since_last) AS days_since_last_contact,
           coalesce(sum(n) FILTER (type_subtype = 'invoice'), 0)::BIGINT AS interactions_invoice,
           coalesce(sum(n) FILTER (type_subtype = 'plans&extras-change'), 0)::BIGINT AS interactions_change,
           coalesce(sum(n) FILTER (type_subtype = 'plans&extras-details'), 0)::BIGINT AS interactions_details,
           coalesce(sum(n) FILTER (type_subtype = 'renewal'), 0)::BIGINT AS interactions_renewal,
           1 AS has_any_interaction,
           (interactions_invoice > 0)::INT + (interactions_change > 0)::INT + (interactions_details > 0)::INT
               + (interactions_renewal > 0)::INT AS interaction_diversity,
           ((days_since_last_contact < 30) IS TRUE)::INT AS recent_contact
    FROM interactions WHERE customer_id IS NOT NULL GROUP BY customer_id"""

USAGE_ROLLUP = f"""
    SELECT rating_account_id, count(*) AS n_rows, count(used_gb) AS n_readings,
           coalesce(sum(used_gb), 0) AS total_gb, avg(used_gb) AS used_gb_avg
    FROM {CLEAN_USAGE} GROUP BY rating_account_id"""

_CONTRACTS_WITH_USAGE = f"""(
    SELECT *, CASE WHEN used_gb_avg IS NOT NULL AND available_gb NOT IN (0, -1)
                   THEN used_gb_avg / (available_gb::DOUBLE + 1) ELSE 0 END AS usage_to_available_ratio
    FROM {CLEAN_CONTRACTS} LEFT JOIN ({USAGE_ROLLUP}) USING (rating_account_id))"""

_QUANTILE_FLAGS = """
    ((gross_mrc - quantile_cont(gross_mrc, 0.75) {over} > 1e-9) IS TRUE)::INT AS is_high_value,
    ((quantile_cont(used_gb_avg, 0.25) {over} - used_gb_avg > 1e-9) IS TRUE)::INT AS is_low_usage"""


def _impute_sql(columns: str, over: str = "OVER ()") -> str:
    return ", ".join(
        f"coalesce({name}, {'' if name == 'available_gb' else f'median({name}::DOUBLE) {over}, '}0) AS {name}"
        for name in columns.split(", ")
    )


def _zero_fill_sql(columns: str) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns.split(", "))


ATTACH_USAGE = f"""
    SELECT rating_account_id, coalesce(n_readings, 0) AS n_readings, used_gb_avg, usage_to_available_ratio
    FROM {_CONTRACTS_WITH_USAGE}"""

ATTACH_INTERACTIONS = f"""
    SELECT rating_account_id, customer_id,
           {_zero_fill_sql("total_interactions, has_any_interaction, days_since_last_contact, recent_contact")},
           ((days_since_last_contact < 30) IS NOT FALSE)::INT AS has_recent_interaction
    FROM contracts LEFT JOIN ({INTERACTION_FEATURES}) USING (customer_id)"""

QUANTILE_FLAGS = f"""
    SELECT rating_account_id, quantile_cont(gross_mrc, 0.75) OVER () AS charge_cut,
           quantile_cont(used_gb_avg, 0.25) OVER () AS usage_cut, {_QUANTILE_FLAGS.format(over="OVER ()")}
    FROM {_CONTRACTS_WITH_USAGE}"""

IMPUTE_MISSING = f"""
    SELECT rating_account_id, {_impute_sql(ATTRIBUTES)}, (7 - list_count([{ATTRIBUTES}]))::INT AS n_filled
    FROM {CLEAN_CONTRACTS}"""

MODEL_INPUT = f"""
    SELECT rating_account_id, customer_id, smartphone_brand, has_done_upselling,
           {_impute_sql(f"{ATTRIBUTES}, used_gb_avg")},
           {_zero_fill_sql("total_interactions, avg_interactions_per_type, max_interactions_type")},
           {_zero_fill_sql("days_since_last_contact, interactions_invoice, interactions_change, interactions_details")},
           {_zero_fill_sql("interactions_renewal, has_any_interaction, interaction_diversity, recent_contact")},
           ((days_since_last_contact < 30) IS NOT FALSE)::INT AS has_recent_interaction,
           usage_to_available_ratio, {RANGE_FLAGS}, {_QUANTILE_FLAGS.format(over="OVER ()")},
           ((smartphone_brand = 'Kelvoro') IS TRUE)::INT AS brand_kelvoro,
           ((smartphone_brand = 'Nuvexi') IS TRUE)::INT AS brand_nuvexi,
           ((smartphone_brand = 'Tessaro') IS TRUE)::INT AS brand_tessaro,
           ((smartphone_brand = 'ePlume') IS TRUE)::INT AS brand_eplume
    FROM {_CONTRACTS_WITH_USAGE} LEFT JOIN ({INTERACTION_FEATURES}) USING (customer_id)"""

FEATURE_ANALYSIS = f"""
    WITH known AS (
        SELECT * EXCLUDE (rating_account_id, customer_id, smartphone_brand) FROM ({MODEL_INPUT})
        WHERE has_done_upselling IN (0, 1)
        UNION ALL BY NAME SELECT NULL::INT AS has_done_upselling),
    long AS (
        FROM (SELECT COLUMNS(*)::DOUBLE FROM known)
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (has_done_upselling))))),
    described AS (
        SELECT feature, avg(x) AS mean_value, stddev_samp(x) AS std_value,
               count(has_done_upselling) - count(x) AS n_missing,
               CASE WHEN feature NOT LIKE 'brand%' THEN {pearson_sql("x", "has_done_upselling")} END AS label_corr
        FROM long GROUP BY feature),
    top AS (
        SELECT feature, (row_number() OVER (ORDER BY round(abs(label_corr), 9) DESC, feature))::INT AS top_place
        FROM described WHERE label_corr IS NOT NULL QUALIFY top_place <= 15)
    SELECT * FROM described LEFT JOIN top USING (feature)"""

BRAND_ONE_HOT = """
    WITH indicators AS (
        SELECT smartphone_brand, (row_number() OVER (ORDER BY smartphone_brand) - 2)::INT AS indicator_no,
               'brand_' || smartphone_brand AS indicator_name
        FROM (SELECT DISTINCT smartphone_brand FROM contracts WHERE smartphone_brand IS NOT NULL)
        QUALIFY indicator_no >= 0)
    SELECT rating_account_id, (SELECT count(*)::INT FROM indicators) AS n_indicators, indicator_no, indicator_name
    FROM contracts LEFT JOIN indicators USING (smartphone_brand)"""

TOPIC_PIVOT = """
    WITH sums AS (
        SELECT customer_id, type_subtype, sum(n)::BIGINT AS total FROM interactions
        WHERE customer_id IS NOT NULL AND type_subtype IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT customer_id, unnest((SELECT list(DISTINCT type_subtype) FROM sums)) AS type_subtype
        FROM (SELECT DISTINCT customer_id FROM sums))
    SELECT customer_id, list(coalesce(total, 0) ORDER BY type_subtype) AS topic_counts,
           (count(*) FILTER (total > 0))::INT AS interaction_diversity
    FROM grid LEFT JOIN sums USING (customer_id, type_subtype) GROUP BY customer_id"""

_OVER_LABELLED_ROWS = "FILTER (has_done_upselling IN (0, 1)) OVER ()"


def _standardise_sql(column: str) -> str:
    stddev = (
        f"coalesce(nullif(round(stddev_pop({column}) {_OVER_LABELLED_ROWS}, 12), 0), 1)"
    )
    return f"({column} - avg({column}) {_OVER_LABELLED_ROWS}) / {stddev}"


FROZEN_FEATURE_TRANSFORM = f"""
    SELECT rating_account_id, {_standardise_sql("age")} AS z_age, {_standardise_sql("gross_mrc")} AS z_gross_mrc,
           {_standardise_sql("used_gb_avg")} AS z_usage, {_standardise_sql("available_gb")} AS z_available_gb,
           is_high_value, is_low_usage
    FROM (SELECT rating_account_id, has_done_upselling, {_QUANTILE_FLAGS.format(over=_OVER_LABELLED_ROWS)},
                 {_impute_sql("age, gross_mrc, used_gb_avg, available_gb", _OVER_LABELLED_ROWS)}
          FROM {_CONTRACTS_WITH_USAGE})
    QUALIFY (has_done_upselling IN (0, 1)) IS NOT TRUE"""

_NON_FEATURE_COLUMNS = (
    "rating_account_id, customer_id, smartphone_brand, has_done_upselling"
)

FEATURE_DRIFT = f"""
    WITH wide AS (
        SELECT (has_done_upselling IN (0, 1)) IS TRUE AS known, COLUMNS(* EXCLUDE ({_NON_FEATURE_COLUMNS}))::DOUBLE
        FROM ({MODEL_INPUT}) UNION ALL BY NAME SELECT NULL AS known),
    long AS (FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (known))))),
    shares AS (
        SELECT *, count_if(known) OVER upward / nullif(count_if(known) OVER whole, 0)
                      - count_if(NOT known) OVER upward / nullif(count_if(NOT known) OVER whole, 0) AS gap,
               round(x, 9) NOT BETWEEN round(min(x) FILTER (known) OVER whole, 9)
                                   AND round(max(x) FILTER (known) OVER whole, 9) AS outside
        FROM long WINDOW whole AS (PARTITION BY feature), upward AS (PARTITION BY feature ORDER BY round(x, 9)))
    SELECT feature, count(*) FILTER (known) AS n_labelled, count(*) FILTER (NOT known) AS n_new,
           avg(x) FILTER (known) AS mean_labelled, avg(x) FILTER (NOT known) AS mean_new, max(abs(gap)) AS ks_distance,
           CASE WHEN n_labelled > 0 AND n_new > 0 THEN count(*) FILTER (outside) END AS n_outside
    FROM shares GROUP BY feature"""
