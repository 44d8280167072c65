"""DuckDB SQL equivalents of the evaluation jobs."""

from offerlens.plans.segments_sql import RULE_SCORE
from offerlens.plans.shared_sql import (
    BANDED_CONTRACTS,
    TEST_SCORES,
    VALID_SCORES,
    equal_width_histogram_sql,
    metrics_sql,
)

_METRICS = metrics_sql(VALID_SCORES, "model, split")

EVALUATE_MODELS = f"SELECT * EXCLUDE (n_positive, mean_score) FROM {_METRICS}"

_CURVE_POINTS = f"""(
    SELECT DISTINCT model, split, score AS threshold,
           sum(1 - label) OVER downward::BIGINT AS fp, sum(label) OVER downward::BIGINT AS tp,
           sum(1 - label) OVER whole AS negatives, sum(label) OVER whole AS positives
    FROM {VALID_SCORES}
    WINDOW whole AS (PARTITION BY model, split), downward AS (PARTITION BY model, split ORDER BY score DESC))"""

ROC_CURVE = f"""
    SELECT model, split, threshold, fp, tp, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
    FROM (SELECT * FROM {_CURVE_POINTS}
          WINDOW along AS (PARTITION BY model, split ORDER BY threshold DESC)
          QUALIFY (2 * fp = lag(fp) OVER along + lead(fp) OVER along
                   AND 2 * tp = lag(tp) OVER along + lead(tp) OVER along) IS NOT TRUE
          UNION ALL
          SELECT DISTINCT model, split, NULL, 0, 0, negatives, positives FROM {_CURVE_POINTS})"""

PR_CURVE = f"""
    SELECT model, split, threshold, tp + fp AS n_targeted, tp / (tp + fp) AS precision_score,
           tp / nullif(positives, 0) AS recall_score, positives / (positives + negatives) AS base_rate
    FROM {_CURVE_POINTS}
    UNION ALL
    SELECT model, split, NULL, 0, 1, 0, avg(label) FROM {VALID_SCORES} GROUP BY model, split"""

CONFUSION_MATRIX = f"""
    SELECT model, split, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest([tn, fp, fn, tp]) AS n_rows
    FROM {_METRICS}"""

CLASSIFICATION_REPORT = f"""
    WITH lines AS (
        SELECT model, split, ['No Upsell', 'Upsell'][class + 1] AS report_line,
               coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS precision_score,
               coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
               count(*) FILTER (label = class) AS support, avg((label = predicted)::INT) AS accuracy
        FROM (SELECT *, (score >= 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM {VALID_SCORES})
        GROUP BY model, split, class)
    SELECT * FROM lines
    UNION ALL
    SELECT model, split, 'macro avg', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT,
           min(accuracy)
    FROM lines GROUP BY model, split
    UNION ALL
    SELECT model, split, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
           weighted_avg(f1, support), sum(support)::BIGINT, min(accuracy)
    FROM lines GROUP BY model, split"""

SCORE_HISTOGRAM = f"""
    SELECT series AS model, bin_no, lower_edge, upper_edge, n AS n_rows
    FROM {equal_width_histogram_sql("SELECT model, score FROM model_scores WHERE split = 'test'", 50, centre_single=True)}"""

_METRIC_NAMES = "['roc_auc', 'avg_precision', 'precision', 'recall', 'f1']"

COMPARE_ALL_MODELS = f"""
    SELECT model, metric, max(x) FILTER (split = 'train') AS train_value, max(x) FILTER (split = 'test') AS test_value,
           train_value - test_value AS gap
    FROM (SELECT model, split, unnest({_METRIC_NAMES}) AS metric,
                 unnest([roc_auc, avg_precision, precision_score, recall_score, f1]) AS x
          FROM {_METRICS} WHERE split IN ('train', 'test'))
    GROUP BY model, metric"""

COMPARE_TWO_MODELS = f"""
    WITH every AS ({COMPARE_ALL_MODELS})
    SELECT metric, l.train_value AS logistic_train, l.test_value AS logistic_test,
           b.train_value AS boosted_train, b.test_value AS boosted_test,
           CASE b.test_value - l.test_value >= 1e-9 WHEN true THEN 'boosted' WHEN false THEN 'logistic' END AS winner,
           abs(b.test_value - l.test_value) AS margin,
           CASE b.gap - l.gap >= 1e-9 WHEN true THEN 'logistic' WHEN false THEN 'boosted' END AS steadier
    FROM (SELECT unnest({_METRIC_NAMES}) AS metric)
    LEFT JOIN (FROM every WHERE model = 'logistic') AS l USING (metric)
    LEFT JOIN (FROM every WHERE model = 'boosted') AS b USING (metric)"""

_GAPS = f"""(
    WITH metrics AS (SELECT * FROM {_METRICS} WHERE roc_auc IS NOT NULL)
    SELECT model, test.roc_auc AS test_auc, test.f1 AS test_f1, train.roc_auc - test.roc_auc AS auc_gap,
           train.avg_precision - test.avg_precision AS ap_gap, train.f1 - test.f1 AS f1_gap
    FROM metrics AS train JOIN metrics AS test USING (model) WHERE train.split = 'train' AND test.split = 'test')"""

GENERALIZATION_GAPS = f"""
    SELECT model, auc_gap, ap_gap, f1_gap, auc_gap > 0.05 AS overfit,
           CASE model_family WHEN 'linear' THEN ap_gap > 0.05 OR auc_gap > 0.05
                             WHEN 'trees' THEN ap_gap > 0.05 OR auc_gap > 0.10 END AS overfit_for_family,
           CASE WHEN auc_gap < 0.03 THEN 'excellent' WHEN auc_gap < 0.06 THEN 'good'
                WHEN auc_gap < 0.10 THEN 'acceptable' ELSE 'overfit' END AS grade,
           CASE WHEN auc_gap > 0.08 THEN 'red' WHEN auc_gap > 0.05 THEN 'orange' ELSE 'green' END AS light
    FROM {_GAPS} LEFT JOIN model_catalog USING (model)"""

BEST_MODELS = f"""
    SELECT criterion, model, best_value,
           CASE WHEN merit = lead(merit) OVER race THEN 0 ELSE abs(best_value - lead(best_value) OVER race) END
               AS margin
    FROM (SELECT model, list_order, unnest(['test_auc', 'auc_gap', 'test_f1']) AS criterion,
                 unnest([test_auc, auc_gap, test_f1]) AS best_value,
                 round(unnest([test_auc, -auc_gap, test_f1]), 9) AS merit
          FROM {_GAPS} JOIN model_catalog USING (model))
    WINDOW race AS (PARTITION BY criterion ORDER BY merit DESC, list_order, model)
    QUALIFY row_number() OVER race = 1"""


def _normalize_by_max_sql(column: str) -> str:
    return f"CASE WHEN max({column}) OVER () > 0 THEN {column} / max({column}) OVER () ELSE 0 END"


RANK_MODEL_VARIANTS = f"""
    WITH variants AS (
        SELECT *, 0.5 * {_normalize_by_max_sql("test_auc")} + 0.3 * (1 - {_normalize_by_max_sql("auc_gap")}) + 0.2 * {_normalize_by_max_sql("test_f1")}
                      AS overall_score
        FROM {_GAPS} JOIN model_catalog USING (model) WHERE model_family = 'trees')
    SELECT model, test_auc, auc_gap, test_f1, overall_score,
           (row_number() OVER (ORDER BY round(overall_score, 9) DESC, list_order, model))::INT AS place,
           100 * (test_auc / (SELECT nullif(test_auc, 0) FROM variants WHERE model = 'boosted') - 1) AS improvement_pct
    FROM variants"""

SEARCH_LEADERBOARD = f"""
    WITH usable AS (SELECT * FROM fold_scores WHERE label IN (0, 1) AND isfinite(score)),
    qualified AS (
        SELECT candidate_id, avg(roc_auc) FILTER (split = 'validation') AS mean_auc,
               stddev_pop(roc_auc) FILTER (split = 'validation') AS std_auc,
               avg(roc_auc) FILTER (split = 'train') AS mean_train_auc, mean_train_auc - mean_auc AS auc_gap
        FROM {metrics_sql("usable", "candidate_id, fold, split")} WHERE split IN ('train', 'validation')
        GROUP BY candidate_id HAVING count(roc_auc) = 2 * (SELECT count(DISTINCT fold) FROM fold_scores))
    SELECT candidate_id, (rank() OVER (ORDER BY round(mean_auc, 9) DESC))::INT AS place, mean_auc, std_auc,
           mean_train_auc, auc_gap,
           CASE WHEN auc_gap < 0.05 THEN 'excellent' WHEN auc_gap < 0.10 THEN 'good' ELSE 'overfit' END AS verdict,
           max_depth, learning_rate
    FROM qualified LEFT JOIN search_candidates USING (candidate_id) ORDER BY place, candidate_id LIMIT 5"""

SEGMENT_MODEL_QUALITY = f"""
    WITH placed AS (
        SELECT model, label, score, unnest(['age_group', 'contract_group', 'binding_status']) AS dimension,
               unnest([age_group, contract_group, binding_status]) AS segment
        FROM {TEST_SCORES} JOIN {BANDED_CONTRACTS} USING (rating_account_id))
    SELECT model, dimension, segment, n_rows, n_positive / n_rows AS upsell_rate, mean_score, roc_auc
    FROM {metrics_sql("placed", "model, dimension, segment")} WHERE segment IS NOT NULL"""

RULE_BASELINE_COMPARISON = f"""
    WITH by_model AS (SELECT * FROM {TEST_SCORES} JOIN ({RULE_SCORE}) USING (rating_account_id)),
    by_rules AS (SELECT model, label, rule_score AS score FROM by_model)
    SELECT model, m.n_rows, m.roc_auc AS model_auc, r.roc_auc AS rule_auc, m.roc_auc - r.roc_auc AS auc_gain
    FROM {metrics_sql("by_model", "model")} AS m JOIN {metrics_sql("by_rules", "model")} AS r USING (model)"""

ENSEMBLE_EVALUATION = f"""
    WITH once AS (SELECT DISTINCT rating_account_id, model, split, label, score FROM {VALID_SCORES}),
    three AS (
        SELECT split, label, unnest(['logistic', 'boosted', 'ensemble']) AS model,
               unnest([l.score, b.score, (l.score + b.score) / 2]) AS score
        FROM once AS l JOIN once AS b USING (rating_account_id, split, label)
        WHERE l.model = 'logistic' AND b.model = 'boosted')
    SELECT split, model, n_rows AS n_accounts, roc_auc, avg_precision FROM {metrics_sql("three", "split, model")}"""

SPLIT_OVERLAP_AUDIT = """
    SELECT model, count(DISTINCT customer_id) FILTER (split = 'train') AS train_customers,
           count(DISTINCT customer_id) FILTER (split = 'test') AS test_customers,
           count(DISTINCT customer_id) FILTER (shared) AS shared_customers,
           count(DISTINCT rating_account_id) FILTER (split = 'test') AS test_contracts,
           count(DISTINCT rating_account_id) FILTER (split = 'test' AND shared) AS exposed_contracts,
           exposed_contracts / nullif(test_contracts, 0) AS exposed_share
    FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY model, customer_id) = 2 AS shared
          FROM model_scores JOIN contracts USING (rating_account_id) WHERE split IN ('train', 'test'))
    GROUP BY model"""

SCORE_CALIBRATION = f"""
    SELECT model, split,
           len([x FOR x IN [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[] IF score >= x])::INT AS band_no,
           count(*) AS n_rows, count(*) FILTER (label = 1) AS n_upsold, avg(score) AS predicted_rate,
           n_upsold / n_rows AS observed_rate, predicted_rate / nullif(observed_rate, 0) AS overstatement
    FROM {VALID_SCORES} GROUP BY 1, 2, 3"""
