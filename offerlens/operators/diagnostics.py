"""Diagnostics on stored scores: segment metrics, rule and ensemble baselines, and leakage checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerlens.functions import inline, is_in, literal, named
from offerlens.operators.metrics import evaluate, filter_valid_scores
from offerlens.operators.rules import Rule, with_rule_score
from offerlens.operators.segments import Dimensions, explode_segments, segment_exprs
from offerlens.sources.schemas import ACCOUNT, CUSTOMER
from offerlens.sources.workspace import materialize


def segment_quality(
    scores: DataFrame, contracts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compute row count, upsell rate, mean score and ROC-AUC per model and segment."""
    joined = _join_contract_attributes(
        scores, contracts.select(ACCOUNT, *named(**segment_exprs(dimensions)))
    )
    segment_scores = explode_segments(
        joined,
        {name: name for name in dimensions},
        ["model", "label", "score", "copies"],
    )
    group_keys = ["model", "dimension", "segment"]
    metrics = evaluate(segment_scores, group_keys, copies="copies")
    return metrics.select(
        *group_keys,
        "n_rows",
        *named(upsell_rate="n_positive / n_rows"),
        "mean_score",
        "roc_auc",
    )


def compare_with_rules(
    scores: DataFrame, contracts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Compare each model's ROC-AUC with that of the business rules on the same rows."""
    joined = _join_contract_attributes(
        scores, with_rule_score(contracts, rules).select(ACCOUNT, "rule_score")
    )
    score_rows = inline(
        [
            {"is_rule": "false", "score": "score"},
            {"is_rule": "true", "score": "rule_score"},
        ]
    )
    model_auc = "max(IF(is_rule, NULL, roc_auc))"
    rule_auc = "max(IF(is_rule, roc_auc, NULL))"
    return (
        evaluate(
            joined.select("model", "label", "copies", score_rows),
            ["model", "is_rule"],
            copies="copies",
        )
        .groupBy("model")
        .agg(
            *named(
                n_rows="max(n_rows)",
                model_auc=model_auc,
                rule_auc=rule_auc,
                auc_gain=f"{model_auc} - {rule_auc}",
            )
        )
    )


def ensemble_scores(
    scores: DataFrame, members: Sequence[str], name: str = "ensemble"
) -> DataFrame:
    """Return the member models' scores plus their mean as an ensemble model.

    Only accounts scored by every member with the same split and label are included.
    """
    score_columns = {f"score_{i}": member for i, member in enumerate(members)}
    pivoted = (
        filter_valid_scores(scores)
        .filter(is_in("model", members))
        .groupBy(ACCOUNT, "split", "label")
        .agg(
            *named(
                **{
                    column: f"max(IF(model = {literal(m)}, score, NULL))"
                    for column, m in score_columns.items()
                }
            )
        )
        .dropna(subset=list(score_columns))
    )
    model_by_expr = {
        **score_columns,
        f"({' + '.join(score_columns)}) / {len(score_columns)}": name,
    }
    return materialize(pivoted).select(
        ACCOUNT,
        "split",
        "label",
        inline(
            {"model": literal(model), "score": expr}
            for expr, model in model_by_expr.items()
        ),
    )


def split_overlap(scores: DataFrame, contracts: DataFrame) -> DataFrame:
    """Measure leakage per model by counting customers present in both train and test, and their test contracts."""
    account_splits = (
        scores.filter("split IN ('train', 'test')")
        .select("model", ACCOUNT, "split")
        .distinct()
    )
    customer_counts = (
        account_splits.join(contracts.select(ACCOUNT, CUSTOMER), ACCOUNT)
        .groupBy("model", CUSTOMER)
        .agg(
            *named(
                n_train="count_if(split = 'train')", n_test="count_if(split = 'test')"
            )
        )
    )
    exposed_expr = "sum(IF(n_train > 0, n_test, 0))"
    return customer_counts.groupBy("model").agg(
        *named(
            train_customers="count_if(n_train > 0)",
            test_customers="count_if(n_test > 0)",
            shared_customers="count_if(n_train > 0 AND n_test > 0)",
            test_contracts="sum(n_test)",
            exposed_contracts=exposed_expr,
            exposed_share=f"try_divide({exposed_expr}, sum(n_test))",
        )
    )


def _join_contract_attributes(scores: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join scores to contract attributes and materialize the narrow result, since ranking reads its input twice.

    Duplicates from retried writes are first collapsed into a ``copies`` count, leaving one row per account and model.
    """
    deduplicated = (
        filter_valid_scores(scores)
        .groupBy(ACCOUNT, "model", "label", "score")
        .agg(*named(copies="count(*)"))
    )
    return materialize(deduplicated.join(attributes, ACCOUNT).drop(ACCOUNT))
