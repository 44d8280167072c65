"""Source table schemas, declared as mappings from column name to Spark SQL type."""

ACCOUNT = "rating_account_id"
CUSTOMER = "customer_id"
LABEL = "has_done_upselling"
BRAND = "smartphone_brand"
BILLING_MONTH = "billed_period_month_d"
TOPIC = "type_subtype"

SCHEMAS = {
    "contracts": {
        ACCOUNT: "bigint",
        # Customer IDs look like decimals, but "1.10" and "1.1" are different customers.
        CUSTOMER: "string",
        "age": "bigint",
        "contract_lifetime_days": "bigint",
        "remaining_binding_days": "bigint",
        "has_special_offer": "int",
        "is_loyalty_customer": "int",
        "available_gb": "bigint",
        "gross_mrc": "double",
        BRAND: "string",
        LABEL: "int",
    },
    "monthly_usage": {
        ACCOUNT: "bigint",
        BILLING_MONTH: "string",
        "has_used_roaming": "int",
        "used_gb": "double",
        "loaded_at": "timestamp_ntz",
    },
    "interactions": {
        CUSTOMER: "string",
        TOPIC: "string",
        "n": "bigint",
        "days_since_last": "bigint",
    },
    "model_scores": {
        ACCOUNT: "bigint",
        "model": "string",
        "split": "string",
        "label": "int",
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
    "fold_scores": {
        ACCOUNT: "bigint",
        "candidate_id": "bigint",
        "fold": "int",
        "split": "string",
        "label": "int",
        "score": "double",
    },
    "model_catalog": {
        "model": "string",
        "model_family": "string",
        "list_order": "int",
        "owner_team": "string",
    },
    "search_candidates": {
        "candidate_id": "bigint",
        "max_depth": "int",
        "min_child_weight": "int",
        "gamma": "double",
        "subsample": "double",
        "colsample_bytree": "double",
        "learning_rate": "double",
        "reg_alpha": "double",
        "reg_lambda": "double",
    },
}

# Raw business tables, as opposed to stored model output.
RAW_TABLES = ("contracts", "monthly_usage", "interactions")
