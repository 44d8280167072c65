"""Business definitions for the upsell study. Jobs pass these to operators as arguments."""

from datetime import date, datetime

from offerlens.functions import Bands, Interval
from offerlens.operators.preprocessing import QuantileFlag
from offerlens.operators.quality import DomainRule
from offerlens.operators.rules import Rule
from offerlens.sources.schemas import BILLING_MONTH, BRAND, LABEL

# Numeric contract attributes, in schema order.
CONTRACT_ATTRIBUTES = (
    "age",
    "contract_lifetime_days",
    "remaining_binding_days",
    "has_special_offer",
    "is_loyalty_customer",
    "available_gb",
    "gross_mrc",
)

# Reporting bands. Lower bounds are exclusive and upper bounds are inclusive.
BANDS = {
    "age_group": Bands("age", (0, 30, 45, 60, 100), ("18-30", "31-45", "46-60", "60+")),
    "contract_group": Bands(
        "contract_lifetime_days",
        (0, 365, 730, 1095, 5000),
        ("0-1yr", "1-2yr", "2-3yr", "3yr+"),
    ),
    "binding_status": Bands(
        "remaining_binding_days",
        (-1000, 0, 180, 365, 1000),
        ("Past binding", "0-6mo", "6-12mo", "12mo+"),
    ),
}

# Dimensions searched for top segments, the minimum lift to qualify, and all reporting dimensions.
TOP_SEGMENT_DIMENSIONS = {**BANDS, BRAND: BRAND}
TOP_SEGMENT_MIN_LIFT = 1.2
SEGMENT_DIMENSIONS = TOP_SEGMENT_DIMENSIONS | {
    column: column
    for column in ("available_gb", "has_special_offer", "is_loyalty_customer")
}

# Binary model features. Unlike the bands, lower bounds are inclusive and upper bounds are exclusive.
RANGE_FLAGS = {
    "is_out_of_binding": Interval("remaining_binding_days", below=0),
    "binding_ending_soon": Interval("remaining_binding_days", at_least=0, below=90),
    "age_young": Interval("age", below=35),
    "age_middle": Interval("age", at_least=35, below=55),
    "age_senior": Interval("age", at_least=55),
    "contract_new": Interval("contract_lifetime_days", below=365),
    "contract_established": Interval(
        "contract_lifetime_days", at_least=365, below=1095
    ),
    "contract_long_term": Interval("contract_lifetime_days", at_least=1095),
}

# Flags for the top quartile of monthly charge and the bottom quartile of data usage.
QUANTILE_FLAGS = {
    "is_high_value": QuantileFlag("gross_mrc", 0.75, above=True),
    "is_low_usage": QuantileFlag("used_gb_avg", 0.25, above=False),
}

# A null allowance means the tariff has none; all other attributes are imputed with their median.
FIXED_FILL_VALUES = {"available_gb": 0}

# Service topics encoded as one feature each, and the recency window for contacts in days.
TOPICS = {
    "interactions_invoice": "invoice",
    "interactions_change": "plans&extras-change",
    "interactions_details": "plans&extras-details",
    "interactions_renewal": "renewal",
}
RECENT_DAYS = 30

# If True, has_recent_interaction is computed after null days are filled with 0, so customers with no contacts get 1.
NEVER_CONTACTED_IS_RECENT = True

# One-hot encoded brands. Brevanto, the first of the five main brands, is the reference category.
BRANDS = {
    "brand_kelvoro": "Kelvoro",
    "brand_nuvexi": "Nuvexi",
    "brand_tessaro": "Tessaro",
    "brand_eplume": "ePlume",
}

# The six weighted heuristics for upsell propensity, and the baseline upsell rate.
PROPENSITY_RULES = (
    Rule("age", "< 45", 0.2),
    Rule("contract_lifetime_days", "BETWEEN 300 AND 1460", 0.15),
    Rule("remaining_binding_days", "< 60", 0.1),
    Rule("is_loyalty_customer", "= 1", 0.1),
    Rule("available_gb", "<= 20", 0.2),
    Rule("gross_mrc", "< 35", 0.1),
)
BASE_RATE = 0.07

# The documented value ranges of the raw tables.
DOMAIN_RULES = {
    "contracts": {
        "age": DomainRule.between("age", 18, 100),
        "binding": DomainRule(
            ("remaining_binding_days", "contract_lifetime_days"),
            "abs(double(remaining_binding_days)) < contract_lifetime_days",
        ),
        "charge": DomainRule.between("gross_mrc", 5, 70),
        "allowance": DomainRule.between("available_gb", 0, 50),
        "offer": DomainRule.between("has_special_offer", 0, 1),
        "loyalty": DomainRule.between("is_loyalty_customer", 0, 1),
        "label": DomainRule.between(LABEL, 0, 1),
    },
    "monthly_usage": {
        "month": DomainRule(
            (BILLING_MONTH,),
            f"length({BILLING_MONTH}) = 10 AND {BILLING_MONTH} RLIKE '^[0-9]{{4}}-(0[1-9]|1[0-2])-01'",
        ),
        "usage": DomainRule.between("used_gb", 0, 70),
        "roaming": DomainRule.between("has_used_roaming", 0, 1),
    },
    "interactions": {
        "contacts": DomainRule.between("n", 1, 10),
        "recency": DomainRule.between("days_since_last", 0, 180),
    },
}

# The first and last billing month of the study.
FIRST_MONTH = date(2024, 4, 1)
LAST_MONTH = date(2024, 7, 1)

# Billing rows issued before this cutoff belong to the first delivery; all others belong to the second.
DELIVERY_CUTOFF = datetime(2024, 8, 1)

# Cutoff for the initial build of the dated usage table, and the date range refreshed afterwards (end exclusive).
FIRST_BUILD_CUTOFF = datetime(2024, 8, 3)
REFRESH_WINDOW = (date(2024, 5, 1), date(2024, 7, 1))

# The model used for campaigns, and the score thresholds for the targeting plan and the threshold sweep.
CAMPAIGN_MODEL = "boosted"
TARGETING_THRESHOLDS = (0.1, 0.2, 0.3, 0.5)
SWEEP_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7)

# The score threshold for each published target list version, and the version marked as latest.
TARGET_LIST_VERSIONS = {1: 0.2, 2: 0.3, 3: 0.5}
LATEST_TARGET_LIST = 2
