"""Service contacts: per-customer features and upsell rates by contact topic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from offerlens.functions import flag, literal, named, quote
from offerlens.operators.joins import salted_lookup_join
from offerlens.operators.labels import filter_labelled
from offerlens.operators.segments import with_lift
from offerlens.presets import RECENT_DAYS, TOPICS
from offerlens.sources.schemas import ACCOUNT, CUSTOMER, LABEL, TOPIC


def contact_aggregates(
    topics: Mapping[str, str] = TOPICS, recent_days: int = RECENT_DAYS
) -> dict[str, str]:
    """Return the per-customer aggregate expression for each contact feature, in feature order."""
    topic_totals = {
        name: f"sum(IF({TOPIC} = {literal(topic)}, n, 0))"
        for name, topic in topics.items()
    }
    return {
        "total_interactions": "sum(n)",
        "avg_interactions_per_type": "avg(n)",
        "max_interactions_type": "max(n)",
        "days_since_last_contact": "min(days_since_last)",
        **topic_totals,
        "has_any_interaction": "1",
        "interaction_diversity": " + ".join(
            flag(f"{total} > 0") for total in topic_totals.values()
        )
        or "0",
        "recent_contact": flag(f"min(days_since_last) < {recent_days}"),
    }


def contact_features(
    interactions: DataFrame,
    topics: Mapping[str, str] = TOPICS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Compute contact features per non-null customer ID in a single aggregation. Supports streaming input."""
    valid_interactions = interactions.filter(f"{CUSTOMER} IS NOT NULL")
    return valid_interactions.groupBy(CUSTOMER).agg(
        *named(**contact_aggregates(topics, recent_days))
    )


def attach_contacts(contracts: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join customer features onto contracts, using a salted join because resellers are hot keys."""
    return salted_lookup_join(contracts, features, [CUSTOMER], "left", spread=ACCOUNT)


def zero_filled_contacts(
    features: Iterable[str],
    recent_days: int = RECENT_DAYS,
    never_contacted_is_recent: bool = True,
) -> dict[str, str]:
    """Return expressions that fill null contact features with 0, followed by ``has_recent_interaction``.

    By default the flag is computed after the fill, which turns "never" into "0 days ago", so it is 1 for
    customers without any contact. ``never_contacted_is_recent=False`` computes it before the fill.
    """
    fill_exprs = {name: f"coalesce({quote(name)}, 0)" for name in features}
    days_expr = (
        fill_exprs["days_since_last_contact"]
        if never_contacted_is_recent
        else "days_since_last_contact"
    )
    return fill_exprs | {"has_recent_interaction": flag(f"{days_expr} < {recent_days}")}


def topic_rates(
    contracts: DataFrame, interactions: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute contract upsell rate and lift by the topic and recency of the customer's contacts.

    Both sides are aggregated by customer before the join, so a reseller joins as a single row.
    """
    customer_topics = (
        interactions.dropna(subset=[CUSTOMER, TOPIC])
        .groupBy(CUSTOMER, TOPIC)
        .agg(*named(n="sum(n)", recent=flag(f"min(days_since_last) < {recent_days}")))
        .filter("n > 0")
    )
    contract_counts = (
        filter_labelled(contracts, LABEL)
        .groupBy(CUSTOMER)
        .agg(*named(held="count(*)", upsold=f"sum({LABEL})"))
    )
    rates = (
        customer_topics.join(contract_counts, CUSTOMER)
        .groupBy(TOPIC, "recent")
        .agg(
            *named(
                n_contracts="sum(held)",
                n_upsold="sum(upsold)",
                upsell_rate="sum(upsold) / sum(held)",
            )
        )
    )
    return with_lift(rates, contracts, LABEL)
