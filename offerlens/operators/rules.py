"""Propensity scoring from weighted business rules, and outcomes simulated from those scores."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from offerlens.functions import flag, is_finite, literal, named, quote
from offerlens.functions.draws import KeyedRandom
from offerlens.operators.sampling import SEED


@dataclass(frozen=True)
class Rule:
    """Adds ``weight`` to the score if ``column`` satisfies ``test``, such as ``< 45``. Missing values never match."""

    column: str
    test: str
    weight: float

    def holds(self) -> str:
        """Return the rule as a SQL predicate."""
        return f"({is_finite(quote(self.column))} AND {quote(self.column)} {self.test})"


def with_rule_score(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule_score``, the total weight of the matching rules clamped to [0, 1], and ``n_rules``, their count.

    Weights are summed as scaled integers, so 0.1 + 0.2 ties exactly with 0.15 + 0.15 when scores are ranked.
    """
    weights = [Fraction(str(rule.weight)) for rule in rules]
    scale = math.lcm(*(weight.denominator for weight in weights))
    scaled_sum = " + ".join(
        f"IF({rule.holds()}, {weight * scale}L, 0L)"
        for rule, weight in zip(rules, weights)
    )
    return df.select(
        "*",
        *named(
            rule_score=f"least(greatest(({scaled_sum}) / {scale}L, 0D), 1D)",
            n_rules=" + ".join(flag(rule.holds()) for rule in rules),
        ),
    )


def draw_calibrated_outcomes(
    df: DataFrame, score: str, key: str, target_rate: float, seed: int = SEED
) -> DataFrame:
    """Sample Bernoulli outcomes from scores rescaled to give a positive rate of about ``target_rate``.

    ``first_draw`` is sampled from the raw scores. Its mean determines the factor that scales each score
    to a ``probability``, from which ``drawn`` is sampled independently.
    """
    rng = KeyedRandom(quote(key), seed)
    uncalibrated_df = df.select(
        "*", *named(first_draw=rng.bernoulli("first draw", quote(score)))
    )
    observed_rate = uncalibrated_df.selectExpr("avg(first_draw)").first()[0]
    scale_factor = target_rate / observed_rate if observed_rate else 1.0
    calibrated_df = uncalibrated_df.select(
        "*", *named(probability=f"least({quote(score)} * {literal(scale_factor)}, 1D)")
    )
    return calibrated_df.select(
        "*", *named(drawn=rng.bernoulli("calibrated draw", "probability"))
    )
