"""Binary label utilities: filtering, class balance and class weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from offerlens.functions import is_binary, named, quote


def filter_labelled(df: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(is_binary(quote(label)))


def filter_unlabelled(df: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is null or any value other than 0 or 1."""
    return df.filter(f"{is_binary(quote(label))} IS NOT TRUE")


def compute_class_balance(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, base rate and negative-to-positive ratio, overall or per group."""
    label_expr = quote(label)
    counts_df = df.groupBy(*by).agg(
        *named(
            n_positive=f"count_if({label_expr} = 1)",
            n_negative=f"count_if({label_expr} = 0)",
            n_unlabelled=f"count_if({is_binary(label_expr)} IS NOT TRUE)",
        )
    )
    return counts_df.select(
        "*",
        *named(
            base_rate="try_divide(n_positive, n_positive + n_negative)",
            imbalance="try_divide(n_negative, n_positive)",
        ),
    )


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per class, used to derive training weights."""

    negative: int
    positive: int

    @classmethod
    def count(cls, df: DataFrame, label: str) -> ClassCounts:
        """Count both classes in one pass."""
        return cls(
            *compute_class_balance(df, label).select("n_negative", "n_positive").first()
        )

    @property
    def total(self) -> int:
        """The number of labelled rows."""
        return self.negative + self.positive

    def require_both(self) -> ClassCounts:
        """Raise ``ValueError`` unless both classes are present."""
        if not self.negative or not self.positive:
            raise ValueError(
                f"training needs both classes, found {self.negative} negative and {self.positive} positive rows"
            )
        return self

    def balanced_weight(self, label: str) -> str:
        """Return a weight expression under which each class's weights sum to half the labelled row count."""
        return f"try_divide({self.total}D, 2 * IF({quote(label)} = 1, {self.positive}D, {self.negative}D))"

    def positive_ratio_weight(self, label: str) -> str:
        """Return a weight expression: 1 for negatives and the negative-to-positive ratio for positives."""
        return f"IF({quote(label)} = 1, try_divide({self.negative}D, {self.positive}D), 1D)"


def with_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Return the labelled rows with ``balanced_weight`` and ``pos_ratio_weight`` columns added."""
    counts = ClassCounts.count(df, label)
    return filter_labelled(df, label).select(
        "*",
        *named(
            balanced_weight=counts.balanced_weight(label),
            pos_ratio_weight=counts.positive_ratio_weight(label),
        ),
    )
