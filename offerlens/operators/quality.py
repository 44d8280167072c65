"""Data quality checks that report results without rejecting or modifying rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from offerlens.functions import inline, literal, named, quote
from offerlens.operators.reshaping import missing_to_null_exprs


@dataclass(frozen=True)
class DomainRule:
    """A SQL predicate, ``test``, that a row should satisfy when none of its values in ``columns`` are missing."""

    columns: tuple[str, ...]
    test: str

    @classmethod
    def between(cls, column: str, min_value: float, max_value: float) -> DomainRule:
        """Create a rule that checks that a column is within an inclusive range."""
        return cls(
            (column,),
            f"{quote(column)} BETWEEN {literal(min_value)} AND {literal(max_value)}",
        )


def check_domains(df: DataFrame, rules: Mapping[str, DomainRule]) -> DataFrame:
    """Evaluate all rules in one pass and return one row ``(rule_name, n_passed, n_failed, n_missing)`` per rule."""
    value_exprs = missing_to_null_exprs(df)
    count_exprs = {}
    for i, rule in enumerate(rules.values()):
        is_complete = " AND ".join(
            f"{value_exprs[column]} IS NOT NULL" for column in rule.columns
        )
        count_exprs |= {
            f"tested_{i}": f"count_if({is_complete})",
            f"passed_{i}": f"count_if({is_complete} AND ({rule.test}))",
        }
    return df.agg(*named(n_rows="count(*)", **count_exprs)).select(
        inline(
            {
                "rule_name": literal(name),
                "n_passed": f"passed_{i}",
                "n_failed": f"tested_{i} - passed_{i}",
                "n_missing": f"n_rows - tested_{i}",
            }
            for i, name in enumerate(rules)
        )
    )


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row ``(n_keys, n_duplicates, max_rows_per_key)``. Null and NaN each count as a key value."""
    key_counts_df = df.groupBy(*map(quote, keys)).agg(*named(_size="count(*)"))
    return key_counts_df.agg(
        *named(
            n_keys="count(*)",
            n_duplicates="coalesce(sum(_size - 1), 0)",
            max_rows_per_key="coalesce(max(_size), 0)",
        )
    )


def key_coverage(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting the distinct non-null join keys as ``only_left``, ``only_right`` and ``in_both``.

    ``left_repeats`` counts the left rows beyond the first for each key. Tagging and grouping the keys
    takes one pre-aggregated shuffle, whereas two anti-joins take four.
    """
    tagged_df = left_df.select(*named(key=quote(key), on_left="1")).union(
        right_df.select(*named(key=quote(key), on_left="0"))
    )
    key_counts_df = (
        tagged_df.dropna()
        .groupBy("key")
        .agg(*named(n_left="sum(on_left)", n_right="sum(1 - on_left)"))
    )
    return key_counts_df.agg(
        *named(
            only_left="count_if(n_right = 0)",
            only_right="count_if(n_left = 0)",
            in_both="count_if(n_left > 0 AND n_right > 0)",
            left_repeats="coalesce(sum(greatest(n_left - 1, 0)), 0)",
        )
    )
