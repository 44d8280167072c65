"""Numeric binning: right-closed bands for reports and left-closed intervals for indicator features."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from offerlens.functions.sql import case, literal, quote
from offerlens.functions.values import flag, is_finite


@dataclass(frozen=True)
class Bands:
    """Labelled ``(lower, upper]`` bins for a column, unlike the left-closed bins of MLlib's ``Bucketizer``."""

    column: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                f"{len(self.labels)} bands of {self.column} need {len(self.labels) + 1} edges"
            )
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"the edges of {self.column} must increase")

    def label(self) -> str:
        """Build the band label expression, which is null for missing or out-of-range values."""
        value = quote(self.column)
        return case(
            (
                f"{value} > {literal(lower)} AND {value} <= {literal(upper)}",
                literal(name),
            )
            for (lower, upper), name in zip(pairwise(self.edges), self.labels)
        )


@dataclass(frozen=True)
class Interval:
    """A ``[at_least, below)`` range on a column. Either bound may be omitted."""

    column: str
    at_least: float | None = None
    below: float | None = None

    def flag(self) -> str:
        """Build an indicator that is 1 inside the interval and 0 for missing or out-of-range values."""
        value = quote(self.column)
        conditions = [is_finite(value)]
        if self.at_least is not None:
            conditions.append(f"{value} >= {literal(self.at_least)}")
        if self.below is not None:
            conditions.append(f"{value} < {literal(self.below)}")
        return flag(" AND ".join(conditions))
