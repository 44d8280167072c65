"""SQL expressions for missing and constant values, flags, ratios and dates."""

from __future__ import annotations

from offerlens.functions.sql import literal

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_finite(expr: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return f"(abs(double({expr})) < double('inf'))"


def finite(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(expr)}, {expr}, NULL)"


def is_binary(label: str) -> str:
    """Check whether a label is a known outcome, i.e. exactly 0 or 1."""
    return f"({label} IN (0, 1))"


def flag(condition: str) -> str:
    """Convert a condition to an indicator: 1 if true, 0 if false or null."""
    return f"IF({condition}, 1, 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def varies(expr: str) -> str:
    """Build an aggregate that checks whether values differ beyond the rounding error of averaging equal values."""
    return f"(max({expr}) - min({expr}) > 1e-12 * greatest(abs(min({expr})), abs(max({expr}))))"


def strict_date(expr: str) -> str:
    """Parse a strict YYYY-MM-DD date, returning null if invalid. A plain cast would also accept ``2024-4``."""
    return f"IF({expr} RLIKE {literal(_ISO_DATE)}, try_cast({expr} AS date), NULL)"
