"""Spark SQL expression builders.

Builders return SQL strings for use in ``where``, ``selectExpr``, ``F.expr`` and other builders.
A string is sent to the JVM in one call, whereas a ``Column`` tree takes dozens of calls per
node; on a 35-feature projection that is the difference between milliseconds and seconds.
Escape column names with :func:`quote` and values with :func:`literal`.
"""

from offerlens.functions.bands import Bands, Interval
from offerlens.functions.sql import (
    array,
    case,
    constant,
    inline,
    is_in,
    literal,
    named,
    quote,
    struct,
)
from offerlens.functions.values import (
    finite,
    flag,
    is_binary,
    is_finite,
    ratio_or_zero,
    strict_date,
    varies,
)

__all__ = [
    "Bands",
    "Interval",
    "array",
    "case",
    "constant",
    "finite",
    "flag",
    "inline",
    "is_binary",
    "is_finite",
    "is_in",
    "literal",
    "named",
    "quote",
    "ratio_or_zero",
    "strict_date",
    "struct",
    "varies",
]
