"""Safe formatting of Spark SQL identifiers, literals and composite expressions."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_PLAIN_TEXT = re.compile(r"[\w &+,./:=\[\]{}\"-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python scalar as a SQL literal. Floats are typed as doubles, and strings are injection-safe."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Hex literals parse identically regardless of escaping and variable-substitution settings.
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def constant(value: list, data_type: str) -> str:
    """Encode a long or nested list as a single constant, which is much faster to plan than a tree of literals."""
    return f"from_json({literal(json.dumps(value, default=str))}, {literal(data_type)})"


def array(items: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def is_in(value: str, options: Iterable[object]) -> str:
    """Build an ``IN`` predicate from Python values. An empty list matches nothing."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case(branches: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {default} END" if when_clauses else default


def named(**expressions: str) -> list[Column]:
    """Convert ``name=expression`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def inline(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator column for ``select`` that explodes each input row into one row per mapping."""
    return F.inline(expr(array(map(struct, rows))))
