"""Deterministic, hash-based random values.

Each value is a hash of the seed, a salt and the row key. Unlike ``rand``, it does not depend on
partitioning or row order, so task retries produce the same values.
"""

from __future__ import annotations

from dataclasses import dataclass

from offerlens.functions.sql import literal
from offerlens.functions.values import flag

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Random values for rows identified by the ``key`` expression. Different salts give independent values."""

    key: str
    seed: int

    def bits(self, salt: str) -> str:
        """Generate a uniformly distributed 64-bit integer."""
        return f"xxhash64({literal(self.seed)}, {literal(salt)}, {self.key})"

    def uniform(self, salt: str) -> str:
        """Generate a uniformly distributed double in ``[0, 1)``."""
        return f"(shiftrightunsigned({self.bits(salt)}, {64 - _DOUBLE_BITS}) / {2**_DOUBLE_BITS}D)"

    def bernoulli(self, salt: str, probability: float | str) -> str:
        """Generate 1 with the given probability, otherwise 0. A probability of 0 never yields 1."""
        return flag(f"{self.uniform(salt)} < {probability}")
