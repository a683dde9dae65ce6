"""A portable MinHash family h_k(x) = (a_k * (x mod P) + b_k) mod P.

The coefficients derive from SHA-256 so that any engine (Spark, DuckDB, a
test) reproduces the same signatures from the seed alone.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Mersenne prime 2^31 - 1; products a * x stay below 2^62 and fit a long.
MERSENNE_PRIME = 2147483647


def _h8(text: str) -> int:
    """First 8 hex digits of the SHA-256 of a UTF-8 string, as an integer."""
    return int(hashlib.sha256(text.encode("utf-8")).hexdigest()[:8], 16)


@lru_cache(maxsize=None)
def hash_coefficients(num_hashes: int = 180, seed: int = 1) -> tuple[tuple[int, int], ...]:
    """(a_k, b_k) for k = 0 .. num_hashes-1, with a_k >= 1."""
    p = MERSENNE_PRIME
    return tuple(
        (1 + _h8(f"{seed}:a:{k}") % (p - 1), _h8(f"{seed}:b:{k}") % p)
        for k in range(num_hashes)
    )


def minhash_sql(member: str, a: int, b: int) -> str:
    """SQL text of h(x) = (a * pmod(x, P) + b) mod P for a 64-bit member column.

    All operands stay below 2^62, inside a signed 64-bit long.
    """
    p = MERSENNE_PRIME
    return f"(({a}L * pmod(CAST({member} AS BIGINT), {p}L) + {b}L) % {p}L)"


def minhash_value(member: Column, a: int, b: int) -> Column:
    """h(x) = (a * pmod(x, P) + b) mod P for a 64-bit member id column."""
    p = F.lit(MERSENNE_PRIME).cast("long")
    return (F.lit(a).cast("long") * F.pmod(member.cast("long"), p) + F.lit(b).cast("long")) % p
