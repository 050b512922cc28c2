"""Reproducible random draws for synthetic tables.

A generated row first gets one 64-bit key, a hash of (seed, row ids); every value
of the row is then a hash of (row key, column name[, position]).  A row's values
therefore do not depend on partitioning, task order or cluster size, a different
seed changes all of them, and each draw is a small two-input hash that compiles
into the same stage as the rest of the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of generated codes and names.
ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

_MAX_LONG = 9223372036854775807


def row_key(seed: int, *ids: Column) -> Column:
    """The 64-bit key of a generated row."""
    return F.xxhash64(F.lit(seed), *ids)


def draw(key: Column, column: str, *more: Column) -> Column:
    """A non-negative 63-bit pseudo-random integer for (row key, column, more)."""
    return F.pmod(F.xxhash64(key, F.lit(column), *more), F.lit(_MAX_LONG))


def uniform_int(key: Column, column: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi], both bounds included."""
    return (F.lit(lo) + F.pmod(F.xxhash64(key, F.lit(column)), F.lit(hi - lo + 1))).cast("bigint")


def uniform_unit(key: Column, column: str) -> Column:
    """Uniform double in [0, 1)."""
    return F.pmod(F.xxhash64(key, F.lit(column)), F.lit(1 << 53)).cast("double") / float(1 << 53)


def choice(key: Column, column: str, values: list[str]) -> Column:
    """Uniform choice from a literal list."""
    idx = F.pmod(F.xxhash64(key, F.lit(column)), F.lit(len(values))).cast("int")
    return F.get(F.array(*[F.lit(v) for v in values]), idx)


def random_text(key: Column, column: str, length: int, alphabet: str = ALPHANUMERIC) -> Column:
    """Text of ``length`` characters drawn uniformly from ``alphabet``; character i
    is a hash of (column draw, i)."""
    base = F.xxhash64(key, F.lit(column))
    chars = []
    for i in range(length):
        pos = F.pmod(F.xxhash64(base, F.lit(i)), F.lit(len(alphabet))) + 1
        chars.append(F.substring(F.lit(alphabet), pos.cast("int"), F.lit(1)))
    return F.concat(*chars) if chars else F.lit("")


def guid(key: Column, column: str) -> Column:
    """A GUID-shaped text (8-4-4-4-12 lower-case hex digits) from two draws."""
    def hex16(i: int) -> Column:
        return F.lpad(F.lower(F.hex(F.xxhash64(key, F.lit(column), F.lit(i)))), 16, "0")
    h = F.concat(hex16(0), hex16(1))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
