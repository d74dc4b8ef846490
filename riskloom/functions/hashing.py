"""Keyed hashing: reproducible pseudo-random numbers from (seed, key).

Sampling, folds and permutations use these instead of ``rand()`` so that a
result depends only on the seed and the row's key, never on row order,
partitioning or a lost-and-recomputed task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def key_hash(seed: int, *keys: Column | str) -> Column:
    """A 64-bit hash of the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)


def uniform(seed: int, *keys: Column | str) -> Column:
    """A double in [0, 1) determined by (seed, keys)."""
    h = key_hash(seed, *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53))


def uniform_open(seed: int, *keys: Column | str) -> Column:
    """A double in (0, 1), safe for logarithms."""
    h = key_hash(seed, *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform_open(seed * 2 + 1, *keys)
    u2 = uniform_open(seed * 2 + 2, *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)
