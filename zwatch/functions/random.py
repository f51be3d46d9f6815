"""Reproducible pseudo-random draws from column values.

``rand(seed)`` depends on how rows are split into partitions. These draws
hash the row's own key with the seed and a stream tag instead, so the same
key, seed and tag give the same number on any cluster and partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, stream: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) from ``xxhash64(seed, stream, keys)``."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *[_col(k) for k in keys])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def uniform_between(low: float, high: float, seed: int, stream: str, *keys: Column | str) -> Column:
    return F.lit(low) + F.lit(high - low) * uniform(seed, stream, *keys)


def normal(mean: float, sd: float, seed: int, stream: str, *keys: Column | str) -> Column:
    """Box-Muller transform of two independent draws."""
    u1 = F.lit(1.0) - uniform(seed, stream + ":a", *keys)
    u2 = uniform(seed, stream + ":b", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def exponential(mean: float, seed: int, stream: str, *keys: Column | str) -> Column:
    u = F.lit(1.0) - uniform(seed, stream, *keys)
    return F.lit(-mean) * F.log(u)


def choice_index(n: Column | int, seed: int, stream: str, *keys: Column | str) -> Column:
    """A uniform index in [0, n)."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.least(F.floor(uniform(seed, stream, *keys) * n_col).cast("long"), n_col - 1)


def weighted_choice(values: list, weights: list[float], seed: int, stream: str, *keys: Column | str) -> Column:
    """One of ``values`` with the given weights, by cumulative thresholds."""
    total = float(sum(weights))
    u = uniform(seed, stream, *keys)
    expr = None
    cumulative = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight / total
        expr = F.when(u < cumulative, F.lit(value)) if expr is None else expr.when(u < cumulative, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)
