"""Deviation scores: the core arithmetic of every anomaly rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_zscore(x: Column | str, mean: Column | str, std: Column | str) -> Column:
    """``(x - mean) / std``; NULL when x is NULL or std is 0 or undefined."""
    x, mean, std = _col(x).cast("double"), _col(mean), _col(std)
    return F.when(std > 0, (x - mean) / std)


def abs_zscore(x: Column | str, mean: Column | str, std: Column | str) -> Column:
    """``|x - mean| / std``; NULL when x is NULL or std is 0 or undefined."""
    return F.abs(signed_zscore(x, mean, std))


def guarded_zscore(x: Column | str, mean: Column | str, std: Column | str) -> Column:
    """``|x - mean| / std``, but 0.0 when std is 0 or undefined; NULL only when x is NULL."""
    x = _col(x)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(abs_zscore(x, mean, std), F.lit(0.0))
    )


def weighted_ratio(weights: Mapping[str, float], denominator: Column | str, offset: float = 1.0) -> Column:
    """``sum(w * col) / (denominator + offset)``; NULL if any input is NULL or the divisor is 0."""
    numerator = None
    for name, weight in weights.items():
        term = F.lit(weight) * _col(name).cast("double")
        numerator = term if numerator is None else numerator + term
    return F.try_divide(numerator, _col(denominator).cast("double") + F.lit(offset))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole``; NULL when the whole is 0."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole))
