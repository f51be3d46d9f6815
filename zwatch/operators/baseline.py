"""Fitting baselines and attaching them to rows.

A baseline is the mean and sample standard deviation (n - 1) of one or more
metrics, over the whole table or per key. Metrics are given as a mapping of
output prefix to column, e.g. ``{"temp": "temperature"}`` gives
``temp_mean`` and ``temp_std``. NULL values are left out; a deviation is
NULL with fewer than two values.

Fitting is one aggregation with partial (map-side) aggregation, so a hot key
costs no more than any other. Attaching never shuffles the fact rows when
the baseline is small: a global baseline is exactly one row and is
broadcast; a per-key baseline is broadcast after its row count is checked,
and above the limit the rows of hot keys are split off and joined by
broadcast while the rest take a shuffle join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zwatch.functions.scores import abs_zscore, guarded_zscore
from zwatch.session import materialize

# Largest per-key baseline, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 500_000

# A key is hot when it holds more than this share of all rows.
HOT_KEY_SHARE = 0.01

ROWS = "_rows"


def _metric_col(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def baseline_aggregates(metrics: Mapping[str, Column | str], count: bool = False) -> list[Column]:
    out = []
    for prefix, column in metrics.items():
        value = _metric_col(column)
        out.append(F.avg(value).alias(f"{prefix}_mean"))
        out.append(F.stddev_samp(value).alias(f"{prefix}_std"))
        if count:
            out.append(F.count(value).alias(f"{prefix}_n"))
    return out


def fit_baseline(df: DataFrame, metrics: Mapping[str, Column | str], count: bool = False) -> DataFrame:
    """One row: ``<prefix>_mean, <prefix>_std`` (and ``<prefix>_n``) per metric."""
    return df.agg(*baseline_aggregates(metrics, count))


def fit_group_baseline(df: DataFrame, metrics: Mapping[str, Column | str], by: Sequence[str]) -> DataFrame:
    """One row per key (NULL keys form one group), plus ``_rows``, the group's row count."""
    return df.groupBy(*by).agg(*baseline_aggregates(metrics), F.count(F.lit(1)).alias(ROWS))


def attach_baseline(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Give every row the columns of a one-row baseline.

    A global aggregate always has exactly one row, so broadcasting it is
    bounded whatever the table size.
    """
    return df.crossJoin(F.broadcast(baseline))


def _null_safe_join(df: DataFrame, baseline: DataFrame, by: Sequence[str], hint: str | None) -> DataFrame:
    renamed = baseline.select(*[F.col(k).alias(f"_b_{k}") for k in by],
                              *[c for c in baseline.columns if c not in by])
    if hint == "broadcast":
        renamed = F.broadcast(renamed)
    cond = None
    for k in by:
        term = df[k].eqNullSafe(renamed[f"_b_{k}"])
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_b_{k}" for k in by])


def attach_group_baseline(
    df: DataFrame,
    baseline: DataFrame,
    by: Sequence[str],
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    hot_key_share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Left-join each row to its key's baseline row; NULL keys match each other.

    ``baseline`` should be materialized (see ``materialize``) because its
    size is checked before the join is planned. Rows whose key is missing
    from the baseline keep NULL statistics.
    """
    groups = baseline.count()
    if groups <= max_broadcast_rows:
        return _null_safe_join(df, baseline, by, "broadcast")
    if ROWS not in baseline.columns:
        return _null_safe_join(df, baseline, by, None)
    # Too many keys to broadcast: split off the hot keys. At most
    # 1 / hot_key_share keys can each hold that share, so they broadcast.
    total = baseline.agg(F.sum(ROWS)).first()[0] or 0
    hot_limit = max(1, int(total * hot_key_share))
    hot = baseline.where(F.col(ROWS) > hot_limit)
    cold = baseline.where(F.col(ROWS) <= hot_limit)
    marked = _null_safe_join(df, hot.withColumn("_hot", F.lit(True)), by, "broadcast")
    hot_rows = marked.where(F.col("_hot")).drop("_hot")
    cold_rows = marked.where(F.col("_hot").isNull()).select(*df.columns)
    return hot_rows.unionByName(_null_safe_join(cold_rows, cold, by, None))


def score_columns(metrics: Mapping[str, Column | str], guard: bool = False, suffix: str = "_zscore") -> dict[str, Column]:
    """``<prefix>_zscore`` for each metric against attached ``_mean``/``_std`` columns."""
    score = guarded_zscore if guard else abs_zscore
    return {
        f"{prefix}{suffix}": score(_metric_col(column), F.col(f"{prefix}_mean"), F.col(f"{prefix}_std"))
        for prefix, column in metrics.items()
    }


def stat_columns(metrics: Mapping[str, Column | str]) -> list[str]:
    return [f"{p}_{s}" for p in metrics for s in ("mean", "std")]


def zscores(df: DataFrame, metrics: Mapping[str, Column | str], baseline: DataFrame | None = None,
            guard: bool = False) -> DataFrame:
    """Append a global z-score per metric (fitting the baseline unless one is given)."""
    stats = baseline if baseline is not None else fit_baseline(df, metrics)
    scored = attach_baseline(df, stats.select(*stat_columns(metrics)))
    return scored.withColumns(score_columns(metrics, guard)).drop(*stat_columns(metrics))


def group_zscores(df: DataFrame, metrics: Mapping[str, Column | str], by: Sequence[str],
                  guard: bool = True, baseline: DataFrame | None = None) -> DataFrame:
    """Append a z-score per metric against each row's own group.

    With ``guard`` (the default), a zero or undefined deviation, or a key
    missing from the baseline, scores 0.0; a NULL value scores NULL.
    """
    stats = baseline if baseline is not None else materialize(fit_group_baseline(df, metrics, by))
    keep = [*by, *stat_columns(metrics)] + ([ROWS] if ROWS in stats.columns else [])
    scored = attach_group_baseline(df, stats.select(*keep), by)
    return scored.withColumns(score_columns(metrics, guard)).drop(*stat_columns(metrics), ROWS)
