"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["sensor_readings", "sensors", "trades", "shop_orders", "server_logs", "posts"]


def run_sql(folder: str, query: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.execute(query).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return [_norm(x) for x in list(v)]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(None if (x is pd.NaT) else _norm(x) for x in rec))
    return out


def _key(row):
    def one(x):
        if x is None:
            return (True, "")
        if isinstance(x, list):
            return (False, str(x))
        if isinstance(x, float):
            return (False, round(x, 6))
        return (False, x)
    return tuple(one(x) for x in row)


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "__len__") and not isinstance(a, str):
        return list(a) == list(b)
    return a == b


def assert_same_rows(spark_df, folder: str, query: str, ordered: bool = False, rel: float = 1e-9):
    got_pdf = spark_df.toPandas()
    want_pdf = run_sql(folder, query)
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got, want = rows_of(got_pdf), rows_of(want_pdf)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(close(x, y, rel) for x, y in zip(g, w)), f"{g} != {w}"
    return len(got)
