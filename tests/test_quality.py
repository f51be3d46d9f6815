"""Data-quality reports over the stored tables (no invented rows)."""

import pytest

from tests.oracle import assert_same_rows, run_sql
from zwatch.plans import quality


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_registry_gaps_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(quality.run_sensor_registry_gaps(spark, path), path, quality.SENSOR_REGISTRY_GAPS_SQL)


def test_cast_failures_count_malformed_text(spark, odd):
    got = {(r.domain, r.column_name): r for r in quality.run_cast_failures(spark, odd).collect()}
    want = run_sql(odd, quality.CAST_FAILURES_SQL_IOT).iloc[0]["failures"]
    assert got[("iot", "temperature")].failures == want > 0
    assert got[("trades", "volume")].failures > 0  # '1,000' style volumes
    assert got[("posts", "likes")].failures > 0  # '1.2k' style likes


def test_arrival_lateness(spark, sf001):
    rows = {r.domain: r for r in quality.run_arrival_lateness(spark, sf001).collect()}
    assert set(rows) == {"iot", "trades", "logs"}
    for r in rows.values():
        assert r.rows > 0 and r.max_minutes >= r.p99_minutes >= 0
    assert rows["iot"].max_minutes <= 36 * 60 + 1


def test_sensor_health_matches_pandas(spark, odd):
    import math
    import re

    import pandas as pd

    from zwatch.plans import iot

    raw = iot._raw(spark, odd)
    got = {r.sensor_id: r for r in quality.sensor_health(raw).collect()}
    pdf = raw.toPandas()
    flags = iot.iot_flags(raw).select("is_anomaly").toPandas()["is_anomaly"]
    typed = iot.readings(raw).toPandas()

    def bad_number(text):
        if text is None or text.strip(" \t\n\r\f\v") == "":
            return False
        t = text.strip(" \t\n\r\f\v")
        return not (re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) and math.isfinite(float(t)))

    failed = [
        bad_number(r.temperature) or bad_number(r.humidity) or bad_number(r.pressure)
        or (r.timestamp is not None and r.timestamp.strip(" \t\n\r\f\v") != "" and pd.isna(ts))
        for r, ts in zip(pdf.itertuples(index=False), typed["timestamp"])
    ]
    late = [(not pd.isna(ts) and (ra - ts).total_seconds() // 60 > 10)
            for ts, ra in zip(typed["timestamp"], typed["received_at"])]
    want = {}
    for sid, f, l, a in zip(pdf["sensor_id"], failed, late, flags):
        w = want.setdefault(sid, [0, 0, 0, 0])
        w[0] += 1
        w[1] += bool(f)
        w[2] += bool(l)
        w[3] += bool(a)
    assert set(got) == set(want)
    for sid, (n, f, l, a) in want.items():
        assert (got[sid].readings, got[sid].failed, got[sid].late, got[sid].alerts) == (n, f, l, a), sid
