"""Event times carry no zone; results must not depend on the session time zone."""

import pytest

from zwatch.plans import crossdomain, logs
from zwatch.streaming import replay

QUERIES = [crossdomain.run_domain_alert_timeline, logs.run_log_incidents, replay.run_sensor_alert_windows_stream]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_any_session_zone(spark, odd, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(str, query(spark, odd).collect())))
        assert results[0] and results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
