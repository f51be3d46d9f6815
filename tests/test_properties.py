"""Property tests on small generated tables (values made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zwatch.plans import iot

READINGS = "timestamp string, sensor_id string, temperature string, humidity string, pressure string, " \
           "location string, received_at timestamp_ntz"
T0 = dt.datetime(2026, 3, 1)

values = st.lists(st.one_of(st.none(), st.floats(min_value=-500, max_value=500, allow_nan=False).map(
    lambda v: f"{v:.2f}")), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def table(spark, temps, sensor="S1", partitions=1):
    rows = [("2026-03-01 00:00:00", sensor, t, "50", "1013", "001", T0) for t in temps]
    return spark.createDataFrame(rows, READINGS).repartition(partitions)


def _by_value(rows):
    return sorted(((r.temperature, r.temp_zscore) for r in rows), key=str)


@SETTINGS
@given(temps=values)
def test_one_group_equals_the_global_baseline(spark, temps):
    df = table(spark, temps)
    grouped = iot.iot_sensor_scores(df).select("temperature", "temp_zscore").collect()
    global_ = iot.iot_guarded_scores(df).select("temperature", "temp_zscore").collect()
    a, b = _by_value(grouped), _by_value(global_)
    assert [x[0] for x in a] == [x[0] for x in b]
    assert all((x[1] is None and y[1] is None) or abs(x[1] - y[1]) <= 1e-9 * max(1.0, abs(y[1]))
               for x, y in zip(a, b))


@SETTINGS
@given(temps=values, parts=st.integers(min_value=2, max_value=6))
def test_alerts_do_not_depend_on_partitioning(spark, temps, parts):
    # Repeat the values so that some of them can lie beyond three deviations.
    temps = temps + ["0.00"] * 20
    one = iot.iot_alerts(table(spark, temps, partitions=1)).select("temperature").collect()
    many = iot.iot_alerts(table(spark, temps, partitions=parts)).select("temperature").collect()
    assert sorted(r[0] for r in one) == sorted(r[0] for r in many)
