import pytest

from tests.oracle import assert_same_rows
from zwatch.plans import iot


CASES = [
    ("alerts", lambda s, f: iot.iot_alerts(iot._raw(s, f)), iot.IOT_ALERTS_SQL, False),
    ("baseline", iot.run_iot_baseline, iot.IOT_BASELINE_SQL, False),
    ("summary", iot.run_iot_summary, iot.IOT_SUMMARY_SQL, False),
    ("top_sensors", iot.run_iot_top_sensors, iot.IOT_TOP_SENSORS_SQL, True),
    ("pressure", iot.run_iot_pressure_alerts, iot.IOT_PRESSURE_ALERTS_SQL, False),
    ("sensor_alerts", lambda s, f: iot.iot_sensor_alerts(iot._raw(s, f)), iot.IOT_SENSOR_ALERTS_SQL, False),
    ("sensor_ranking", iot.run_iot_sensor_ranking, iot.IOT_SENSOR_RANKING_SQL, True),
    ("sensor_baseline", iot.run_iot_sensor_baseline, iot.IOT_SENSOR_BASELINE_SQL, False),
    ("location_alerts", iot.run_location_alerts, iot.LOCATION_ALERTS_SQL, False),
    ("dedup", iot.run_readings_dedup, iot.READINGS_DEDUP_SQL, False),
    ("conform", iot.run_readings_conform, iot.READINGS_CONFORM_SQL, False),
]


@pytest.mark.parametrize("name,query,reference,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_iot_matches_reference_sql(spark, request, folder, name, query, reference, ordered):
    path = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, path), path, reference, ordered=ordered)
    if name in ("alerts", "sensor_alerts", "pressure"):
        assert n > 0
