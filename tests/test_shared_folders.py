"""Jobs on a cluster whose warehouse is a local path that all machines share, on rows that are made up for the test."""

from datetime import datetime, timedelta

import pytest

from zwatch.plans import alertreview, crossdomain, iot, jobs, nightly, orderstate, robust, trades
from zwatch.streaming import replay

START = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Forty rows of every domain a minute apart; in each, row 20 is far off in all measures."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {name: [] for name in ("sensor_readings", "trades", "shop_orders", "server_logs", "posts")}
    for i in range(40):
        at, odd = START + timedelta(minutes=i), i == 20
        time, size = str(at), str(9000 if odd else 10 + i % 3)
        rows["sensor_readings"].append((time, "S1", size, size, size, "001", at))
        rows["trades"].append((i, time, "ABCD", "50" if odd else "100", size, size, at))
        rows["shop_orders"].append((i, time, "C1", "lamp", "Home", size, "2", size, size))
        rows["server_logs"].append((time, "web1", "/a", "GET", "500" if odd else "200", size, size, "agent", "10.0.0.1", at))
        rows["posts"].append((i, time, "U1", "text", "#a|#b", size, size, str(odd), "10"))
    columns = {
        "sensor_readings": "timestamp string, sensor_id string, temperature string, humidity string, pressure string, "
                           "location string, received_at timestamp_ntz",
        "trades": "trade_id long, timestamp string, ticker string, price string, volume string, "
                  "price_change_pct string, received_at timestamp_ntz",
        "shop_orders": "order_id long, timestamp string, customer_id string, product string, category string, "
                       "quantity string, unit_price string, discount_pct string, total_amount string",
        "server_logs": "timestamp string, server_id string, endpoint string, method string, status_code string, "
                       "response_time_ms string, bytes_sent string, user_agent string, ip_address string, "
                       "received_at timestamp_ntz",
        "posts": "post_id long, timestamp string, user_id string, text string, hashtags string, likes string, "
                 "retweets string, is_bot string, follower_count string",
    }
    for name, table in rows.items():
        spark.createDataFrame(table, columns[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("run", [
    alertreview.run_alert_incidents,
    jobs.run_alert_job_entry,
    crossdomain.run_baseline_save,
    crossdomain.run_alert_store_merge,
    crossdomain.run_alerts_catalog_write,
    jobs.run_domain_dashboard_job,
    trades.run_flash_crashes,
    jobs.run_iot_alert_job,
    jobs.run_iot_guarded_alert_job,
    nightly.run_nightly_alerts,
    iot.run_iot_score_saved_baseline,
    jobs.run_iot_sensor_alert_job,
    replay.run_iot_stream_alerts,
    jobs.run_log_alert_job,
    replay.run_log_incidents_stream,
    replay.run_log_stream_alerts,
    jobs.run_order_alert_job,
    replay.run_order_stream_alerts,
    replay.run_post_stream_alerts,
    jobs.run_post_trend_job,
    orderstate.run_order_history,
    replay.run_readings_stream_dedup,
    replay.run_sensor_alert_windows_stream,
    robust.run_robust_baseline,
])
def test_jobs_write_to_a_shared_local_warehouse(spark, small_tables, monkeypatch, run):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert run(spark, small_tables).count() > 0
