"""Physical-plan checks: no Python evaluation and no window over the whole table."""

import contextlib
import io
import re

import pytest

from zwatch.plans import crossdomain, iot, logs, orders, posts, trades

QUERIES = [
    iot.run_iot_summary, iot.run_iot_top_sensors, iot.run_iot_sensor_ranking, iot.run_iot_quartiles,
    iot.run_location_alerts, trades.run_trade_ticker_alerts, trades.run_trade_patterns,
    orders.run_order_top_fraud, orders.run_category_revenue, logs.run_log_incidents,
    logs.run_log_endpoint_errors, posts.run_hashtag_ranking, posts.run_bot_activity,
    crossdomain.run_unified_alerts, crossdomain.run_entity_alert_ranking,
    crossdomain.run_cross_domain_correlation, crossdomain.run_rule_hit_rates,
]


def is_partitioned_window(line: str) -> bool:
    """``Window [exprs], [partition keys], [order]``; without keys the middle group is missing."""
    tail = line.rsplit(" AS ", 1)[-1]
    groups = re.findall(r"\], \[([^\[\]]*)", tail)
    return len(groups) == 2 and groups[0].strip() != ""


def test_window_check_rejects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("x", F.sum("id").over(Window.orderBy("id")))
    lines = [line for line in plan_text(df).splitlines() if "Window [" in line]
    assert lines and not any(is_partitioned_window(line) for line in lines)
    ok = spark.range(10).withColumn("x", F.sum("id").over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert all(is_partitioned_window(line) for line in plan_text(ok).splitlines() if "Window [" in line)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "PythonUDF" not in text and "EvalPython" not in text
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line):
            assert is_partitioned_window(line), line


def test_reads_only_needed_columns(spark, sf001):
    text = plan_text(iot.run_iot_top_sensors(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("pressure" not in s and "received_at" not in s for s in schemas)
