import pytest

from tests.oracle import assert_same_rows
from zwatch.plans import logs, orders, posts, trades

CASES = [
    ("trade_alerts", lambda s, f: trades.trade_alerts(trades._raw(s, f)), trades.TRADE_ALERTS_SQL, False),
    ("trade_baseline", trades.run_trade_baseline, trades.TRADE_BASELINE_SQL, False),
    ("trade_top_moves", trades.run_trade_top_moves, trades.TRADE_TOP_MOVES_SQL, True),
    ("trade_patterns", trades.run_trade_patterns, trades.TRADE_PATTERNS_SQL, False),
    ("trade_ticker_alerts", trades.run_trade_ticker_alerts, trades.TRADE_TICKER_ALERTS_SQL, False),
    ("trade_latest", lambda s, f: trades.trade_latest(trades._raw(s, f)), trades.TRADE_LATEST_SQL, False),
    ("trades_conform", trades.run_trades_conform, trades.TRADES_CONFORM_SQL, False),
    ("order_alerts", lambda s, f: orders.order_alerts(orders._raw(s, f)), orders.ORDER_ALERTS_SQL, False),
    ("order_baseline", orders.run_order_baseline, orders.ORDER_BASELINE_SQL, False),
    ("order_top_fraud", orders.run_order_top_fraud, orders.ORDER_TOP_FRAUD_SQL, True),
    ("category_revenue", orders.run_category_revenue, orders.CATEGORY_REVENUE_SQL, True),
    ("order_patterns", orders.run_order_patterns, orders.ORDER_PATTERNS_SQL, False),
    ("orders_conform", orders.run_orders_conform, orders.ORDERS_CONFORM_SQL, False),
    ("log_alerts", lambda s, f: logs.log_alerts(logs._raw(s, f)), logs.LOG_ALERTS_SQL, False),
    ("log_baseline", logs.run_log_baseline, logs.LOG_BASELINE_SQL, False),
    ("log_critical", logs.run_log_critical, logs.LOG_CRITICAL_SQL, True),
    ("log_endpoint_errors", logs.run_log_endpoint_errors, logs.LOG_ENDPOINT_ERRORS_SQL, False),
    ("log_incidents", logs.run_log_incidents, logs.LOG_INCIDENTS_SQL, False),
    ("logs_conform", logs.run_logs_conform, logs.LOGS_CONFORM_SQL, False),
    ("post_alerts", lambda s, f: posts.post_alerts(posts._raw(s, f)), posts.POST_ALERTS_SQL, False),
    ("post_baseline", posts.run_post_baseline, posts.POST_BASELINE_SQL, False),
    ("post_top_viral", posts.run_post_top_viral, posts.POST_TOP_VIRAL_SQL, True),
    ("hashtag_ranking", posts.run_hashtag_ranking, posts.HASHTAG_RANKING_SQL, True),
    ("hashtag_ranking_distinct", posts.run_hashtag_ranking_distinct, posts.HASHTAG_RANKING_DISTINCT_SQL, True),
    ("post_hashtags_exploded", posts.run_post_hashtags_exploded, posts.POST_HASHTAGS_EXPLODED_SQL, False),
    ("bot_activity", posts.run_bot_activity, posts.BOT_ACTIVITY_SQL, False),
    ("posts_conform", posts.run_posts_conform, posts.POSTS_CONFORM_SQL, False),
]


@pytest.mark.parametrize("name,query,reference,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_domain_matches_reference_sql(spark, request, folder, name, query, reference, ordered):
    path = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, path), path, reference, ordered=ordered)
    if name.endswith("_alerts"):
        assert n > 0
