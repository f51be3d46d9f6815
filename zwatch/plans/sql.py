"""Reference SQL for the typed views of the raw tables.

Queries whose result can be stated in SQL carry a reference statement next
to their code; tests run it in an embedded engine over the same Parquet
files and compare. These fragments type the raw text as the conform step
does: trimmed decimal or whole-number text, exact ``yyyy-MM-dd HH:mm:ss``
times, ``true``/``false`` labels in any case.
"""

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
WHOLE_RE = r"[+-]?[0-9]+"
TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def dec(c: str) -> str:
    return f"case when regexp_full_match(trim({c}), '{DECIMAL_RE}') then try_cast(trim({c}) as double) end as {c}"


def whole(c: str, t: str = "integer") -> str:
    return f"case when regexp_full_match(trim({c}), '{WHOLE_RE}') then try_cast(trim({c}) as {t}) end as {c}"


def ts(c: str = '"timestamp"') -> str:
    return f"case when regexp_full_match({c}, '{TIME_RE}') then try_cast({c} as timestamp) end as {c}"


READINGS_TYPED = f"""select {ts()}, sensor_id, {dec('temperature')}, {dec('humidity')}, {dec('pressure')},
  location, received_at from sensor_readings"""

TRADES_TYPED = f"""select trade_id, {ts()}, ticker, {dec('price')}, {whole('volume', 'bigint')},
  {dec('price_change_pct')}, received_at from trades"""

ORDERS_TYPED = f"""select order_id, {ts()}, customer_id, product, category, {whole('quantity')},
  {dec('unit_price')}, {dec('discount_pct')}, {dec('total_amount')} from shop_orders"""

LOGS_TYPED = f"""select {ts()}, server_id, endpoint, method, {whole('status_code')}, {dec('response_time_ms')},
  {dec('bytes_sent')}, user_agent, ip_address, received_at from server_logs"""

POSTS_TYPED = f"""select post_id, {ts()}, user_id, text, hashtags, {whole('likes')}, {whole('retweets')},
  case when lower(is_bot) = 'true' then true when lower(is_bot) = 'false' then false end as is_bot,
  {dec('follower_count')} from posts"""


def zs(x: str, mean: str, std: str) -> str:
    return f"case when {std} > 0 then abs({x} - {mean}) / {std} end"


def profile_sql(typed: str, columns: list[str], text_columns: list[str]) -> str:
    """Reference SQL of a describe-style profile over a typed view."""
    parts = []
    for c in columns:
        q = f'"{c}"'
        if c in text_columns:
            parts.append(f"select '{c}' column_name, count(*) rows, count({q}) count, null::double mean, "
                         f"null::double stddev, null::double min, null::double max, min({q}) min_text, "
                         f"max({q}) max_text from t")
        else:
            parts.append(f"select '{c}', count(*), count({q}), avg({q}::double), stddev_samp({q}::double), "
                         f"min({q}::double), max({q}::double), null::varchar, null::varchar from t")
    return f"with t as ({typed}) " + " union all ".join(parts)


def quartiles_sql(typed: str, columns: list[str]) -> str:
    """Reference SQL of an interpolated quartile profile over a typed view."""
    parts = []
    for c in columns:
        q = f'"{c}"::double'
        parts.append(f"select '{c}' column_name, count({q}) count, avg({q}) mean, stddev_samp({q}) stddev, "
                     f"min({q}) min, quantile_cont({q}, 0.25) q25, quantile_cont({q}, 0.5) q50, "
                     f"quantile_cont({q}, 0.75) q75, max({q}) max from t")
    return f"with t as ({typed}) " + " union all ".join(parts)
