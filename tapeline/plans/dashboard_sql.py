"""DuckDB reference queries for the plans in ``dashboard``."""

from tapeline.plans.common_sql import (
    AS_OF_MS,
    FINITE_TICKS,
    POINTS,
    bucket,
    closes,
    latest_per_key,
    round_half_up,
)

_MINUTE_BUCKET = bucket(60000)
_CHART_OPENED_MS = "epoch_ms(TIMESTAMP '2025-03-03 12:00:00')"


def _points_in_window(end_ms: str, span_ms: int, points: str = POINTS) -> str:
    return f"(FROM {points} WHERE event_ms >= {end_ms} - {span_ms} AND event_ms < {end_ms})"


def _minute_means(points: str) -> str:
    return f"(SELECT symbol, {_MINUTE_BUCKET} minute_ms, avg(price) AS price FROM {points} GROUP BY ALL)"


def _served_price_columns(time_ms: str) -> str:
    return f"""symbol, epoch_ms({time_ms}) AS point_time,
        strftime(point_time, '%H:%M:%S') AS time_label,
        {round_half_up("price", 2)} AS real_price, real_price AS predicted_price"""


def _endpoint_requests(endpoint: str) -> str:
    return f"""(
        SELECT DISTINCT * REPLACE (upper(symbol) AS symbol), epoch_us(requested_at) AS asked_us
        FROM view_requests WHERE endpoint = '{endpoint}')"""


def market_summary_sql(points: str) -> str:
    """Build the market summary query over the ``points`` relation."""
    return f"""
    SELECT pair AS id, replace(pair, 'USDT', '') AS name, lower(pair) AS symbol,
        {round_half_up("sparkline[-1]", 2)} AS current_price,
        if(sparkline[1] > 0, (sparkline[-1] - sparkline[1]) / sparkline[1] * 100, 0)
            AS price_change_pct,
        sparkline
    FROM (
        SELECT symbol AS pair, list("close" ORDER BY bucket_ms) AS sparkline
        FROM {closes(60000, _points_in_window(AS_OF_MS, 7200000, points))} GROUP BY symbol)
    """


_RECENT_POINTS = _points_in_window(AS_OF_MS, 7200000)

MARKET_SUMMARY = market_summary_sql(POINTS)

MARKET_BREADTH = f"""
SELECT count(*) AS symbol_count, count(*) FILTER (price_change_pct > 0) AS gainers,
    count(*) FILTER (price_change_pct < 0) AS losers,
    coalesce(avg(price_change_pct), 0) AS avg_change_pct
FROM ({MARKET_SUMMARY})
"""

MARKET_BOARD_PAGES = f"""
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY if(sort_desc, -1, 1)
            * CASE sort_by WHEN 'price' THEN current_price WHEN 'change' THEN price_change_pct END,
            id) AS board_rank,
    id AS symbol, current_price, price_change_pct
FROM {_endpoint_requests("summary")} JOIN ({MARKET_SUMMARY})
    ON search_text IS NULL OR contains(lower(id), lower(search_text))
        OR contains(lower(name), lower(search_text))
QUALIFY (board_rank - 1) // 10 = coalesce(page_no, 0)
"""

ACTIVE_SYMBOLS = f"SELECT DISTINCT symbol FROM {_RECENT_POINTS}"

SYMBOL_ACTIVITY_STATUS = f"""
SELECT pair_name, watched IS NOT NULL AS is_watched, coalesce(traded, 0) AS tick_count,
    epoch_ms(last_ms) AS last_time,
    CASE WHEN last_ms IS NULL THEN 'silent'
        WHEN last_ms >= {AS_OF_MS} - 10000 THEN 'live'
        WHEN last_ms >= {AS_OF_MS} - 7200000 THEN 'active'
        ELSE 'stale' END AS status
FROM (
    SELECT lower(symbol) AS pair_name, count(*) AS traded, max(event_ms) AS last_ms
    FROM {FINITE_TICKS} WHERE event_ms < {AS_OF_MS} GROUP BY ALL)
FULL JOIN (SELECT DISTINCT pair_name, true AS watched FROM watch_list) USING (pair_name)
"""

PRICE_HISTORY = f"""
SELECT {_served_price_columns(f"least(minute_ms + 60000, {AS_OF_MS})")} FROM {_minute_means(_RECENT_POINTS)}
"""

LATEST_PRICES = f"""
SELECT {_served_price_columns("event_ms")}
FROM {latest_per_key(_points_in_window(AS_OF_MS, 10000), "symbol", "event_ms DESC")}
"""

LIVE_PRICE_FEED = f"""
SELECT symbol, epoch_ms({bucket(2000)} + 2000 * later) AS poll_time,
    epoch_ms(max(event_ms)) AS point_time, {round_half_up("arg_max(price, event_ms)", 2)} AS real_price
FROM {POINTS}, range(1, 6) AS polls(later) GROUP BY ALL
"""

MINUTE_DOWNSAMPLE = f"""
SELECT symbol, epoch_ms({_MINUTE_BUCKET}) AS minute_start, arg_max(price, event_ms) AS last_price,
    avg(price) AS mean_price, count(*) AS point_count
FROM {POINTS} GROUP BY ALL
"""

LIVE_REQUEST_PRICES = f"""
SELECT request_id, r.symbol, epoch_ms(max(event_ms)) AS point_time,
    {round_half_up("arg_max(price, event_ms)", 2)} AS real_price
FROM {_endpoint_requests("live")} r LEFT JOIN {POINTS} p
    ON r.symbol = p.symbol AND event_ms * 1000 >= asked_us - 10000000 AND event_ms * 1000 < asked_us
GROUP BY ALL
"""

HISTORY_REQUEST_STATS = f"""
SELECT request_id, r.symbol, count(price) AS point_count, max(price) AS high, min(price) AS low,
    arg_min(price, minute_ms) AS first_price, arg_max(price, minute_ms) AS last_price
FROM {_endpoint_requests("history")} r LEFT JOIN {_minute_means(POINTS)} m
    ON r.symbol = m.symbol AND (minute_ms + 60000) * 1000 <= asked_us
        AND minute_ms * 1000 >= asked_us - coalesce(range_minutes, 60) * 60000000::BIGINT
GROUP BY ALL
"""

CHART_HISTORY_WITH_LIVE = f"""
WITH history AS (
    SELECT symbol, 'history' AS origin, epoch_ms(minute_ms + 60000) AS point_time,
        {round_half_up("price", 2)} AS real_price, point_time AS added_at
    FROM {_minute_means(_points_in_window(_CHART_OPENED_MS, 7200000))}),
live AS (
    SELECT symbol, 'live', point_time, real_price, poll_time FROM ({LIVE_PRICE_FEED})
    WHERE epoch_ms(poll_time) > {_CHART_OPENED_MS} AND epoch_ms(poll_time) <= {AS_OF_MS}
        AND symbol IN (SELECT symbol FROM history))
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY origin, added_at) - 1 AS point_index,
    origin, point_time, real_price
FROM (FROM history UNION ALL FROM live)
QUALIFY point_index >= count(*) OVER (PARTITION BY symbol) - 2000
"""

CHART_RANGE_STATS = f"""
WITH shown AS (
    SELECT symbol, range_minutes, {_MINUTE_BUCKET} AS minute_ms, {round_half_up("avg(price)", 2)} AS price
    FROM {POINTS}, (VALUES (15), (30), (60), (120), (240)) AS ranges(range_minutes)
    WHERE event_ms >= {AS_OF_MS} - range_minutes * 60000 AND event_ms < {AS_OF_MS}
    GROUP BY symbol, range_minutes, minute_ms),
cards AS (
    SELECT symbol, range_minutes, count(*) AS point_count,
        arg_max(price, minute_ms) AS current_price,
        max(price) FILTER (price <> 0) AS high, min(price) FILTER (price <> 0) AS low,
        nullif(arg_min(price, minute_ms), 0) AS base
    FROM shown GROUP BY ALL)
SELECT * EXCLUDE (base), if(point_count = 1, 0, (current_price - base) / base * 100) AS change_pct,
    CASE sign(change_pct) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS direction
FROM cards
"""

CHART_SCRUB_WINDOWS = f"""
SELECT symbol, row_number() OVER shown - 1 AS point_index,
    epoch_ms(minute_ms + 60000) AS point_time, price, count(*) OVER shown AS view_count,
    epoch_ms(min(minute_ms) OVER shown + 60000) AS view_start,
    max(price) OVER shown AS view_high, min(price) OVER shown AS view_low
FROM {_minute_means(POINTS)}
WINDOW shown AS (PARTITION BY symbol ORDER BY minute_ms ROWS 300 PRECEDING)
"""

CHART_EXTREMES_DOWNSAMPLE = f"""
SELECT symbol, epoch_ms(event_ms) AS event_time, slice_no, price
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY symbol ORDER BY event_ms) - 1) * 500
        // count(*) OVER (PARTITION BY symbol))::INTEGER AS slice_no
    FROM {POINTS})
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, slice_no ORDER BY event_ms),
    row_number() OVER (PARTITION BY symbol, slice_no ORDER BY event_ms DESC),
    row_number() OVER (PARTITION BY symbol, slice_no ORDER BY price, event_ms),
    row_number() OVER (PARTITION BY symbol, slice_no ORDER BY price DESC, event_ms))
"""
