"""DuckDB reference queries for the plans in ``streams``."""

from tapeline.plans.candles_sql import MARKET_STATS
from tapeline.plans.common_sql import (
    CANDLE_AGGREGATES,
    CLOSE,
    SANITIZED_VOLUME,
    FINITE_TICKS,
    RULE_MATCH_CONDITION,
    FRAMES,
    FINITE_LOG_TICKS,
    LOG_RECORDS,
    VALID_LOG_TICKS,
    OPEN,
    POSITIVE_TICKS,
    PREDICTED_PRICE,
    TIMESTAMPED_TICKS,
    VALID_TICKS,
    before,
    bucket,
    aggregate_by_interval,
    closes,
    latest_per_key,
    round_half_up,
    apply_rule_edits,
    with_heuristic_scores,
    to_utc,
)
from tapeline.plans.dashboard_sql import MINUTE_DOWNSAMPLE, market_summary_sql

INGEST_TRADE_FEED = f"""
SELECT frame_no, symbol, price, volume, event_ms FROM {FRAMES}
WHERE outcome = 'ok' AND lower(symbol) IN (SELECT pair_name FROM watch_list)
"""

STREAM_PARSED_TICKS = f"SELECT seq, symbol, price, volume, event_ms FROM {LOG_RECORDS}"

STREAM_MARKET_DATA = f"""
SELECT symbol, epoch_ms(event_ms) AS event_time, price, volume
FROM {latest_per_key(FINITE_LOG_TICKS, "symbol, event_ms")}
"""

STREAM_MARKET_SUMMARY = market_summary_sql(
    latest_per_key(FINITE_LOG_TICKS, "symbol, event_ms")
)

SERVE_STORED_PRICES = f"""
WITH seen AS (
    SELECT request_id, endpoint, r.symbol, asked_us, event_ms, price
    FROM (
        SELECT DISTINCT request_id, endpoint, upper(symbol) symbol, epoch_us(requested_at) asked_us
        FROM view_requests) r
    JOIN {latest_per_key(FINITE_LOG_TICKS, "symbol, event_ms")} p ON r.symbol = p.symbol
        AND asked_us - event_ms * 1000 BETWEEN 1 AND if(endpoint = 'live', 10, 7200) * 1e6),
answers AS (
    SELECT request_id, endpoint, symbol,
        least(({bucket(60000)} + 60000) * 1000, asked_us) AS point_us, avg(price) AS price
    FROM seen WHERE endpoint = 'history' GROUP BY ALL
    UNION ALL
    SELECT request_id, endpoint, symbol, max(event_ms) * 1000, arg_max(price, event_ms)
    FROM seen WHERE endpoint = 'live' GROUP BY ALL),
lines AS (
    SELECT symbol, regr_intercept(close_price, open_price) AS intercept,
        regr_slope(close_price, open_price) AS slope
    FROM prior_candles
    WHERE interval_label = '1h' AND isfinite(open_price) AND isfinite(close_price)
    GROUP BY symbol HAVING count(DISTINCT open_price) >= 10)
SELECT request_id, endpoint, symbol, make_timestamp(point_us) AS point_time,
    {round_half_up("price", 2)} AS real_price,
    {round_half_up("coalesce(intercept + slope * price, price)", 2)} AS predicted_price
FROM answers LEFT JOIN lines USING (symbol)
"""

POINT_STORE_COMPACTION = f"""
SELECT symbol, epoch_ms(event_ms)::DATE AS event_date, count(*) AS point_count,
    epoch_ms(min(event_ms)) AS first_time, epoch_ms(max(event_ms)) AS last_time,
    avg(price) AS mean_price, sum(volume) FILTER (isfinite(volume)) AS total_volume
FROM {latest_per_key(FINITE_LOG_TICKS, "symbol, event_ms")} GROUP BY ALL
"""

STREAM_PRICE_PREDICTIONS = f"""
SELECT symbol, trend AS trend_direction, epoch_ms(event_ms) AS event_time, price AS current_price,
    predicted_price, confidence
FROM {latest_per_key(with_heuristic_scores(FINITE_LOG_TICKS), "symbol, trend, event_ms")}
"""

STREAM_LATEST_PRICES = f"""
SELECT symbol, epoch_ms(event_ms) AS event_time, price, seq
FROM {latest_per_key(FINITE_LOG_TICKS, "symbol", "event_ms DESC, seq DESC")}
"""

STREAM_PRICE_ALERTS = f"""
SELECT id::VARCHAR AS message_key, id AS alert_id, seq, user_id, symbol, target_value,
    price, volume, event_ms
FROM {VALID_LOG_TICKS} JOIN user_alerts USING (symbol) WHERE is_active AND {RULE_MATCH_CONDITION}
"""

STREAM_ALERTS_WITH_RULE_EDITS = f"""
WITH applied AS (SELECT * FROM alert_edits WHERE {before("edited_at", "2025-03-01")}),
rules AS (
    SELECT * RENAME (id AS alert_id), true AS early FROM user_alerts
    UNION ALL BY NAME SELECT *, false AS early FROM {apply_rule_edits("applied")})
SELECT alert_id, seq, symbol, price, volume, target_value
FROM {VALID_LOG_TICKS} JOIN rules USING (symbol)
WHERE is_active AND {RULE_MATCH_CONDITION} AND early = {before("received_at", "2025-03-01")}
"""

STREAM_ONE_SHOT_ALERTS = f"""
WITH fired AS (SELECT * FROM {VALID_TICKS} JOIN user_alerts USING (symbol) WHERE is_active AND {RULE_MATCH_CONDITION})
SELECT id AS alert_id, user_id, seq, price, {to_utc("received_at")} AS received_at
FROM {latest_per_key("fired", "id", "received_at, seq")}
"""

STREAM_RESEND_DEDUP = f"""
SELECT seq, symbol, price, volume, event_ms, {to_utc("received_at")} AS received_at
FROM {latest_per_key(FINITE_TICKS, "symbol, event_ms, price, volume", "received_at, seq")}
"""

STREAM_CANDLES = (
    f"SELECT * FROM {aggregate_by_interval(TIMESTAMPED_TICKS, CANDLE_AGGREGATES)}"
)

STREAM_MARKET_STATS = MARKET_STATS

# Which late ticks are dropped depends on micro-batch boundaries. A single batch drops none.
BACKLOG_CLOSED_WINDOW_STATS = f"""
WITH used AS (
    SELECT *, {SANITIZED_VOLUME} AS weight, {bucket(3600000)} AS hour_ms FROM {FINITE_TICKS}
    WHERE event_ms * 1000 <= epoch_us(received_at) + 60000000)
SELECT symbol, epoch_ms(hour_ms) AS window_start, epoch_ms(hour_ms + 3600000) AS window_end,
    count(*) AS trade_count, min(price) AS min_price, max(price) AS max_price,
    sum(price * weight) / nullif(sum(weight), 0) AS vwap
FROM used WHERE hour_ms + 4200000 <= (SELECT max(event_ms) FROM used) GROUP BY ALL
"""

STREAM_MINUTE_PRICES = MINUTE_DOWNSAMPLE

STREAM_LIVE_PERIODS = f"""
WITH marked AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY symbol ORDER BY event_ms) AS pause
    FROM {FINITE_TICKS}),
numbered AS (
    SELECT *, count(*) FILTER (pause > 10000) OVER (PARTITION BY symbol ORDER BY event_ms) AS run
    FROM marked)
SELECT symbol, epoch_ms(min(event_ms)) AS first_time, epoch_ms(max(event_ms)) AS last_time,
    count(*) AS tick_count, max(price) AS high, min(price) AS low
FROM numbered GROUP BY symbol, run
"""

STREAM_SLIDING_CHANGE = f"""
SELECT symbol, epoch_ms({bucket(600000)} + 600000 * later) AS window_end,
    {OPEN} AS first_price, {CLOSE} AS last_price,
    if(first_price > 0, (last_price - first_price) / first_price * 100, 0) AS change_pct,
    count(*) AS trade_count
FROM {FINITE_TICKS}, range(1, 13) AS steps(later) GROUP BY symbol, window_end
"""

STREAM_PREDICTION_OUTCOMES = f"""
WITH closing AS (
    SELECT symbol, {bucket(60000)} AS minute_ms, price, volume, {PREDICTED_PRICE} AS predicted
    FROM {latest_per_key(POSITIVE_TICKS, f"symbol, {bucket(60000)}", "event_ms DESC, seq DESC")})
SELECT a.symbol, epoch_ms(a.minute_ms) AS minute_start, a.price AS "close",
    a.predicted AS predicted_price, b.price AS next_close,
    (a.predicted > a.price) = (b.price > a.price) AS is_hit
FROM closing a LEFT JOIN closing b ON a.symbol = b.symbol AND b.minute_ms = a.minute_ms + 60000
WHERE isfinite(a.volume)
"""

_IS_TRAINING = before("received_at", "2025-03-02")
STREAM_SAVED_MODEL_SCORING = f"""
WITH training AS (SELECT * FROM {POSITIVE_TICKS} WHERE {_IS_TRAINING}),
pairs AS (
    SELECT symbol, lag("close") OVER (PARTITION BY symbol ORDER BY bucket_ms) AS x, "close" AS y
    FROM {closes(60000, "training")} QUALIFY x IS NOT NULL),
fits AS (
    SELECT symbol, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM pairs GROUP BY symbol HAVING count(*) >= 20 AND min(x) < max(x))
SELECT seq, symbol, price, b IS NOT NULL AS has_model,
    {round_half_up("coalesce(a + b * price, price)", 2)} AS predicted_price
FROM {POSITIVE_TICKS} LEFT JOIN fits USING (symbol) WHERE NOT {_IS_TRAINING}
"""
