"""DuckDB reference queries for the exact and approximate plans in ``quality``."""

from tapeline.plans.common_sql import FINITE_TICKS, FRAMES, LOG_RECORDS, bucket, to_utc

NORMALIZE_TRADE_FRAMES = f"""
SELECT DISTINCT frame_no, outcome,
    if(outcome = 'ok', symbol, NULL) AS symbol, if(outcome = 'ok', price, NULL) AS price,
    if(outcome = 'ok', volume, NULL) AS volume, if(outcome = 'ok', event_ms, NULL) AS event_ms
FROM {FRAMES}
"""

TICK_LOG_QUARANTINE = f"""
SELECT seq, log_partition, log_offset,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN price IS NULL THEN 'no_price'
        WHEN event_ms IS NULL THEN 'no_time' END AS reason
FROM {LOG_RECORDS} WHERE reason IS NOT NULL
"""

LOG_OFFSET_GAPS = f"""
SELECT log_partition, lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
    log_offset - first_missing AS missing_count,
    {to_utc("lag(received_at) OVER w")} AS received_before, {to_utc("received_at")} AS received_after
FROM tick_log
WINDOW w AS (PARTITION BY log_partition ORDER BY log_offset, received_at)
QUALIFY missing_count > 0
"""

FEED_OUTAGES = """
SELECT make_timestamp(previous_us) AS outage_start, make_timestamp(arrival_us) AS outage_end,
    (arrival_us - previous_us) / 1e6 AS seconds
FROM (
    SELECT epoch_us(received_at) AS arrival_us,
        lag(arrival_us) OVER (ORDER BY received_at) AS previous_us
    FROM ticks)
WHERE arrival_us - previous_us > 10000000
"""

PRICE_SPIKES = f"""
SELECT seq, symbol, epoch_ms(event_ms) AS event_time, price,
    (around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) / 2 AS local_median
FROM (
    SELECT *, list_sort(list(price) OVER (
        PARTITION BY symbol ORDER BY event_ms, seq
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS around
    FROM {FINITE_TICKS})
WHERE len(around) >= 5 AND local_median > 0
    AND abs(price - local_median) > 0.025::DOUBLE * local_median
"""

BATCH_SPEED_RECONCILIATION = f"""
SELECT symbol, epoch_ms({bucket(3600000)}) AS hour_start, count(*) AS trade_count,
    count(*) FILTER (is_point) AS point_count,
    coalesce(sum(volume) FILTER (NOT is_point AND isfinite(volume)), 0) AS lost_volume,
    avg(price) AS trade_mean, avg(price) FILTER (is_point) AS point_mean
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY symbol, event_ms) AS is_point FROM {FINITE_TICKS})
GROUP BY ALL HAVING trade_count > point_count
"""

CANDLE_TABLE_CHECK = """
SELECT id, 'null_symbol' AS violation FROM prior_candles WHERE symbol IS NULL
UNION ALL SELECT id, 'null_interval' FROM prior_candles WHERE interval_label IS NULL
UNION ALL SELECT id, 'null_open_time' FROM prior_candles WHERE open_time IS NULL
UNION ALL SELECT id, 'long_symbol' FROM prior_candles WHERE length(symbol) > 20
UNION ALL SELECT id, 'long_interval' FROM prior_candles WHERE length(interval_label) > 5
UNION ALL SELECT id, 'duplicate_key' FROM prior_candles
    WHERE symbol IS NOT NULL AND interval_label IS NOT NULL AND open_time IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY symbol, interval_label, open_time) > 1
"""

SORTED_LAGS_BY_HOUR = f"""
SELECT list(arrival_ms - event_ms ORDER BY arrival_ms - event_ms)
FROM (SELECT event_ms, epoch_us(received_at) // 1000 AS arrival_ms FROM ticks)
WHERE event_ms IS NOT NULL
GROUP BY {bucket(3600000, "arrival_ms")} ORDER BY min(arrival_ms)
"""
