"""DuckDB reference queries for the plans in ``loads``."""

from tapeline.plans.candles_sql import SYMBOL_PROFILES
from tapeline.plans.common_sql import (
    CANDLE_AGGREGATES,
    CLOSE,
    FINITE_TICKS,
    TIMESTAMPED_LOG_TICKS,
    VALID_LOG_TICKS,
    POINTS,
    TIMESTAMPED_TICKS,
    VOLATILITY,
    VWAP,
    before,
    aggregate_by_interval,
    latest_per_key,
    round_half_up,
    to_utc,
)

BATCH_FULL_REBUILD = f"""
SELECT c.* EXCLUDE (weighted, spread), {round_half_up("weighted", 4)} AS vwap,
    {round_half_up("spread", 4)} AS volatility, last_price
FROM {aggregate_by_interval(TIMESTAMPED_LOG_TICKS, f"{CANDLE_AGGREGATES}, {VWAP} AS weighted, {VOLATILITY} AS spread")} c
JOIN (SELECT symbol, {CLOSE} AS last_price FROM {TIMESTAMPED_LOG_TICKS} GROUP BY symbol) USING (symbol)
"""

BATCH_MICRO_REFRESH = f"""
WITH counted AS (
    SELECT * FROM {TIMESTAMPED_LOG_TICKS}
    WHERE if(event_ms >= epoch_ms(TIMESTAMP '2025-03-03 08:00:00'),
        {before("received_at", "2025-03-03 13:30:30")},
        {before("received_at", "2025-03-03 13:20:30")}))
SELECT * FROM {aggregate_by_interval("counted", CANDLE_AGGREGATES)}
"""

RAW_LAKE_INCREMENTAL_LOAD = f"""
SELECT seq, symbol, price, volume, {to_utc("received_at")} AS received_at,
    epoch_ms(event_ms) AS event_time, event_time::DATE AS event_date
FROM {VALID_LOG_TICKS}
"""

BACKFILL_POINT_STORE = f"""
SELECT 'market_data' AS measurement, symbol, epoch_ms(event_ms) AS event_time, field,
    if(field = 'price', price, volume) AS field_value
FROM {POINTS}, (VALUES ('price'), ('volume')) AS fields(field)
WHERE isfinite(field_value)
"""

_CANDLE_KEY = "symbol, interval_label, open_time"
CANDLE_TABLE_UPSERT = f"""
WITH kept AS (
    SELECT {_CANDLE_KEY}, open_price, high_price, low_price, close_price, volume, trade_count
    FROM {latest_per_key("prior_candles", _CANDLE_KEY, "created_at DESC NULLS LAST, id DESC")}
    WHERE symbol IS NOT NULL AND interval_label IS NOT NULL AND open_time IS NOT NULL),
earlier AS (SELECT * REPLACE ({to_utc("open_time")} AS open_time) FROM kept),
computed({_CANDLE_KEY}, open_price, high_price, low_price, close_price) AS {aggregate_by_interval(TIMESTAMPED_TICKS, CANDLE_AGGREGATES)}
SELECT *, 'inserted' AS outcome FROM computed ANTI JOIN earlier USING ({_CANDLE_KEY})
UNION ALL SELECT *, 'updated' FROM computed SEMI JOIN earlier USING ({_CANDLE_KEY})
UNION ALL SELECT *, 'kept' FROM earlier ANTI JOIN computed USING ({_CANDLE_KEY})
"""

PROFILE_TABLE_UPSERT = f"""
WITH earlier AS {latest_per_key("prior_profiles", "symbol", "updated_at DESC NULLS LAST, id DESC")},
computed AS ({SYMBOL_PROFILES})
SELECT symbol, c.last_price, c.volume_total,
    if(isfinite(e.last_price) AND e.last_price > 0,
        (c.last_price - e.last_price) / e.last_price * 100, 0) AS price_change_pct,
    c.updated_at, if(e.id IS NULL, 'inserted', 'updated') AS outcome
FROM computed c LEFT JOIN earlier e USING (symbol)
UNION ALL
SELECT symbol, last_price, volume_total, 0, {to_utc("updated_at")}, 'kept'
FROM earlier ANTI JOIN computed USING (symbol)
"""

_STATS_AGGREGATES = """max(price) AS max_price, min(price) AS min_price,
    sum(volume) FILTER (isfinite(volume)) AS total_volume, count(*) AS trade_count"""
SERVING_DATABASE_LOAD = f"""
SELECT * RENAME ("interval" AS window_label, open_time AS window_start)
FROM {aggregate_by_interval(FINITE_TICKS, _STATS_AGGREGATES)} WHERE length(symbol) <= 20
"""
