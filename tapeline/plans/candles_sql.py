"""DuckDB reference queries for the plans in ``candles``."""

from tapeline.plans.common_sql import (
    AS_OF_MS,
    CANDLE_AGGREGATES,
    CLOSE,
    OHLC_AGGREGATES,
    TIMESTAMPED_TICKS,
    VALID_TICKS,
    VOLATILITY,
    VWAP,
    before,
    bucket,
    aggregate_by_interval,
    closes,
    round_half_up,
)

OHLCV_CANDLES = f"""
SELECT symbol, "interval", open_time, open_time + to_milliseconds(width) AS close_time,
    "open", high, low, "close", volume, trade_count, avg_price,
    {round_half_up("(high - low) / nullif(low, 0) * 100", 4)} AS high_low_pct,
    {round_half_up('("close" - "open") / nullif("open", 0) * 100', 4)} AS close_change_pct
FROM {aggregate_by_interval(TIMESTAMPED_TICKS, f"width, {CANDLE_AGGREGATES}, avg(price) AS avg_price")}
"""

_STATS_AGGREGATES = f"width, {CANDLE_AGGREGATES}, avg(price) AS avg_price, {VWAP} AS weighted, {VOLATILITY} AS spread"
MARKET_STATS = f"""
SELECT symbol, "interval" AS window_label, open_time AS window_start,
    open_time + to_milliseconds(width) AS window_end, {round_half_up("weighted", 4)} AS vwap, avg_price,
    high AS max_price, low AS min_price, volume AS total_volume, trade_count,
    {round_half_up("spread", 4)} AS volatility
FROM {aggregate_by_interval(TIMESTAMPED_TICKS, _STATS_AGGREGATES)}
"""

_CHART_INTERVALS = """('1m', 60000), ('5m', 300000), ('15m', 900000),
    ('1h', 3600000), ('4h', 14400000), ('1d', 86400000)"""
CANDLE_ROLLUPS = f"""
SELECT * FROM {aggregate_by_interval(TIMESTAMPED_TICKS, f"{CANDLE_AGGREGATES}, {VWAP} AS vwap", _CHART_INTERVALS)}
"""

_START = "epoch_ms(TIMESTAMP '2025-02-26')"
_END = "epoch_ms(TIMESTAMP '2025-03-03 14:00:00')"
GAP_FILLED_CANDLES = f"""
WITH in_period AS (SELECT * FROM {TIMESTAMPED_TICKS} WHERE event_ms >= {_START} AND event_ms < {_END}),
traded AS {closes(3600000, "in_period")},
grid AS (
    SELECT symbol, unnest(range(min(bucket_ms), {_END}, 3600000)) AS hour_ms
    FROM traded GROUP BY symbol)
SELECT grid.symbol, epoch_ms(hour_ms) AS open_time,
    if(hour_ms = bucket_ms, "open", "close") AS "open",
    if(hour_ms = bucket_ms, high, "close") AS high,
    if(hour_ms = bucket_ms, low, "close") AS low,
    "close",
    if(hour_ms = bucket_ms, coalesce(volume, 0), 0) AS volume,
    if(hour_ms = bucket_ms, trade_count, 0) AS trade_count
FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND hour_ms >= bucket_ms
"""

LATE_TICK_REPAIR = f"""
SELECT symbol, epoch_ms({bucket(3600000)}) AS open_time,
    count(*) FILTER (epoch_us(received_at) >= ({bucket(14400000)} + 350 * 60000) * 1000)
        AS missed_count,
    {CANDLE_AGGREGATES}
FROM {TIMESTAMPED_TICKS} GROUP BY ALL HAVING missed_count > 0
"""

_IN_BATCH_LAYER = before("received_at", "2025-03-03 13:20:00")
BATCH_SPEED_MERGED_VIEW = f"""
SELECT symbol, epoch_ms({bucket(3600000)}) AS open_time, {OHLC_AGGREGATES}, sum(volume) AS volume,
    count(*) FILTER ({_IN_BATCH_LAYER}) AS batch_count,
    count(*) FILTER (NOT {_IN_BATCH_LAYER}) AS speed_count
FROM {TIMESTAMPED_TICKS} GROUP BY ALL
"""

SYMBOL_PROFILES = f"""
SELECT symbol, {CLOSE} AS last_price, sum(volume) AS volume_total, 0::DOUBLE AS price_change_pct,
    epoch_ms({AS_OF_MS}) AS updated_at
FROM {VALID_TICKS} GROUP BY symbol
"""

TRADE_SUMMARY_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY total_volume DESC NULLS LAST, symbol) AS volume_rank
FROM (
    SELECT symbol, count(*) AS total_trades, {round_half_up("avg(price)", 4)} AS avg_price,
        {round_half_up("sum(volume)", 2)} AS total_volume,
        epoch_ms(min(event_ms)) AS earliest_record, epoch_ms(max(event_ms)) AS latest_record
    FROM {VALID_TICKS} GROUP BY symbol)
"""
