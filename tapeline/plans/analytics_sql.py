"""DuckDB reference queries for the results that the plans in ``analytics`` return or estimate."""

from tapeline.plans.common_sql import (
    SANITIZED_VOLUME,
    POSITIVE_TICKS,
    OHLC_AGGREGATES,
    TIMESTAMPED_TICKS,
    VALID_TICKS,
    closes,
    latest_per_key,
    round_half_up,
)

_TRADES = f"(SELECT * REPLACE ({SANITIZED_VOLUME} AS volume) FROM {POSITIVE_TICKS})"
_HOURLY_CHANGES = f"""(
    SELECT symbol, epoch_ms(bucket_ms) AS hour_start, "close",
        ("close" - "open") / "open" * 100 AS change
    FROM {closes(3600000)})"""
_RETURNS = f"""(
    SELECT a.symbol, a.bucket_ms, ln(a."close" / b."close") AS r
    FROM {closes(3600000)} a JOIN {closes(3600000)} b
        ON a.symbol = b.symbol AND a.bucket_ms = b.bucket_ms + 3600000)"""
_PAIR_CORRELATIONS = f"""(
    SELECT a.symbol AS watched_symbol, b.symbol, count(*) AS hour_count,
        if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation,
        if(correlation IS NULL, NULL, covar_pop(a.r, b.r) / var_pop(a.r)) AS beta
    FROM {_RETURNS} a JOIN {_RETURNS} b ON a.bucket_ms = b.bucket_ms AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol HAVING count(*) >= 24)"""

ROLLING_24H_TICKER = f"""
SELECT symbol, epoch_ms(bucket_ms) AS hour_start, "close" AS last_price,
    max(high) OVER w AS high_24h, min(low) OVER w AS low_24h, sum(volume) OVER w AS volume_24h,
    (sum(trade_count) OVER w)::BIGINT AS trades_24h,
    ("close" - first_value("open") OVER w) / first_value("open") OVER w * 100 AS change_24h_pct
FROM {closes(3600000, _TRADES)}
WINDOW w AS (PARTITION BY symbol ORDER BY bucket_ms RANGE 23 * 3600000 PRECEDING)
"""

MOVING_AVERAGE_BANDS = f"""
SELECT symbol, epoch_ms(bucket_ms) AS minute_start, "close",
    if(count(*) OVER w = 20, avg("close") OVER w, NULL) AS moving_avg,
    moving_avg + 2 * stddev_pop("close") OVER w AS upper_band,
    moving_avg - 2 * stddev_pop("close") OVER w AS lower_band
FROM {closes(60000)}
WINDOW w AS (PARTITION BY symbol ORDER BY bucket_ms ROWS 19 PRECEDING)
"""

EMA_TREND = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, bucket_ms, "close", row_number() OVER (PARTITION BY symbol ORDER BY bucket_ms) n
    FROM {closes(60000)}),
averages AS (
    SELECT *, "close" AS ema_fast, "close" AS ema_slow FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.*, ema_fast + 2 / 13 * (c."close" - ema_fast),
        ema_slow + 2 / 27 * (c."close" - ema_slow)
    FROM averages a JOIN numbered c ON c.symbol = a.symbol AND c.n = a.n + 1)
SELECT symbol, epoch_ms(bucket_ms) AS minute_start, "close", ema_fast, ema_slow FROM averages
"""

REALIZED_VOLATILITY = f"""
SELECT symbol, trade_date, count(*) AS return_count, 100 * sqrt(sum(r * r)) AS realized_pct,
    100 * sqrt(sum(if(r < 0, r * r, 0))) AS downside_pct
FROM (
    SELECT symbol, epoch_ms(bucket_ms)::DATE AS trade_date,
        ln("close" / lag("close") OVER (PARTITION BY symbol, trade_date ORDER BY bucket_ms)) AS r
    FROM {closes(300000)})
WHERE r IS NOT NULL GROUP BY ALL
"""

MARKET_BREADTH_HISTORY = f"""
SELECT *, (sum(gainers - losers) OVER (ORDER BY hour_start))::BIGINT AS advance_decline
FROM (
    SELECT hour_start, count(*) AS symbol_count, count(*) FILTER (change > 0) AS gainers,
        count(*) FILTER (change < 0) AS losers, avg(change) AS avg_change_pct
    FROM {_HOURLY_CHANGES} GROUP BY ALL)
"""

HOURLY_TOP_MOVERS = f"""
SELECT hour_start, if(change_pct > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY hour_start, side ORDER BY abs(change_pct) DESC, symbol)::INTEGER
        AS place,
    symbol, change_pct, "close"
FROM (SELECT *, {round_half_up("change", 4)} AS change_pct FROM {_HOURLY_CHANGES})
WHERE change_pct <> 0 QUALIFY place <= 10
"""

RUNNING_DAILY_VWAP = f"""
SELECT seq, symbol, epoch_ms(event_ms) AS event_time, price, sum(volume) OVER w AS day_volume,
    sum(price * volume) OVER w / nullif(day_volume, 0) AS day_vwap
FROM {_TRADES}
WINDOW w AS (PARTITION BY symbol, epoch_ms(event_ms)::DATE ORDER BY event_ms, seq)
"""

TURNOVER_BARS = f"""
SELECT symbol, bar_no, epoch_ms(min(event_ms)) AS first_time, epoch_ms(max(event_ms)) AS last_time,
    {OHLC_AGGREGATES}, sum(worth)::BIGINT AS turnover, count(*) AS trade_count
FROM (
    SELECT *, floor(price * volume)::BIGINT AS worth,
        (sum(worth) OVER (PARTITION BY symbol ORDER BY event_ms, seq) - worth)::BIGINT // 100000
            AS bar_no
    FROM {_TRADES})
GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
WITH peaks AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_ms, seq) AS peak FROM {POSITIVE_TICKS})
SELECT symbol, (peak - price) / peak * 100 AS drawdown_pct,
    (SELECT epoch_ms(min(p.event_ms)) FROM peaks p WHERE p.symbol = t.symbol AND p.price = t.peak)
        AS peak_time,
    peak AS peak_price, epoch_ms(event_ms) AS trough_time, price AS trough_price
FROM {latest_per_key("peaks", "symbol", "price / peak, event_ms, seq")} t
"""

WHALE_TRADES = f"""
WITH sized AS (SELECT * FROM {_TRADES} WHERE volume > 0),
thresholds AS (
    SELECT symbol, volume AS threshold FROM sized
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY volume DESC)
        = (count(*) OVER (PARTITION BY symbol) + 999) // 1000),
whales AS (SELECT * FROM sized JOIN thresholds USING (symbol) WHERE volume >= threshold)
SELECT w.seq, w.symbol, epoch_ms(w.event_ms) AS event_time, w.price, w.volume, threshold,
    last(t.price ORDER BY t.event_ms, t.seq) AS price_after
FROM whales w LEFT JOIN {POSITIVE_TICKS} t
    ON t.symbol = w.symbol AND t.event_ms BETWEEN w.event_ms + 1 AND w.event_ms + 60000
GROUP BY ALL
"""

RETURN_CORRELATIONS = f"""
SELECT * FROM {_PAIR_CORRELATIONS} WHERE lower(watched_symbol) IN (SELECT pair_name FROM watch_list)
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT watched_symbol AS other, symbol FROM {_PAIR_CORRELATIONS} WHERE correlation >= 0.7),
reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM {POSITIVE_TICKS}
    UNION
    SELECT reach.symbol, other FROM reach JOIN links ON links.symbol = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach GROUP BY symbol
"""

APPROX_BUSIEST_PRICE_LEVELS = f"""
SELECT symbol, round(ln(price) / ln(1.001))::INTEGER AS level_no, count(*) AS level_trades,
    (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS symbol_trades
FROM {VALID_TICKS} WHERE isfinite(price) AND price > 0
GROUP BY symbol, level_no QUALIFY 50 * level_trades >= symbol_trades
"""

HOURLY_RETURNS = f"SELECT symbol, bucket_ms, r AS log_return FROM {_RETURNS}"


def _aggregate_daily_and_overall(ticks: str, aggregates: str) -> str:
    return f"""
    SELECT symbol, coalesce(day, 'all') AS period, count(*) AS trade_count, {aggregates}
    FROM (SELECT *, epoch_ms(event_ms)::DATE::VARCHAR AS day FROM {ticks})
    GROUP BY symbol, ROLLUP (day) ORDER BY symbol, period
    """


SORTED_TRADE_SIZES = _aggregate_daily_and_overall(
    f"(FROM {TIMESTAMPED_TICKS} WHERE isfinite(volume) AND volume > 0)",
    "list(volume ORDER BY volume)",
)

DISTINCT_PRICE_COUNTS = _aggregate_daily_and_overall(
    POSITIVE_TICKS, "count(DISTINCT price)"
)
