"""DuckDB reference queries for the outputs and forecast labels of the ``predictions`` plans."""

from tapeline.plans.common_sql import (
    FINITE_TICKS,
    POSITIVE_TICKS,
    PREDICTED_PRICE,
    TREND,
    VOLATILITY,
    bucket,
    closes,
    round_half_up,
    with_heuristic_scores,
)

SCORE_TICKS = f"""
SELECT seq, symbol, price, volume, predicted_price, trend, confidence AS confidence_score
FROM {with_heuristic_scores("ticks")}
"""

CUSTOM_MODEL_FORECASTS = f"""
SELECT symbol, epoch_ms(bucket_ms) AS minute_start, "close",
    "close" + coalesce(drift, 0) AS predicted_price,
    CASE WHEN drift > 0 THEN 'UP' WHEN drift <= 0 THEN 'DOWN' ELSE 'UNKNOWN' END AS trend,
    CASE trend WHEN 'UP' THEN rises WHEN 'DOWN' THEN 15 - rises ELSE 0 END / 15 AS confidence_score
FROM (
    SELECT *, if(count(step) OVER recent = 15, quantile_disc(step, 0.5) OVER recent, NULL) AS drift,
        count(*) FILTER (step > 0) OVER recent AS rises
    FROM (
        SELECT *, "close" - lag("close") OVER (PARTITION BY symbol ORDER BY bucket_ms) AS step
        FROM {closes(60000, FINITE_TICKS)})
    WINDOW recent AS (PARTITION BY symbol ORDER BY bucket_ms ROWS 14 PRECEDING))
"""

PREDICTION_BACKTEST = f"""
SELECT symbol, trend, count(*) AS prediction_count, count(outcome) AS resolved_count,
    count(*) FILTER (if(trend = 'DOWN', outcome <= price, outcome > price)) AS hit_count,
    avg(100 * abs(predicted - outcome) / outcome) AS error_pct,
    avg(100 * abs(price - outcome) / outcome) AS naive_error_pct
FROM (
    SELECT t.symbol, price, {PREDICTED_PRICE} AS predicted, {TREND} AS trend,
        if(later_ms <= event_ms + 120000, later_price, NULL) AS outcome
    FROM (SELECT * FROM {POSITIVE_TICKS} WHERE isfinite(volume)) t
    ASOF LEFT JOIN (
        SELECT symbol, event_ms AS later_ms, arg_min(price, seq) AS later_price
        FROM {POSITIVE_TICKS} GROUP BY ALL) later
    ON t.symbol = later.symbol AND event_ms + 60000 <= later_ms)
GROUP BY ALL
"""

WALK_FORWARD_AUTOREGRESSION = f"""
WITH moves AS (
    SELECT symbol, bucket_ms, "close", epoch_ms(bucket_ms)::DATE AS trade_date,
        ln("close" / lag("close") OVER (PARTITION BY symbol, trade_date ORDER BY bucket_ms)) AS y
    FROM {closes(60000)} QUALIFY y IS NOT NULL),
fits AS (
    SELECT symbol, trade_date + 1 AS trade_date, count(*) AS pair_count,
        if(min(x) = max(x), 0, regr_slope(y, x)) AS b, avg(y) - b * avg(x) AS a
    FROM (SELECT *, lag(y) OVER (PARTITION BY symbol, trade_date ORDER BY bucket_ms) x FROM moves)
    WHERE x IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT symbol, epoch_ms(bucket_ms) AS minute_start, "close", pair_count,
    "close" * exp(greatest(-0.1, least(0.1, a + b * y))) AS predicted_price
FROM moves JOIN fits USING (symbol, trade_date)
"""

_CUTOFF_MS = "epoch_ms(TIMESTAMP '2025-03-02')"

PRICE_FORECAST_LABELS = f"""
SELECT a.symbol, epoch_ms(a.bucket_ms) AS minute_start, a."close", b."close" AS next_close
FROM {closes(60000)} a LEFT JOIN {closes(60000)} b
    ON a.symbol = b.symbol AND b.bucket_ms = a.bucket_ms + 60000
WHERE a.bucket_ms >= {_CUTOFF_MS}
"""

DIRECTION_FORECAST_LABELS = f"""
SELECT symbol, minute_start, next_close > "close" AS went_up FROM ({PRICE_FORECAST_LABELS})
"""

VOLATILITY_FORECAST_LABELS = f"""
WITH hourly AS (
    SELECT symbol, {bucket(3600000)} AS hour_ms, {round_half_up(VOLATILITY, 4)} AS volatility
    FROM {POSITIVE_TICKS} GROUP BY symbol, hour_ms HAVING count(*) > 1)
SELECT a.symbol, epoch_ms(a.hour_ms) AS hour_start, a.volatility, b.volatility AS next_volatility
FROM hourly a LEFT JOIN hourly b ON a.symbol = b.symbol AND b.hour_ms = a.hour_ms + 3600000
WHERE a.hour_ms >= {_CUTOFF_MS}
"""

HOURLY_CLUSTERING_FEATURES = f"""
SELECT symbol, epoch_ms(bucket_ms) AS hour_start,
    greatest(-5, least(5, ("close" - "open") / "open" * 100)) AS change_pct,
    least(10, (high - low) / low * 100) AS range_pct, trade_count
FROM {closes(3600000)}
"""
