"""DuckDB reference queries for the plans in ``alerts``."""

from tapeline.plans.common_sql import (
    CLOSE,
    RULE_MATCH_CONDITION,
    POSITIVE_TICKS,
    VALID_TICKS,
    apply_rule_edits,
    to_utc,
)

MATCH_ALERTS = f"""
SELECT id AS alert_id, seq, user_id, symbol, alert_type, alert_condition, target_value,
    price, volume, event_ms
FROM {VALID_TICKS} JOIN user_alerts USING (symbol) WHERE is_active AND {RULE_MATCH_CONDITION}
"""

_RULE_COLUMNS = "user_id, symbol, alert_type, alert_condition, target_value, is_active"
_RULE_HISTORY = f"""(
    SELECT *, lead(edited_at) OVER (
        PARTITION BY alert_id ORDER BY edited_at NULLS FIRST, edit_id) AS valid_to
    FROM (
        SELECT id AS alert_id, {_RULE_COLUMNS}, created_at FROM user_alerts
        UNION ALL BY NAME SELECT DISTINCT * FROM alert_edits)
    QUALIFY edit_kind IS DISTINCT FROM 'DELETE')"""

ALERTS_POINT_IN_TIME = f"""
SELECT alert_id, seq, symbol, target_value, edit_id
FROM {VALID_TICKS} JOIN {_RULE_HISTORY} USING (symbol)
WHERE is_active AND {RULE_MATCH_CONDITION}
    AND coalesce(edited_at <= received_at, true) AND coalesce(received_at < valid_to, true)
"""

ALERT_CROSSINGS = f"""
SELECT id AS alert_id, seq, epoch_ms(event_ms) AS event_time, previous_price, price
FROM (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY event_ms, seq) AS previous_price
    FROM {POSITIVE_TICKS})
JOIN user_alerts USING (symbol)
WHERE is_active AND alert_type = 'PRICE' AND isfinite(target_value) AND CASE alert_condition
    WHEN 'UP' THEN previous_price < target_value AND target_value <= price
    WHEN 'DOWN' THEN previous_price > target_value AND target_value >= price END
"""

ALERT_COOLDOWN = f"""
WITH RECURSIVE fired AS MATERIALIZED (
    SELECT alert_id, seq, event_ms, count(*) OVER (PARTITION BY alert_id) AS total,
        row_number() OVER (PARTITION BY alert_id ORDER BY event_ms, seq) AS firing_no
    FROM ({MATCH_ALERTS}) WHERE event_ms IS NOT NULL),
successors AS MATERIALIZED (
    SELECT fired.alert_id, firing_no, next_no
    FROM fired ASOF JOIN (
        SELECT alert_id, event_ms - 600000 AS quiet_from, min(firing_no) AS next_no
        FROM fired GROUP BY ALL) later
    ON fired.alert_id = later.alert_id AND event_ms <= quiet_from),
sent AS (
    SELECT alert_id, firing_no FROM fired WHERE firing_no = 1
    UNION ALL
    SELECT alert_id, next_no FROM sent JOIN successors USING (alert_id, firing_no))
SELECT alert_id, seq, epoch_ms(event_ms) AS event_time,
    coalesce(lead(firing_no) OVER (PARTITION BY alert_id ORDER BY firing_no), total + 1)
        - firing_no - 1 AS suppressed_count
FROM sent JOIN fired USING (alert_id, firing_no)
"""

ALERT_RULE_BACKTEST = f"""
SELECT id AS alert_id, count(seq) AS tick_count, count(*) FILTER ({RULE_MATCH_CONDITION}) AS fire_count,
    epoch_ms(min(event_ms) FILTER ({RULE_MATCH_CONDITION})) AS first_fired_at,
    epoch_ms(max(event_ms) FILTER ({RULE_MATCH_CONDITION})) AS last_fired_at
FROM user_alerts LEFT JOIN {VALID_TICKS} USING (symbol) GROUP BY id
"""

USER_ALERT_DIGEST = f"""
SELECT user_id, alert_date, sum(alerts)::BIGINT AS alert_count, sum(rules)::BIGINT AS rule_count,
    count(*) AS symbol_count, first(symbol ORDER BY alerts DESC, symbol) AS top_symbol
FROM (
    SELECT user_id, epoch_ms(event_ms)::DATE AS alert_date, symbol, count(*) AS alerts,
        count(DISTINCT alert_id) AS rules
    FROM ({MATCH_ALERTS}) WHERE event_ms IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

ALERTS_NEAREST_TO_FIRING = f"""
SELECT symbol, alert_condition,
    row_number() OVER (
        PARTITION BY symbol, alert_condition
        ORDER BY if(alert_condition = 'UP', target_value, -target_value), id)::INTEGER AS nearness,
    id AS alert_id, target_value, last_price,
    (target_value - last_price) / last_price * 100 AS distance_pct
FROM user_alerts
JOIN (SELECT symbol, {CLOSE} AS last_price FROM {POSITIVE_TICKS} GROUP BY symbol) USING (symbol)
WHERE is_active AND alert_type = 'PRICE' AND isfinite(target_value) AND CASE alert_condition
    WHEN 'UP' THEN target_value > last_price WHEN 'DOWN' THEN target_value < last_price END
QUALIFY nearness <= 5
"""

ALERT_RULE_AUDIT = f"""
WITH traded AS (SELECT DISTINCT symbol FROM {VALID_TICKS})
SELECT id AS alert_id,
    CASE WHEN is_active IS NOT TRUE THEN 'inactive'
        WHEN alert_type || '/' || alert_condition NOT IN ('PRICE/UP', 'PRICE/DOWN', 'VOLUME/UP')
            THEN 'unsupported'
        WHEN target_value IS NULL OR isnan(target_value) THEN 'no_target'
        WHEN symbol NOT IN (FROM traded) THEN
            if(upper(trim(symbol, ' ')) IN (FROM traded), 'misspelled_symbol', 'unknown_symbol')
        WHEN EXISTS (
            FROM user_alerts o
            WHERE o.id < r.id AND o.is_active AND o.user_id = r.user_id AND o.symbol = r.symbol
                AND o.alert_type = r.alert_type AND o.alert_condition = r.alert_condition
                AND o.target_value = r.target_value) THEN 'duplicate'
        ELSE 'ok' END AS status
FROM user_alerts r
"""

ALERT_RULES_MERGE = f"SELECT * FROM {apply_rule_edits('alert_edits')}"

ALERT_RULE_VERSIONS = f"""
SELECT alert_id,
    row_number() OVER (PARTITION BY alert_id ORDER BY edited_at NULLS FIRST, edit_id)::INTEGER
        AS version_no,
    {_RULE_COLUMNS}, {to_utc("coalesce(edited_at, created_at)")} AS valid_from, {to_utc("valid_to")} AS valid_to
FROM {_RULE_HISTORY}
"""
