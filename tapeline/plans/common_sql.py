"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries read the input tables through views of the same names. They favour clarity over
performance and share no logic with the Spark code they validate.
"""

AS_OF_MS = "epoch_ms(TIMESTAMP '2025-03-03 13:30:30')"

VALID_TICKS = "(SELECT * FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL)"
TIMESTAMPED_TICKS = f"(SELECT * FROM {VALID_TICKS} WHERE event_ms IS NOT NULL)"
FINITE_TICKS = f"(SELECT * FROM {TIMESTAMPED_TICKS} WHERE isfinite(price))"
POSITIVE_TICKS = f"(SELECT * FROM {FINITE_TICKS} WHERE price > 0)"
SANITIZED_VOLUME = "CASE WHEN isfinite(volume) AND volume > 0 THEN volume ELSE 0 END"

OPEN = "first(price ORDER BY event_ms NULLS FIRST, seq)"
CLOSE = "last(price ORDER BY event_ms NULLS FIRST, seq)"
OHLC_AGGREGATES = (
    f'{OPEN} AS "open", max(price) AS high, min(price) AS low, {CLOSE} AS "close"'
)
CANDLE_AGGREGATES = f"{OHLC_AGGREGATES}, sum(volume) AS volume, count(*) AS trade_count"
STORED_INTERVALS = "('1h', 3600000), ('4h', 14400000)"

RULE_MATCH_CONDITION = """NOT isnan(target_value) AND CASE alert_type || '/' || alert_condition
    WHEN 'PRICE/UP' THEN NOT isnan(price) AND price >= target_value
    WHEN 'PRICE/DOWN' THEN NOT isnan(price) AND price <= target_value
    WHEN 'VOLUME/UP' THEN NOT isnan(volume) AND volume >= target_value END"""

PREDICTED_PRICE = "(price * (1 + volume / 10000))"
TREND = f"""CASE WHEN {PREDICTED_PRICE} > price * 1.0001::DOUBLE THEN 'STRONG UP'
    WHEN {PREDICTED_PRICE} > price THEN 'UP' ELSE 'DOWN' END"""


def round_half_up(value: str, decimals: int) -> str:
    """Return SQL that rounds ``value`` to ``decimals`` places.

    Ties, including values within floating-point tolerance of a tie, round away from zero.
    """
    factor = f"1e{decimals}"
    return f"""CASE WHEN isfinite({value})
        THEN sign({value}) * floor(abs({value}) * {factor} * (1 + 1e-12) + 0.5) / {factor}
        ELSE {value} END"""


def bucket(width_ms: int | str, time_ms: str = "event_ms") -> str:
    """Return SQL for the start of the epoch-aligned bucket containing ``time_ms``."""
    return f"({time_ms} - ({time_ms} % {width_ms} + {width_ms}) % {width_ms})"


def before(column: str, cutoff: str) -> str:
    """Return a predicate that tests whether a timestamp column is before ``cutoff`` (UTC)."""
    return f"(epoch_us({column}) < epoch_us(TIMESTAMP '{cutoff}'))"


def to_utc(column: str) -> str:
    """Return SQL that converts a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def aggregate_by_interval(
    ticks: str, aggregates: str, intervals: str = STORED_INTERVALS
) -> str:
    """Return a subquery that computes ``aggregates`` per symbol, interval and bucket."""
    return f"""(
        SELECT symbol, "interval", epoch_ms({bucket("width")}) AS open_time, {aggregates}
        FROM {ticks}, (VALUES {intervals}) AS intervals("interval", width)
        GROUP BY symbol, "interval", width, open_time)"""


def closes(width_ms: int, ticks: str = POSITIVE_TICKS) -> str:
    """Return a subquery with one OHLCV candle per symbol and ``bucket_ms``."""
    return f"(SELECT symbol, {bucket(width_ms)} AS bucket_ms, {CANDLE_AGGREGATES} FROM {ticks} GROUP BY ALL)"


def latest_per_key(relation: str, keys: str, order_by: str = "seq DESC") -> str:
    """Return a subquery that deduplicates on ``keys``, keeping the first row by ``order_by``."""
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"


def _json_number(key: str) -> str:
    numeric_types = "('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN json_type(doc, '$.{key}') IN {numeric_types} THEN (doc ->> '$.{key}')::DOUBLE END"


def _json_integer(key: str) -> str:
    is_integer = f"json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{key}' AS BIGINT) END"


def _json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def _frame_number(key: str) -> str:
    text = f"(doc ->> '$.data.{key}')"
    is_decimal = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN {text}::DOUBLE END"


POINTS = latest_per_key(FINITE_TICKS, "symbol, event_ms")

LOG_RECORDS = f"""(
    SELECT *, doc ->> '$.symbol' AS symbol, {_json_number("price")} AS price,
        {_json_number("volume")} AS volume, {_json_integer("timestamp")} AS event_ms
    FROM (SELECT *, {_json_object("TRY(decode(payload))")} AS doc FROM tick_log))"""
VALID_LOG_TICKS = (
    f"(SELECT * FROM {LOG_RECORDS} WHERE symbol IS NOT NULL AND price IS NOT NULL)"
)
TIMESTAMPED_LOG_TICKS = f"(SELECT * FROM {VALID_LOG_TICKS} WHERE event_ms IS NOT NULL)"
FINITE_LOG_TICKS = f"(SELECT * FROM {TIMESTAMPED_LOG_TICKS} WHERE isfinite(price))"

FRAMES = f"""(
    SELECT frame_no, doc ->> '$.data.s' AS symbol, {_frame_number("p")} AS price,
        {_frame_number("q")} AS volume, {_json_integer("data.E")} AS event_ms,
        CASE WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(len(json_keys(doc, '$.data')), 0) = 0 THEN 'no_data'
            WHEN price IS NULL THEN 'bad_price'
            WHEN volume IS NULL THEN 'bad_volume'
            ELSE 'ok' END AS outcome
    FROM (SELECT frame_no, {_json_object("body")} AS doc FROM feed_frames))"""

VWAP = "(sum(price * volume) / nullif(sum(volume), 0))"
VOLATILITY = """(CASE WHEN count(*) = 1 THEN NULL
    WHEN NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
    ELSE 100 * stddev_samp(price) FILTER (isfinite(price)) / nullif(avg(price), 0) END)"""


def with_heuristic_scores(ticks: str) -> str:
    """Return a subquery that adds the volume heuristic's prediction, or its fallback, to ticks."""
    is_scorable = "isfinite(price) AND isfinite(volume)"
    return f"""(
        SELECT *,
            CASE WHEN {is_scorable} THEN {round_half_up(PREDICTED_PRICE, 4)} ELSE price END AS predicted_price,
            CASE WHEN {is_scorable} THEN {TREND} ELSE 'UNKNOWN' END AS trend,
            CASE WHEN {is_scorable} THEN least(0.5 + volume * 1e-5, 0.99) ELSE 0 END AS confidence
        FROM {ticks})"""


def apply_rule_edits(edits: str) -> str:
    """Return a subquery for the rule table after applying ``edits``."""
    columns = "user_id, symbol, alert_type, alert_condition, target_value, is_active"
    return f"""(
        SELECT alert_id, {columns}, {to_utc("edited_at")} AS changed_at
        FROM {latest_per_key(edits, "alert_id", "edited_at DESC, edit_id DESC")}
        WHERE edit_kind <> 'DELETE'
        UNION ALL
        SELECT id, {columns}, NULL FROM user_alerts
        WHERE id NOT IN (SELECT alert_id FROM {edits}))"""
