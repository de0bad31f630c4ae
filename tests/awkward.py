"""Generators for small input tables that consist mostly of edge cases.

All data is synthetic, including the deliberately malformed payloads and frames.
"""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tapeline.functions.clock import DAY, HOUR, MINUTE, SECOND, epoch_ms, from_epoch_ms
from tapeline.plans import defaults
from tapeline.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", timezone.utc),
}
NAN, INF = math.nan, math.inf
ACTIVE_SYMBOL_PRICES = {
    "AAAUSDT": 100.0,
    "USDTBUSDT": 0.004,
    "PEGUSDT": 1.0,
    "CCCUSDT": 41000.0,
}
EDGE_CASE_SYMBOLS = [
    "aaausdt",
    "AAAUSDT ",
    "",
    "ÆØ霧USDT",
    "🚀" * 20,
    "L" * 21,
    "A,B=C",
    None,
]
BOUNDARY_TIMES_MS = [
    epoch_ms(value) for value in vars(defaults).values() if isinstance(value, datetime)
]
BOUNDARY_OFFSETS_MS = [
    0,
    0,
    1,
    2 * SECOND,
    10 * SECOND,
    10 * SECOND + 1,
    MINUTE,
    2 * MINUTE,
    2 * HOUR,
]

BAD_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"{}",
    b"7",
    b"\xff\xfe",
    b'{"symbol": "A\xff", "price": 1, "timestamp": 5}',
    b'{"symbol": "AAAUSDT", "price": 1.5, "timestamp": 17',
    b'{"symbol": "AAAUSDT", "price": 1.5, "timestamp": 17} and more',
    b'[{"symbol": "AAAUSDT", "price": 1.5, "timestamp": 17}]',
    b"{'symbol': 'AAAUSDT', 'price': 1.5, 'timestamp': 17}",
    b'{"Symbol": "AAAUSDT", "price": 1.5, "timestamp": 17}',
    b'{"symbol": "AAAUSDT", "price": "1.5", "timestamp": 17}',
    b'{"symbol": "AAAUSDT", "price": "NaN", "timestamp": 17}',
    b'{"symbol": "NaN", "price": NaN, "volume": "Infinity", "timestamp": 17}',
    b'{"symbol": "AAAUSDT", "price": 15e-1, "volume": "2", "timestamp": 17.5}',
    b'{"symbol": "AAAUSDT", "price": 2, "timestamp": 99999999999999999999}',
    b'{"inner": {"price": 3}, "symbol": "\\u00c6\\n", "timestamp": "17"}',
]
BAD_FRAMES = [
    None,
    "",
    "ping",
    "[1]",
    '{"result": null}',
    '{"data": {}}',
    '{"data": null}',
    '{"data": [1]}',
    '{"data": {"t": 1}}',
    '{"data": {"p": null}}',
    '{"data": {"s": "AAAUSDT", "p": "1", "q": "2"',
    '{"data": {"p": "1", "q": "2", "e": 5}}',
    '{"data": {"s": "AAAUSDT", "p": -1.5e2, "q": 0, "E": 1.5}}',
    '{"data": {"s": "AAAUSDT", "p": "1", "q": "2", "E": "17"}}',
    *(
        f'{{"data": {{"s": "AAAUSDT", "p": "{p}", "q": "2"}}}}'
        for p in ("1f", "NaN", "1e999", "")
    ),
    *(
        f'{{"data": {{"s": "AAAUSDT", "p": "1", "q": {q}}}}}'
        for q in ('"1,5"', "true", "NaN")
    ),
]


def write_table(data_dir: Path, name: str, rows: list[tuple], files: int = 1) -> None:
    """Write rows, given in the table's column order, as consecutive Parquet files."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    rows_per_file = math.ceil(len(rows) / files)
    for part in range(files):
        file_index = len(list(table_dir.iterdir()))
        file_path = table_dir / f"part-{file_index}.parquet"
        pq.write_table(table.slice(part * rows_per_file, rows_per_file), file_path)
        # The file stream source processes files in modification time order.
        os.utime(file_path, (file_index + 1, file_index + 1))


def write_empty_tables(data_dir: Path) -> str:
    """Write every input table with no rows."""
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write every input table, splitting each of the three streamable tables into three files."""
    rng = Random(seed)
    ticks = _generate_ticks(rng)
    write_table(data_dir, "ticks", ticks, files=3)
    write_table(data_dir, "smallcap_ticks", ticks)
    write_table(
        data_dir, "tick_log", _generate_tick_log(rng, _generate_ticks(rng)), files=3
    )
    write_table(data_dir, "feed_frames", _generate_frames(rng, ticks[::10]), files=3)
    write_table(
        data_dir,
        "watch_list",
        [(n,) for n in ("aaausdt", "aaausdt", "pegusdt", "Quiet")],
    )
    write_table(
        data_dir,
        "user_alerts",
        [(n, *_generate_rule(rng), _random_timestamp(rng)) for n in range(150)],
    )
    write_table(data_dir, "alert_edits", _generate_rule_edits(rng))
    write_table(data_dir, "view_requests", _generate_requests(rng, ticks))
    write_table(
        data_dir, "prior_candles", [_generate_prior_candle(rng, n) for n in range(80)]
    )
    write_table(
        data_dir, "prior_profiles", [_generate_prior_profile(rng, n) for n in range(30)]
    )
    return str(data_dir)


def _random_boundary_ms(rng: Random) -> int:
    """Return an epoch time in ms at, or an edge-case offset from, a default plan timestamp."""
    return rng.choice(BOUNDARY_TIMES_MS) + rng.choice([-1, 1]) * rng.choice(
        BOUNDARY_OFFSETS_MS
    )


def _random_timestamp(rng: Random, ms: int | None = None) -> datetime:
    base_time = from_epoch_ms(_random_boundary_ms(rng) if ms is None else ms)
    return base_time + timedelta(microseconds=rng.choice([0, 0, 1, 999]))


def _generate_ticks(rng: Random) -> list[tuple]:
    now = epoch_ms(defaults.AS_OF)

    def make_trade(symbol: str | None, ms: int) -> tuple:
        deviation = (
            0.0
            if symbol == "PEGUSDT"
            else 0.02 * math.sin(ms / HOUR) + rng.gauss(0, 0.003)
        )
        price = float(
            f"{ACTIVE_SYMBOL_PRICES.get(symbol, 1.005) * (1 + deviation):.4g}"
        )
        return symbol, price, rng.choice([0.0, 1.0, 2.5, 40.0, 3000.0]), ms

    def make_corrupt_trade(symbol: str | None, ms: int) -> tuple:
        _, price, volume, _ = make_trade(symbol, ms)
        prices = [None, NAN, INF, -INF, 0.0, -price, 3 * price, price, price, price]
        volumes = [None, NAN, INF, -2.0, volume, volume]
        event_times = [None, -ms // 10**6, ms // 1000, *[ms] * 17]
        return symbol, rng.choice(prices), rng.choice(volumes), rng.choice(event_times)

    symbols = [*ACTIVE_SYMBOL_PRICES, *EDGE_CASE_SYMBOLS]
    trades = [
        make_trade(s, now - rng.randrange(3 * DAY))
        for s in ACTIVE_SYMBOL_PRICES
        for _ in range(300)
    ]
    trades += [
        make_trade(rng.choice(symbols), _random_boundary_ms(rng)) for _ in range(500)
    ]
    trades += [
        make_corrupt_trade(rng.choice(symbols[3:]), _random_boundary_ms(rng))
        for _ in range(400)
    ]
    trades += [make_trade("AAAUSDT", now - 5 * SECOND) for _ in range(400)]
    trades += [make_trade("AAAUSDT", now - 4500 * step) for step in range(1200)]
    trades += rng.sample(trades, 100)

    seqs = rng.sample(range(-len(trades), len(trades)), len(trades))
    delays = [0, 0, 0, 50, 10 * MINUTE, 11 * MINUTE, 30 * HOUR, -MINUTE, -7 * HOUR]
    ticks = [
        (
            seq * 2**27,
            *fields,
            _random_timestamp(rng, max(fields[3] or 0, now - 5 * DAY) + delay),
        )
        for seq, fields, delay in zip(seqs, trades, rng.choices(delays, k=len(trades)))
    ]
    return sorted(ticks, key=lambda tick: (tick[-1], tick[0]))


def _generate_tick_log(rng: Random, ticks: list[tuple]) -> list[tuple]:
    records, offsets = [], [2**17 - 500, 7]
    for index, (seq, symbol, price, volume, ms, received_at) in enumerate(ticks):
        fields = {"symbol": symbol, "price": price, "volume": volume, "timestamp": ms}
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        if index % 50 == 0:
            payload = BAD_PAYLOADS[index // 50 % len(BAD_PAYLOADS)]
        partition = rng.randrange(2)
        offsets[partition] += rng.choice([1] * 60 + [0, 2, 3, 2**18])
        records.append((seq, partition, offsets[partition], received_at, payload))
    return records


def _generate_frames(rng: Random, ticks: list[tuple]) -> list[tuple]:
    bodies = BAD_FRAMES + [
        json.dumps(
            {"data": {"e": "trade", "E": ms, "s": symbol, "p": str(price), "q": volume}}
        )
        for _, symbol, price, volume, ms, _ in ticks
    ]
    frames = [
        (frame_no, _random_timestamp(rng), body) for frame_no, body in enumerate(bodies)
    ]
    return frames + rng.sample(frames, 40)


def _generate_rule(rng: Random) -> tuple:
    symbol = rng.choice(
        [*ACTIVE_SYMBOL_PRICES, *ACTIVE_SYMBOL_PRICES, "aaausdt", " pegusdt ", "NOSUCH"]
    )
    rule_types = [("PRICE", "UP"), ("PRICE", "DOWN"), ("VOLUME", "UP")]
    rule_type = rng.choice(rule_types * 4 + [("VOLUME", "DOWN"), ("price", "UP")])
    baseline = (
        40.0 if rule_type[0] == "VOLUME" else ACTIVE_SYMBOL_PRICES.get(symbol, 1.0)
    )
    valid_targets = [
        float(f"{baseline * factor:.4g}")
        for factor in (0.98, 0.995, 1, 1, 1.01, 1.02, 2)
    ]
    target = rng.choice(valid_targets * 3 + [None, NAN, INF, -INF, 0.0, -1.0])
    is_active = rng.choice([True] * 6 + [False, None])
    return rng.choice([1, 1, 2, None]), symbol, *rule_type, target, is_active


def _generate_rule_edits(rng: Random) -> list[tuple]:
    edits = []
    for edit_id in rng.sample(range(-100, 100), 150):
        operation = rng.choice(["INSERT", "UPDATE", "DELETE", "delete"])
        fields = (None,) * 6 if operation == "DELETE" else _generate_rule(rng)
        alert_id = rng.choice([3, rng.randrange(130, 170), rng.randrange(130, 170)])
        edits.append((edit_id, alert_id, operation, _random_timestamp(rng), *fields))
    return edits + rng.sample(edits, 20)


def _generate_requests(rng: Random, ticks: list[tuple]) -> list[tuple]:
    event_times = [tick[4] for tick in ticks if tick[4] is not None]
    search_terms = [
        None,
        "",
        " ",
        "a",
        "USDT",
        "tbu",
        "aaausdt ",
        "æø",
        "%",
        ".*",
        "🚀" * 5,
        "x" * 99,
    ]
    requests = [
        (
            request_id,
            _random_timestamp(
                rng, rng.choice(event_times) + rng.choice(BOUNDARY_OFFSETS_MS)
            ),
            rng.choice(["live", "history", "summary"] * 5 + ["LIVE"]),
            rng.choice(
                [
                    *ACTIVE_SYMBOL_PRICES,
                    *ACTIVE_SYMBOL_PRICES,
                    *EDGE_CASE_SYMBOLS,
                    "nosuch",
                ]
            ),
            rng.choice([None, 15, 240, 1, 0, -5, 10_000]),
            rng.choice(search_terms),
            rng.choice([None, "price", "change", "other"]),
            rng.choice([None, True, False]),
            rng.choice([None, 0, 0, 1, -1, 2**31 - 1]),
        )
        for request_id in range(400)
    ]
    return requests + rng.sample(requests, 40)


def _generate_prior_candle(rng: Random, row_id: int) -> tuple:
    start = rng.choice(
        [None, defaults.PERIOD_START, defaults.PERIOD_START - timedelta(days=9)]
    )
    key = (
        rng.choice([*ACTIVE_SYMBOL_PRICES, *EDGE_CASE_SYMBOLS]),
        rng.choice(["1h", "1h", "4h", "1 hour", None]),
        start,
    )
    prices = [rng.random() for _ in range(4)]
    written_at = rng.choice([None, defaults.PERIOD_START, defaults.AS_OF])
    return (
        row_id,
        *key,
        start,
        *prices,
        rng.choice([None, 1.0]),
        row_id,
        prices[0],
        written_at,
    )


def _generate_prior_profile(rng: Random, row_id: int) -> tuple:
    symbol = rng.choice([*ACTIVE_SYMBOL_PRICES, "aaausdt", "", "RETIRED"])
    price = rng.choice([None, NAN, INF, 0.0, 2.0, 3.0, 4.0])
    written_at = rng.choice([None, defaults.PERIOD_START, defaults.AS_OF])
    return row_id, symbol, price, rng.choice([None, 5.0]), written_at
