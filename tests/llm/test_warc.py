"""Test WARC archive round trips and compare the capture index with a reference sort."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tapeline.llm import queries, warc
from tapeline.llm.capture_index import build_capture_index, merge_sorted, url_key
from tests.llm.corpus import data_dir, generate_prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# The URLs and the page that mimics a WARC record are synthetic test data.
EDGE_CASE_PAGES = [
    (5, "http://a.example/1", "<p>same</p>"),
    (-2, "http://a.example/line\r\nbreak", "<p>same</p>"),
    (-2, "http://a.example/line\r\nbreak", "<p>same</p>"),
    (None, "http://a.example/é", "<p>same</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "http://b.example/", "語\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (10, "http://b.example/long", generate_prose(1, 50_000)),
]


def expected_records(pages):
    first_id_by_html = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        first_id_by_html.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = first_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def test_round_trip(spark, tmp_path):
    pages = with_conflicting_columns(
        table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), "payload", "sha1", "fetched_at"
    )
    manifest = warc.write_archives(pages, str(tmp_path), archive_bytes=200)
    actual = warc.resolve_revisits(
        warc.read_archives(manifest, with_payload=True)
    ).collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    record_counts = Counter(tuple(row[name] for name in columns) for row in actual)
    assert record_counts == Counter(expected_records(EDGE_CASE_PAGES))

    payloads = {page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES}
    for row in actual:
        assert row.payload == (
            payloads[row.page_id] if row.record_type == "response" else None
        )
        record = gzip.decompress(
            Path(row.path).read_bytes()[row.offset :][: row.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert record.endswith((row.payload or b"") + b"\r\n\r\n")
    assert {"about:blank", "http://a.example/line%0D%0Abreak"} < {
        row.url for row in actual
    }


def test_small_payloads_are_not_deduplicated_and_truncated_archive_raises(
    spark, tmp_path
):
    pages = table(spark, EDGE_CASE_PAGES[:6], PAGES_SCHEMA)
    manifest = warc.write_archives(pages, str(tmp_path), min_revisit_bytes=1)
    record_types = {
        row.page_id: row.record_type for row in warc.read_archives(manifest).collect()
    }
    assert (record_types[7], record_types[8], record_types[5]) == (
        "response",
        "response",
        "revisit",
    )
    archive = Path(manifest.first().path)
    archive.write_bytes(archive.read_bytes()[:-5])
    with pytest.raises(Exception, match="ends inside the record"):
        warc.read_archives(manifest).collect()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(30), k=rng.randint(0, 12))) for _ in range(count)]
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user@WWW.Example.org:443/A/b/?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/?": "org,example)/",
        None: ")/",
    }
    urls = table(spark, [(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected


def test_capture_numbering_is_contiguous_across_merges(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    rng = random.Random(0)
    start = datetime(2025, 1, 1, tzinfo=UTC)
    urls = (
        ["http://hot.example/"] * 20
        + [f"http://h{n}.example/" for n in "aépz😀"]
        + [None]
    )
    fetch_times = [None, *(start + timedelta(days=day) for day in range(9))]
    rows = [(n, rng.choice(urls), rng.choice(fetch_times)) for n in range(600)]
    captures = table(
        spark, rows + rows[:9], "page_id long, url string, fetched_at timestamp"
    )
    index = build_capture_index(
        with_conflicting_columns(captures, "merge", "url_key"), merge_rows=50
    )
    actual = sorted(index.collect(), key=lambda row: row.index_position)

    assert [row.index_position for row in actual] == list(range(609))
    sort_keys = [
        (row.url_key, row.fetched_at or datetime.max, row.page_id) for row in actual
    ]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for row in actual:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]


def test_archived_captures_handles_empty_input(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_captures(spark, str(tmp_path)).collect() == []


def test_archived_captures_match_reference_on_corpus(spark):
    pages = queries.read_corpus(spark, data_dir(), "pages").collect()
    actual = queries.archived_captures(spark, data_dir()).collect()
    assert Counter(row[:5] for row in actual) == Counter(expected_records(pages))
