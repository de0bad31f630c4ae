"""Batch serving of dashboard requests, each with its own parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    flatten,
    floor,
    greatest,
    isnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    sequence,
    struct,
    substr,
    substring,
    transform,
    unix_millis,
    upper,
    when,
)

from tapeline.functions.clock import HOUR, MINUTE, floor_to, last_ms_before, to_time
from tapeline.functions.numbers import log_bucket, round_to
from tapeline.functions.symbols import matches_search
from tapeline.operators.asof import asof_join_last_price
from tapeline.operators.charts import DEFAULT_RANGE_MINUTES
from tapeline.operators.lookup import LookupTable
from tapeline.operators.market import PAGE_SIZE, SORT_COLUMNS
from tapeline.operators.points import downsample, to_points
from tapeline.operators.prices import MAX_PRICE_AGE_MS, PRICE_DECIMALS
from tapeline.operators.ranking import BAND_RESOLUTION
from tapeline.operators.slices import running_sum, with_running_aggregates
from tapeline.operators.ticks import filter_finite_ticks
from tapeline.workspace import materialize

MAX_NGRAM_LENGTH = 3


def _get_endpoint_requests(
    requests: DataFrame, endpoint: str, *parameters: Column
) -> DataFrame:
    """Return the deduplicated requests for one endpoint."""
    endpoint_requests = requests.filter(col("endpoint") == endpoint)
    return endpoint_requests.select("request_id", *parameters).distinct()


def serve_live_requests(
    requests: DataFrame, ticks: DataFrame, max_age_ms: int = MAX_PRICE_AGE_MS
) -> DataFrame:
    """Return the latest price before each 'live' request, or nulls for a stale or unknown symbol."""
    symbol = upper("symbol").alias("symbol")
    live_requests = _get_endpoint_requests(
        requests, "live", symbol, last_ms_before("requested_at").alias("at")
    )
    priced_requests = asof_join_last_price(
        materialize(live_requests),
        filter_finite_ticks(ticks),
        col("at"),
        max_age_ms - 1,
        row_id="request_id",
    )
    return priced_requests.select(
        "request_id",
        "symbol",
        to_time("found_ms").alias("point_time"),
        round_to("found_price", PRICE_DECIMALS).alias("real_price"),
    )


def serve_history_requests(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the high, low, first and last full-minute mean in each 'history' request's range.

    Each distinct range is aggregated once, however many requests share it. The range join uses
    each overlapping hour as a join key, so a range matches at most 60 minute rows per hour.
    """
    range_ms = (
        coalesce("range_minutes", lit(DEFAULT_RANGE_MINUTES)).cast("long") * MINUTE
    )
    history_requests = _get_endpoint_requests(
        requests,
        "history",
        upper("symbol").alias("symbol"),
        (floor_to(last_ms_before("requested_at") - range_ms, MINUTE) + MINUTE).alias(
            "first_minute"
        ),
        (floor_to(unix_millis("requested_at"), MINUTE) - MINUTE).alias("last_minute"),
    )
    range_keys = ["symbol", "first_minute", "last_minute"]
    hours = sequence(
        floor_to("first_minute", HOUR),
        greatest("first_minute", "last_minute"),
        lit(HOUR).cast("long"),
    )
    minute_means = downsample(to_points(ticks)).withColumn(
        "hour", floor_to("bucket_ms", HOUR)
    )
    range_stats = (
        history_requests.select(*range_keys)
        .distinct()
        .withColumn("hour", explode(hours))
        .join(minute_means, ["symbol", "hour"])
        .filter(col("bucket_ms").between(col("first_minute"), col("last_minute")))
        .groupBy(*range_keys)
        .agg(
            count("*").alias("point_count"),
            F.max("mean_price").alias("high"),
            F.min("mean_price").alias("low"),
            min_by("mean_price", "bucket_ms").alias("first_price"),
            max_by("mean_price", "bucket_ms").alias("last_price"),
        )
    )
    return (
        LookupTable(range_stats, range_keys)
        .join(history_requests, "request_id", "left")
        .withColumn("point_count", coalesce("point_count", lit(0)))
        .select("request_id", "symbol", *range_stats.columns[len(range_keys) :])
    )


def _extract_ngrams(text: Column) -> Column:
    """Return all substrings of up to ``MAX_NGRAM_LENGTH`` characters, including the empty string."""

    def ngrams_at(start: Column) -> Column:
        return array(
            *(substr(text, start, lit(size)) for size in range(MAX_NGRAM_LENGTH + 1))
        )

    return flatten(transform(sequence(lit(1), length(text) + 1), ngrams_at))


def serve_summary_requests(
    requests: DataFrame, summary: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the requested page of a ``market_summary`` for each 'summary' request.

    The summary is filtered and ranked once per distinct search and sort order, not per request.
    Candidate symbols are found by joining the search prefix to an n-gram index, then checked
    against the full search text. Matches are ranked in slices, bucketed by the magnitude of the
    sort key or, if it is null, by symbol prefix.
    """
    query_keys = ["search", "sort_by", "descending"]
    sort_by = col("sort_by")
    summary_requests = _get_endpoint_requests(
        requests,
        "summary",
        lower(coalesce("search_text", lit(""))).alias("search"),
        when(sort_by.isin(*SORT_COLUMNS), sort_by).otherwise("symbol").alias("sort_by"),
        coalesce("sort_desc", lit(False)).alias("descending"),
        coalesce("page_no", lit(0)).cast("long").alias("page"),
    )
    ngram_index = summary.select(
        "id",
        *SORT_COLUMNS.values(),
        explode(
            array_union(_extract_ngrams(col("symbol")), _extract_ngrams(lower("name")))
        ).alias("gram"),
    )
    sort_value = coalesce(
        *(when(sort_by == option, col(name)) for option, name in SORT_COLUMNS.items())
    )
    sort_key = when(col("descending"), 0.0 - sort_value).otherwise(sort_value)
    symbol_prefix = when(isnull(sort_key), substring("id", 1, MAX_NGRAM_LENGTH))
    matches = materialize(
        summary_requests.select(*query_keys)
        .distinct()
        .withColumn("gram", substring("search", 1, MAX_NGRAM_LENGTH))
        .join(ngram_index, "gram")
        .filter(matches_search("id", col("search")))
        .withColumn(
            "slice", struct(log_bucket(sort_key, BAND_RESOLUTION), symbol_prefix)
        )
        .drop("gram")
    )
    ranked = with_running_aggregates(
        matches, query_keys, [sort_key, "id"], rank=running_sum(lit(1))
    ).drop("slice")
    page = floor((col("rank") - 1) / page_size)
    page_lookup = LookupTable(ranked.withColumn("page", page), [*query_keys, "page"])
    return page_lookup.join(summary_requests, "request_id").select(
        "request_id",
        col("rank").alias("board_rank"),
        col("id").alias("symbol"),
        *SORT_COLUMNS.values(),
    )
