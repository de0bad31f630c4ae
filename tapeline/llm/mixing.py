"""Mix sources to target weights using Pareto order sampling, in pure Spark SQL.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining
0.4 is a fixed-size sample, measured in words, with unequal inclusion probabilities (Rosen, "On
sampling with probability proportional to size", 1997): documents are ranked by their random odds
divided by their inclusion odds, and selected in that order until the sample size is reached.

To avoid sorting a whole source in one task, word counts are aggregated into rank bins and only the
bin containing the cutoff is sorted. Each document's rank is then compared with its source's cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log1p,
    map_from_arrays,
    nanvl,
    regexp_count,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    try_element_at,
    when,
)

from tapeline.llm.documents import nest_columns, uniform, unnest_columns, sanitized_text
from tapeline.llm.texts import WORD_PATTERN
from tapeline.operators.lookup import LookupTable
from tapeline.operators.slices import running_sum, with_running_aggregates
from tapeline.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]
MIN_PREFERENCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` to each document.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights``. Weights
    are either a mapping by source name, defaulting to 0, or a sequence cycled over the sources in
    code point order. Each target is capped at ``max_copies`` times the source size, and the excess
    is redistributed to the other sources. Each source ends up within half a document of its target.
    The probability of an extra copy beyond the guaranteed ones is proportional to ``preference``,
    which defaults to the log of the size so that fragments are repeated less often than full texts.
    The result is deterministic for the same rows and ``seed``.

    A null source is treated as its own source and comes last when cycling weights. Null or blank
    texts have size 0 and no copies; long texts are not truncated. A null or negative preference is
    clamped to the minimum. Rows with the same id and text tie and are selected together. Empty input
    gives empty output. Other columns are preserved unless they share a name with an output column.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(budget, max_copies, *weight_values) < 0:
        raise ValueError(
            "there must be weights, and no weight, budget or limit may be negative"
        )
    size = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")
    nested_df = nest_columns(
        docs,
        source=_source_key(col("source")),
        size=size,
        chance=uniform("doc_id", "text", seed=seed),
        preference=lit(None) if preference is None else preference.cast("double"),
    )
    raw_preference = (
        log1p("size") if preference is None else nanvl("preference", lit(0.0))
    )
    nested_df = nested_df.withColumn(
        "preference", greatest(raw_preference, lit(MIN_PREFERENCE))
    )

    doc_stats_df = materialize(nested_df.drop("document"))
    quota_lookup = LookupTable(
        _compute_quotas(doc_stats_df, weights, budget, max_copies), ["source"]
    )
    cutoffs_df = _compute_rank_cutoffs(quota_lookup.join(doc_stats_df, "chance"))
    plan_lookup = LookupTable(
        quota_lookup.table.join(cutoffs_df, "source", "left"), ["source"]
    )
    is_sampled = coalesce(_pareto_rank() <= col("last_rank"), lit(False))
    copies = when(col("size") > 0, col("certain") + is_sampled.cast("long")).otherwise(
        0
    )
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unnest_columns(
        plan_lookup.join(nested_df, "chance"), **output_cols, copies=copies
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    preference: Column | None = None,
    **options: float,
) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, adding a 1-based ``copy`` column."""
    input_cols = {name: col(name) for name in ("doc_id", "text", "source")}
    if preference is not None:
        input_cols["preference"], preference = preference, col("preference")
    plan_df = plan_mix(
        nest_columns(docs, **input_cols), weights, preference=preference, **options
    )
    copy_numbers = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return unnest_columns(
        plan_df.select("document", explode(copy_numbers).alias("copy")),
        copy=col("copy"),
    )


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the source sort order, with nulls last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-"))


def _compute_quotas(
    df: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies (``certain``) and words to ``sample``."""
    # Sum as decimals so that row order cannot affect ranks through floating-point rounding.
    weighted_words = F.sum((col("preference") * col("size")).cast("decimal(38, 10)"))
    sources_df = df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        weighted_words.cast("double").alias("liked_words"),
        ceil(sqrt(count("*"))).alias("bins"),
    )
    sources_df = materialize(_with_weights(sources_df, weights))
    size = col("source_size")
    cap = col("source_size") * max_copies
    target = least(
        cap.cast("double"),
        col("weight") * _solve_words_per_weight(sources_df, cap, budget),
    )
    guaranteed_copies = coalesce(floor(try_divide(target, size)), lit(0))
    sample_words = target - guaranteed_copies * size
    return sources_df.withColumns(
        {"target": target, "certain": guaranteed_copies, "sample": sample_words}
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = array(*(_source_key(lit(name)) for name in weights))
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
        return sources_df.withColumn("weight", weight)
    partitioned_df = sources_df.repartitionByRange("source").withColumn(
        "slice", spark_partition_id()
    )
    one = lit(1).cast("long")
    numbered_df = with_running_aggregates(
        materialize(partitioned_df), [], ["source"], number=running_sum(one)
    )
    weight_cycle = lit([float(weight) for weight in weights])
    weight = weight_cycle[((col("number") - 1) % len(weights)).cast("int")]
    return numbered_df.select(*sources_df.columns, weight.alias("weight"))


def _solve_words_per_weight(sources_df: DataFrame, cap: Column, budget: float) -> float:
    """Use water-filling to find the words per unit weight at which capped targets meet the budget."""
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight")).cast("decimal(38, 18)")),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= level
        ):
            return level
        level = next_level


def _pareto_rank() -> Column:
    """Return the Pareto odds ratio q as q / (1 + q), which preserves order and lies in [0, 1]."""
    raw_prob = try_divide(col("sample") * col("preference"), col("liked_words"))
    inclusion_prob = least(raw_prob, lit(1.0))
    draw = col("chance")
    odds_numerator = draw * (1 - inclusion_prob)
    odds_denominator = (1 - draw) * inclusion_prob
    return odds_numerator / (odds_numerator + odds_denominator)


def _compute_rank_cutoffs(df: DataFrame) -> DataFrame:
    """Return, per source, the rank of the last document with at least half its words in the quota."""
    ranked_df = (
        df.filter((col("size") > 0) & (col("sample") > 0))
        .withColumn("rank", _pareto_rank())
        .withColumn("bin", floor(col("rank") * col("bins")))
        .select("source", "sample", "size", "rank", "bin")
    )
    word_count = F.sum("size").alias("words")
    bins_df = ranked_df.groupBy("source", "sample", "bin").agg(
        word_count, F.max("rank").alias("rank")
    )
    bin_window = Window.partitionBy("source").orderBy("bin")
    remaining_quota = col("sample") - F.sum("words").over(bin_window) + col("words")
    cutoff_bins_df = (
        bins_df.withColumns(
            {"room": remaining_quota, "rank_before": lag("rank").over(bin_window)}
        )
        .filter((col("room") > 0) & (col("room") <= col("words")))
        .select("source", "bin", "room", "rank_before")
    )
    candidates_df = LookupTable(cutoff_bins_df, ["source", "bin"]).join(
        ranked_df, "rank"
    )
    rank_totals_df = candidates_df.groupBy("source", "room", "rank_before", "rank").agg(
        word_count
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
        - col("words") / 2
    )
    cutoff = when(midpoint <= col("room"), col("rank")).otherwise(col("rank_before"))
    return (
        rank_totals_df.withColumn("taken", cutoff)
        .groupBy("source")
        .agg(F.max("taken").alias("last_rank"))
    )
