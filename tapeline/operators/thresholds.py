"""Matching ticks against rule thresholds without a per-symbol Cartesian product.

Popular symbols have both the most trades and the most rules, so a join on symbol alone grows
quadratically even though few pairs fire. Prices and volumes are therefore bucketed into narrow
logarithmic bands, and the band becomes part of the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnan,
    lit,
    log,
    log2,
    nanvl,
    sequence,
    struct,
    when,
)

from tapeline.functions.clock import floor_to
from tapeline.functions.numbers import is_positive, log_bucket
from tapeline.operators.lookup import LookupTable
from tapeline.operators.rules import RULE_KINDS, rule_sign
from tapeline.operators.slices import RunningAggregate, with_running_aggregates
from tapeline.workspace import materialize

# Key columns identifying the series a rule monitors: one measure of one symbol.
MEASURED = ["symbol", "alert_type"]

# Bands are about 0.1% wide for prices and 13% wide for volumes, which have a much wider range.
RESOLUTION = {"price": 1024, "volume": 8}
BANDS_PER_ZONE = 64

# Crossing detection uses a hierarchical grid over log price. The finest cells are 0.006% wide, each
# level is eight times coarser, and top-level cells are wider than the range of all doubles.
FINEST_CELLS = 2**14
BITS_PER_LEVEL = 3
LEVELS = 10


def _unpivot_measures(ticks: DataFrame) -> DataFrame:
    """Unpivot ticks to one row per measure that rules can test, with ``reading`` and ``band``."""
    measures = {kind.alert_type: kind.measure for kind in RULE_KINDS}
    measure_structs = (
        struct(
            lit(alert_type).alias("alert_type"),
            col(measure).alias("reading"),
            log_bucket(measure, RESOLUTION[measure]).alias("band"),
        )
        for alert_type, measure in measures.items()
    )
    readings = ticks.select("*", inline(array(*measure_structs)))
    return readings.filter(col("reading").isNotNull() & ~isnan("reading"))


def _meets_target(reading_col: str) -> Column:
    return col("sign") * col(reading_col) >= col("sign") * col("target_value")


def _min_max_aggregates(
    min_col: str = "reading", max_col: str = "reading"
) -> list[Column]:
    return [F.min(min_col).alias("lowest"), F.max(max_col).alias("highest")]


def _filter_fired_rules(pairs: DataFrame) -> DataFrame:
    """Filter rules joined to min/max readings, keeping those that fire on either value."""
    fires = _meets_target("lowest") | _meets_target("highest")
    return pairs.filter(fires).drop("lowest", "highest")


def _filter_triggering_readings(
    ticks: DataFrame, rules: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the unpivoted readings that meet their symbol's loosest target for some rule kind.

    These are the readings that fire at least one rule. If the per-symbol targets are too large to
    broadcast, all readings are returned, since filtering them would require a shuffle.
    """
    keys = ["symbol", *by]
    kinds_by_column = {
        f"loosest_{kind.alert_type}_{kind.alert_condition}": kind for kind in RULE_KINDS
    }
    loosest_targets = (
        F.min(when(kind.applies(), kind.sign * col("target_value"))).alias(name)
        for name, kind in kinds_by_column.items()
    )
    target_lookup = LookupTable(rules.groupBy(*keys).agg(*loosest_targets), keys)
    if not target_lookup.is_broadcast:
        return _unpivot_measures(ticks)
    fired_types = [
        when(kind.sign * col(kind.measure) >= col(name), kind.alert_type)
        for name, kind in kinds_by_column.items()
    ]
    triggering_ticks = target_lookup.join(ticks, spread_by="seq").filter(
        coalesce(*fired_types).isNotNull()
    )
    return (
        _unpivot_measures(triggering_ticks)
        .filter(col("alert_type").isin(fired_types))
        .drop(*kinds_by_column)
    )


def firings(
    ticks: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Join each evaluable rule to every tick that fires it, keeping the columns of both.

    A rule is joined only to the bands in which it fires, found by first pruning zones (groups of
    bands) on their min/max readings. It fires on every tick in those bands, except in the band
    containing its target, so the cost is proportional to the output size. If the rules are too
    large to broadcast, only readings that fire at least one rule are shuffled.
    ``condition`` optionally restricts rules to certain values of the tick columns ``by`` up front.
    """
    readings = _unpivot_measures(ticks)
    zone_stats = (
        readings.groupBy(*MEASURED, *by, "band")
        .agg(*_min_max_aggregates())
        .groupBy(*MEASURED, *by, floor_to("band", BANDS_PER_ZONE).alias("zone"))
        .agg(
            collect_list(struct("band", "lowest", "highest")).alias("bands"),
            *_min_max_aggregates("lowest", "highest"),
        )
    )
    signed_rules = rules.withColumn("sign", rule_sign())
    zone_matches = _filter_fired_rules(
        LookupTable(zone_stats, MEASURED).join(signed_rules, spread_by="target_value")
    )
    if condition is not None:
        zone_matches = zone_matches.filter(condition)
    band_matches = _filter_fired_rules(
        zone_matches.select(*rules.columns, *by, "sign", inline("bands"))
    )
    band_lookup = LookupTable(band_matches, [*MEASURED, *by, "band"])
    if not band_lookup.is_broadcast:
        readings = _filter_triggering_readings(ticks, band_lookup.table, by)
    return (
        band_lookup.join(readings, spread_by="seq")
        .filter(_meets_target("reading"))
        .drop("band", "reading", "sign")
    )


def aggregate_rule_matches(
    ticks: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Aggregate the ticks that fire each evaluable rule, without materializing rule-tick pairs.

    Returns one row per rule and value of the tick columns ``by`` for which the rule fires.
    Readings and targets are sorted together, descending for UP rules and ascending for DOWN rules,
    so the running aggregate at a target covers exactly the ticks that meet it. A band that contains
    no target is pre-aggregated to a single row.
    """
    readings = _unpivot_measures(ticks)
    target_band = coalesce(
        *(
            when(k.applies(), log_bucket("target_value", RESOLUTION[k.measure]))
            for k in RULE_KINDS
        )
    )
    banded_rules = rules.withColumns({"sign": rule_sign(), "band": target_band})
    band_keys = [*MEASURED, "band"]
    target_band_lookup = LookupTable(
        banded_rules.select(*band_keys, lit(True).alias("contested")).distinct(),
        band_keys,
    )
    partials = materialize(
        target_band_lookup.join(readings, spread_by="seq", how="left")
        .groupBy(*band_keys, *by, when(col("contested"), col("reading")).alias("exact"))
        .agg(
            F.max("reading").alias("reading"),
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
        )
        .drop("exact")
    )

    fired_rules = _filter_fired_rules(
        banded_rules.join(
            partials.groupBy(*MEASURED, *by).agg(*_min_max_aggregates()), MEASURED
        )
    )
    partition_keys = [*MEASURED, "sign", *by]
    targets = fired_rules.select(*partition_keys, "band", "target_value").distinct()
    signs = array(
        *(when(col("alert_type") == kind.alert_type, kind.sign) for kind in RULE_KINDS)
    )
    readings_and_targets = (
        partials.withColumn("sign", explode(array_compact(signs)))
        .unionByName(targets, allowMissingColumns=True)
        .withColumn("slice", -col("sign") * col("band"))
    )
    sort_keys = [
        -col("sign") * coalesce("reading", "target_value"),
        col("reading").isNull(),
    ]
    running_aggregates = {
        name: agg._replace(value=name) for name, agg in aggregates.items()
    }
    cumulative = with_running_aggregates(
        readings_and_targets, partition_keys, sort_keys, **running_aggregates
    )
    target_keys = [*partition_keys, "target_value"]
    target_aggregates = cumulative.filter(col("reading").isNull()).select(
        *target_keys, *aggregates
    )
    return fired_rules.join(target_aggregates, target_keys).select(
        *rules.columns, *by, *aggregates
    )


def filter_new_extremes(ticks: DataFrame, period: Column) -> DataFrame:
    """Keep ticks with a reading more extreme than any for their symbol in earlier periods.

    Only these can be the first to fire a rule: a target met by any other tick was already met in
    an earlier period. ``period`` must not be null. If the per-period extremes are too large to
    broadcast, all ticks are returned, since filtering them would require a shuffle.
    """
    keys = ["symbol", "period"]
    signed_measures = {
        f"record_{k.alert_type}_{k.alert_condition}": k.sign
        * nanvl(k.measure, lit(None))
        for k in RULE_KINDS
    }
    ticks_with_period = ticks.withColumn("period", period)
    symbol_window = Window.partitionBy("symbol").orderBy("period")
    prior_periods_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    period_extremes = ticks_with_period.groupBy(*keys).agg(
        *(F.max(value).alias(name) for name, value in signed_measures.items())
    )
    prior_extremes = LookupTable(
        period_extremes.withColumns(
            {name: F.max(name).over(prior_periods_window) for name in signed_measures}
        ),
        keys,
    )
    if not prior_extremes.is_broadcast:
        return ticks
    is_new_extreme = lit(False)
    for name, value in signed_measures.items():
        is_new_extreme |= coalesce(value > col(name), value.isNotNull())
    new_extremes = prior_extremes.join(ticks_with_period, spread_by="seq").filter(
        is_new_extreme
    )
    return materialize(new_extremes.select(*ticks.columns))


def find_threshold_crossings(moves: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per price rule and move (``previous_price`` to ``price``) crossing its target.

    Each move is joined at the grid level whose cells are just wider than the move. Even a price
    spike therefore spans at most two cells and is compared only with rules that have nearby targets.
    """

    def to_finest_cell(price: Column) -> Column:
        return floor(log(price) * FINEST_CELLS)

    def coarsen_to_level(finest_cell: Column) -> Column:
        return call_function("shiftright", finest_cell, col("level") * BITS_PER_LEVEL)

    price = col("price")
    previous_price = col("previous_price")
    target = col("target_value")
    target_cells = (
        rules.filter((col("alert_type") == "PRICE") & is_positive(target))
        .select("alert_id", "symbol", "target_value", rule_sign().alias("sign"))
        .withColumn("level", explode(sequence(lit(0), lit(LEVELS - 1))))
        .withColumn("cell", coarsen_to_level(to_finest_cell(target)))
    )
    start_cell = col("start_cell")
    end_cell = col("end_cell")
    move_cells = (
        moves.filter(price != previous_price)
        .withColumns(
            {
                "start_cell": to_finest_cell(previous_price),
                "end_cell": to_finest_cell(price),
            }
        )
        .withColumn("sign", when(price > previous_price, 1).otherwise(-1))
        .withColumn(
            "level",
            ceil(log2(F.abs(end_cell - start_cell) + 1) / BITS_PER_LEVEL).cast("int"),
        )
        .withColumn(
            "cell",
            explode(sequence(coarsen_to_level(start_cell), coarsen_to_level(end_cell))),
        )
    )
    return (
        LookupTable(target_cells, ["symbol", "sign", "level", "cell"])
        .join(move_cells, spread_by="seq")
        .filter(_meets_target("price") & ~_meets_target("previous_price"))
        .select("alert_id", *moves.columns)
    )
