"""The revision feed of published indicator values.

A reading is one published value of one indicator for one entity and year at
a vintage; copies share a ``reading_id`` and are identical. Every result here
is a keyed aggregate: ``max``/``min`` over structs led by the ordering keys
pick the latest or first reading, and copies are harmless to them, so the
feed is never sorted per key and a key with very many vintages (such as a
composite aggregate entity) is reduced map-side before any exchange.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.functions import labels as L
from macropanel.functions.rounding import nan_to_null, r2
from macropanel.sources.registry import code_to_indicator, normalise_code, registered_entities

DAY_MICROS = 86_400 * 1_000_000


def readings_dedup(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``; copies are identical, so any one of them is kept."""
    return readings.dropDuplicates(["reading_id"])


def unknown_entities(readings: DataFrame, economies: DataFrame) -> DataFrame:
    """Entities of the feed that the registry does not know, flagged ``_unknown``.

    Worked out per entity: the distinct entities of the feed (reduced map-side,
    so an entity with very many readings is one row per task) minus the
    registry. The result is usually tiny, so joining it back to the readings is
    a broadcast under Spark's size check rather than a shuffle of the feed.
    """
    seen = readings.select("entity").distinct()
    return seen.join(registered_entities(economies), "entity", "left_anti").withColumn("_unknown", F.lit(True))


def row_reason(
    indicator: Column, value: Column, year: Column, start: int = C.WINDOW_START, end: int = C.WINDOW_END
) -> Column:
    """Why a reading is unusable whatever its entity is; null if it is not."""
    unknown_code, _, missing, out_of_window = C.READING_REASONS
    return (
        F.when(indicator.isNull(), unknown_code)
        .when(value.isNull() | F.isnan(value), missing)
        .when(~F.coalesce(year.between(start, end), F.lit(False)), out_of_window)
    )


def classify_readings(
    readings: DataFrame,
    catalog: list[tuple[str, str]],
    economies: DataFrame,
    start: int = C.WINDOW_START,
    end: int = C.WINDOW_END,
    spread: int = 1,
) -> DataFrame:
    """Add ``indicator`` (catalog name of the normalised code) and ``reason`` (null when valid).

    Reasons, first that applies: unknown code, unknown entity, missing value
    (null or NaN), year outside the window. Entities are checked against the
    feed's own set of unknown entities (:func:`unknown_entities`). If that set is too
    large to broadcast, one entity's readings meet in one task; ``spread`` deals them to so many.
    """
    indicator = code_to_indicator(catalog)[normalise_code("code")]
    unknown, keys = unknown_entities(readings, economies), ["entity"]
    if spread > 1:
        readings = readings.withColumn("_share", F.pmod(F.xxhash64("reading_id"), F.lit(spread)).cast("int"))
        unknown = unknown.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        keys.append("_share")
    flagged = readings.withColumn("indicator", indicator).join(unknown, keys, "left").drop("_share")
    entity_unknown = F.col("entity").isNull() | F.coalesce(F.col("_unknown"), F.lit(False))
    reason = F.when(F.col("indicator").isNotNull() & entity_unknown, C.READING_REASONS[1]).otherwise(
        row_reason(F.col("indicator"), F.col("value"), F.col("year"), start, end)
    )
    return flagged.withColumn("reason", reason).drop("_unknown")


def valid_readings(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def usable_readings(
    readings: DataFrame,
    catalog: list[tuple[str, str]],
    start: int = C.WINDOW_START,
    end: int = C.WINDOW_END,
) -> DataFrame:
    """Readings passing the row-level rules (known code, value present, year in window), with ``indicator``.

    The entity rule is left to :func:`registered_only`, applied after a keyed
    aggregate so that the join sees one row per key instead of every reading.
    """
    indicator = code_to_indicator(catalog)[normalise_code("code")]
    has_value = F.col("value").isNotNull() & ~F.isnan("value")
    return (
        readings.withColumn("indicator", indicator)
        .where(F.col("indicator").isNotNull() & has_value & F.col("year").between(start, end))
    )


def registered_only(df: DataFrame, economies: DataFrame) -> DataFrame:
    """Rows whose entity is a registry entity code (exact match)."""
    return df.join(registered_entities(economies), "entity", "left_semi")


def readings_quarantine(classified: DataFrame) -> DataFrame:
    """One row per distinct invalid ``reading_id`` with the first reason it fails."""
    bad = classified.where(F.col("reason").isNotNull())
    return readings_dedup(bad).select("reading_id", "entity", "code", "year", "reason")


def _latest_struct() -> Column:
    return F.struct("vintage", "received_at", "reading_id", "value")


def latest_readings(valid: DataFrame) -> DataFrame:
    """Per ``(entity, indicator, year)`` the latest valid reading and the count of its vintages."""
    best = F.max(_latest_struct()).alias("_best")
    grouped = valid.groupBy("entity", "indicator", "year").agg(
        best, F.count_distinct("reading_id").alias("n_vintages")
    )
    return grouped.select(
        "entity",
        "indicator",
        "year",
        F.col("_best.value").alias("value"),
        F.col("_best.vintage").alias("vintage"),
        "n_vintages",
    )


def revision_summary(valid: DataFrame) -> DataFrame:
    """First and latest vintage of every published value, and the total revision."""
    grouped = valid.groupBy("entity", "indicator", "year").agg(
        F.count_distinct("reading_id").alias("n_vintages"),
        F.min(_latest_struct()).alias("_first"),
        F.max(_latest_struct()).alias("_last"),
    )
    return grouped.select(
        "entity",
        "indicator",
        "year",
        "n_vintages",
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("latest_value"),
        (F.col("_last.value") - F.col("_first.value")).alias("total_revision"),
        F.col("_first.vintage").alias("first_vintage"),
        F.col("_last.vintage").alias("latest_vintage"),
    )


def pivot_indicators(long: DataFrame, value: str = "value") -> DataFrame:
    """Long ``(entity, indicator, year, value)`` to one wide row per ``(entity, year)``.

    Conditional aggregates over the fixed indicator list, a single exchange.
    """
    aggs = [F.max(F.when(F.col("indicator") == name, F.col(value))).alias(name) for name in C.INDICATORS]
    return long.groupBy("entity", "year").agg(*aggs)


def panel_as_of(valid: DataFrame, as_of: datetime | None = None, economies: DataFrame | None = None) -> DataFrame:
    """The wide panel as known at ``as_of``: per key the latest vintage published by then.

    With ``economies``, keys of unregistered entities are dropped after the
    per-key aggregate (for input from :func:`usable_readings`).
    """
    known = valid if as_of is None else valid.where(F.col("vintage") <= F.lit(as_of))
    latest = known.groupBy("entity", "indicator", "year").agg(F.max(_latest_struct()).alias("_best"))
    if economies is not None:
        latest = registered_only(latest, economies)
    return pivot_indicators(latest.select("entity", "indicator", "year", F.col("_best.value").alias("value")))


def vintage_diff(usable: DataFrame, earlier: datetime, later: datetime) -> DataFrame:
    """Values known at ``later`` that were absent or different at ``earlier``, per key.

    One keyed aggregate: the latest reading published by each moment is a
    conditional ``max`` over the same struct. ``change`` is 'added' or 'revised'.
    """
    def known_by(moment: datetime) -> Column:
        return F.max(F.when(F.col("vintage") <= F.lit(moment), _latest_struct()))

    both = usable.groupBy("entity", "indicator", "year").agg(
        known_by(earlier).alias("_before"), known_by(later).alias("_after")
    )
    before, after = F.col("_before.value"), F.col("_after.value")
    change = F.when(F.col("_before").isNull(), "added").when(before != after, "revised")
    return both.where(F.col("_after").isNotNull()).select(
        "entity",
        "indicator",
        "year",
        before.alias("value_before"),
        after.alias("value_after"),
        F.col("_after.vintage").alias("vintage_after"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def late_arrivals(readings: DataFrame, late_days: float = 7.0) -> DataFrame:
    """Per source: readings (once per id), those later than ``late_days``, and the worst delay in days."""
    lateness = F.unix_micros("received_at") - F.unix_micros("vintage")
    once = readings_dedup(readings.select("reading_id", "source", "vintage", "received_at"))
    return once.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(lateness > F.lit(int(late_days * DAY_MICROS))).alias("n_late"),
        (F.max(lateness) / float(DAY_MICROS)).alias("max_lateness_days"),
    )


def reading_coverage(valid: DataFrame, lg_config_k: int = 17) -> DataFrame:
    """Per indicator: exact distinct readings, approximate distinct entity-years and entities.

    Copies are dropped by ``reading_id`` first, so the exact count is a plain
    count. The approximate counts are HyperLogLog sketches (``hll_sketch_agg``),
    one compact binary buffer per group and partition, merged across
    partitions; ``lg_config_k`` 17 gives a relative standard error near 0.3%,
    and small sets are counted almost exactly.
    """
    once = readings_dedup(valid.select("reading_id", "indicator", "entity", "year"))
    pair = F.concat_ws("|", F.col("entity"), F.col("year").cast("string"))
    sketches = once.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.hll_sketch_agg(pair, lg_config_k).alias("_pairs"),
        F.hll_sketch_agg("entity", lg_config_k).alias("_entities"),
    )
    return sketches.select(
        "indicator",
        "n_readings",
        F.hll_sketch_estimate("_pairs").alias("approx_pairs"),
        F.hll_sketch_estimate("_entities").alias("approx_entities"),
    )


def reconcile_sources(wide_panel: DataFrame, latest: DataFrame) -> DataFrame:
    """Compare bulk wide-panel values with the latest feed values, per indicator.

    Entity-years listed more than once in the wide panel are skipped; NaN counts
    as missing. ``n_equal`` compares the two values after r2 rounding.
    """
    once = (
        wide_panel.groupBy("entity", "year")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in C.INDICATORS])
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    bulk = once.unpivot(["entity", "year"], list(C.INDICATORS), "indicator", "bulk_value")
    bulk = bulk.withColumn("bulk_value", nan_to_null("bulk_value")).where(F.col("bulk_value").isNotNull())
    feed = latest.select("entity", "indicator", "year", nan_to_null("value").alias("feed_value"))
    pairs = bulk.join(feed, ["entity", "indicator", "year"]).where(F.col("feed_value").isNotNull())
    return pairs.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(r2("bulk_value") == r2("feed_value")).alias("n_equal"),
        F.max(F.abs(F.col("bulk_value") - F.col("feed_value"))).alias("max_abs_diff"),
    )


def value_history(usable: DataFrame, economies: DataFrame) -> DataFrame:
    """Every published value with the period in which it was the known one.

    Of several readings of one vintage the last received counts, and a reading that
    repeats the value before it starts no new period. ``known_to`` is null on the
    current value. Copies fold in the first aggregate, before the windows.
    """
    keys = ["entity", "indicator", "year"]
    published = usable.groupBy(*keys, F.col("vintage").alias("known_from")).agg(
        F.max(F.struct("received_at", "reading_id", "value")).alias("_last")
    )
    rows = registered_only(published, economies).withColumn("value", F.col("_last.value"))
    order = Window.partitionBy(*keys).orderBy("known_from")
    changed = rows.withColumn("_before", F.lag("value").over(order)).where(~F.col("value").eqNullSafe(F.col("_before")))
    return changed.select(
        *keys,
        "known_from",
        F.lead("known_from").over(order).alias("known_to"),
        "value",
        F.row_number().over(order).alias("revision"),
    )


def classification_revisions(history: DataFrame) -> DataFrame:
    """Revisions that moved a published year into another inflation band or debt class.

    Labels are those of the values rounded to two decimals; a first publication moves nothing.
    """

    def label(value: str) -> Column:
        debt = F.col("indicator") == C.DEBT
        return F.when(debt, L.debt_sustainability(r2(value))).otherwise(L.inflation_band(r2(value)))

    order = Window.partitionBy("entity", "indicator", "year").orderBy("known_from")
    steps = history.where(F.col("indicator").isin(C.INFLATION, C.DEBT)).withColumn(
        "old_value", F.lag("value").over(order)
    )
    return (
        steps.where(F.col("old_value").isNotNull())
        .select(
            "entity",
            "indicator",
            "year",
            F.col("known_from").alias("revised_at"),
            "old_value",
            F.col("value").alias("new_value"),
            label("old_value").alias("old_label"),
            label("value").alias("new_label"),
        )
        .where(F.col("old_label") != F.col("new_label"))
    )
