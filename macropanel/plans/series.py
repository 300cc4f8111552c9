"""Analyses of single indicator series as observed, without any gap filling."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.functions.rounding import nan_to_null, r2
from macropanel.operators.transform import analysis_window

MIN_PERIOD = 3
BREAK_PENALTY = 0.3


def observed_values(panel: DataFrame) -> DataFrame:
    """``entity``, ``indicator``, ``year`` and ``value`` of the window's known values; of a repeated year the greatest."""
    known = analysis_window(panel.select("entity", "year", *[nan_to_null(c).alias(c) for c in C.INDICATORS]))
    long = known.unpivot(["entity", "year"], list(C.INDICATORS), "indicator", "value").where("value is not null")
    return long.groupBy("entity", "indicator", "year").agg(F.max("value").alias("value"))


def steady_periods(series: list[np.ndarray], penalty: float = BREAK_PENALTY) -> list[list[int]]:
    """The starts of the periods that each series is best cut into.

    Dynamic programming from the end, over all series at once: the least sum of squared
    distances from the periods' means for each first value and number of periods, plus
    ``penalty`` times the whole series' sum for each break. Costs that differ by rounding
    only count as equal; then fewest periods and earliest breaks win.
    """
    length = max(map(len, series))
    begin = length - np.array([len(s) for s in series])
    values = np.zeros((len(series), length))
    for row, (at, s) in enumerate(zip(begin, series, strict=True)):
        spread = s.max() - s.min()
        values[row, at:] = (s - s.mean()) / spread if spread else 0.0
    sums, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (values, values**2))

    def cost(a: int | np.ndarray, b: int) -> np.ndarray:
        rows = np.arange(len(series))
        total = sums[:, b] - sums[rows, a]
        return squares[:, b] - squares[rows, a] - total**2 / np.maximum(b - a, 1)

    rest = [np.stack([cost(a, length) for a in range(length + 1)], axis=1)]
    for count in range(2, length // MIN_PERIOD + 1):
        best = np.full((len(series), length + 1), np.inf)
        for a in range(length - MIN_PERIOD * count + 1):
            for b in range(a + MIN_PERIOD, length - MIN_PERIOD * (count - 1) + 1):
                best[:, a] = np.minimum(best[:, a], cost(a, b) + rest[-1][:, b])
        rest.append(best)
    whole = cost(begin, length)
    rounding = 1e-9 * whole + 1e-15
    rows = np.arange(len(series))
    totals = np.stack([r[rows, begin] + penalty * whole * n for n, r in enumerate(rest)], axis=1)
    breaks = np.argmax(totals <= (totals.min(axis=1) + rounding)[:, None], axis=1)
    found = [[0] for _ in series]
    at = begin.copy()
    for left in range(len(rest) - 1, 0, -1):
        open_ = breaks >= left
        wanted, start = rest[left][rows, at] + rounding, at.copy()
        for b in range(MIN_PERIOD, length - MIN_PERIOD * left + 1):
            hit = open_ & (b >= start + MIN_PERIOD) & (cost(start, b) + rest[left - 1][:, b] <= wanted)
            for row in np.flatnonzero(hit):
                found[row].append(int(b - begin[row]))
            at[hit] = b
            open_ &= ~hit
    return found


def structural_breaks(panel: DataFrame, penalty: float = BREAK_PENALTY) -> DataFrame:
    """The periods of steady level of each entity's indicator series, in order.

    A series holds at most one value per year of the analysis window, so gathering it in
    one row is safe. Series are cut many at a time.
    """
    series = observed_values(panel).groupBy("entity", "indicator").agg(
        F.sort_array(F.collect_list(F.struct("year", "value"))).alias("points")
    )

    @F.pandas_udf("array<int>")
    def starts(values: pd.Series) -> pd.Series:
        return pd.Series(steady_periods([np.asarray(v, float) for v in values], penalty)) if len(values) else values

    cut = series.withColumn("starts", starts(F.transform("points", lambda p: p["value"])))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("points")))
    periods = cut.select("entity", "indicator", "points", F.posexplode(F.arrays_zip("starts", ends.alias("ends"))))
    part = F.slice("points", F.col("col")["starts"] + 1, F.col("col")["ends"] - F.col("col")["starts"])
    periods = periods.select("entity", "indicator", (F.col("pos") + 1).alias("period"), part.alias("part"))
    total = F.aggregate("part", F.lit(0.0), lambda sum_, p: sum_ + p["value"])
    return periods.select(
        "entity",
        "indicator",
        "period",
        F.get("part", F.lit(0))["year"].alias("first_year"),
        F.element_at("part", -1)["year"].alias("last_year"),
        F.size("part").alias("n_values"),
        (total / F.size("part")).alias("mean_value"),
    )


SHARP_DEPRECIATION = 15.0
YEARS_AROUND = range(-3, 6)


def inflation_around_depreciation(panel: DataFrame) -> DataFrame:
    """Median inflation in the years around a sharp currency depreciation, over all entities.

    One row per year from three before to five after, also without any event. The values
    of an entity are one map of at most as many years as the window has, so events find
    the years around them without a join.
    """
    values = observed_values(panel).where(F.col("indicator").isin(C.INFLATION, C.FX))

    def by_year(name: str) -> Column:
        points = F.collect_list(F.when(F.col("indicator") == name, F.struct("year", r2("value").alias("value"))))
        return F.map_from_entries(points).alias(name)

    entities = values.groupBy("entity").agg(by_year(C.INFLATION), by_year(C.FX))
    rate, inflation = F.col(C.FX), F.col(C.INFLATION)
    events = entities.select("*", F.explode(F.map_keys(C.FX)).alias("event"))
    before = F.try_element_at(rate, F.col("event") - 1)
    change = r2((F.try_divide(F.try_element_at(rate, F.col("event")), before) - 1.0) * 100.0)
    events = events.where((before > 0) & (change > SHARP_DEPRECIATION))
    offsets = F.array(*[F.lit(n) for n in YEARS_AROUND])
    around = events.select(inflation, "event", F.explode(offsets).alias("years_after"))
    then = F.try_element_at(inflation, F.col("event") + F.col("years_after"))
    change = r2(then - F.try_element_at(inflation, F.col("event") - 1))
    medians = around.select("years_after", then.alias("then"), change.alias("change")).groupBy("years_after").agg(
        F.count("then").alias("n_events"), F.median("then").alias("median_inflation"), F.median("change").alias("median_change")
    )
    years = panel.sparkSession.range(YEARS_AROUND.start, YEARS_AROUND.stop).select(F.col("id").cast("int").alias("years_after"))
    return years.join(medians, "years_after", "left").select(
        "years_after", F.coalesce("n_events", F.lit(0)).alias("n_events"), "median_inflation", "median_change"
    )
