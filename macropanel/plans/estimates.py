"""Estimates of indicators that an entity lacks altogether.

Gap filling needs at least one value of the series itself. Without any, an estimate
starts from the typical value of the year, the median over all entities or over those of
the region, whichever lies closer to the known values. It is then moved by how far the
entity's other indicators lie from their own typical values: a linear regression whose
coefficients follow from the correlations between the indicators. Those are one
aggregate over the panel, an eight by eight matrix, so the method scales with the panel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.functions.statistics import correlation
from macropanel.operators.transform import analysis_window
from macropanel.plans.series import observed_values
from macropanel.sources.readings import pivot_indicators
from macropanel.sources.registry import economies_current

#: Regional medians are used if they lie closer to the known values by this factor.
REGION_GAIN = 0.97
RIDGE = 0.01


def typical_values(known: DataFrame) -> DataFrame:
    """``typical``, the median of each indicator, year and region (or of the year, if as good).

    ``known`` holds the known values with their ``region``. Every region gets every
    indicator and year that has any value.
    """
    keys = ["indicator", "year"]
    yearly = known.groupBy(*keys).agg(F.percentile_approx("value", 0.5).alias("yearly"))
    regional = known.groupBy(*keys, "region").agg(F.percentile_approx("value", 0.5).alias("regional"))
    both = known.join(regional, [*keys, "region"]).join(yearly, keys)
    errors = both.groupBy("indicator").agg(
        F.avg(F.abs(F.col("value") - F.col("yearly"))).alias("of_yearly"),
        F.avg(F.abs(F.col("value") - F.col("regional"))).alias("of_regional"),
    )
    by_region = errors.select("indicator", (F.col("of_regional") < REGION_GAIN * F.col("of_yearly")).alias("by_region"))
    chosen = regional.join(by_region.where("by_region"), "indicator").select(*keys, "region", "regional")
    regions = known.groupBy(*keys).agg(F.collect_set("region").alias("seen")).select(*keys, F.explode("seen").alias("region"))
    return (
        regions.join(yearly, keys)
        .join(chosen, [*keys, "region"], "left")
        .select(*keys, "region", F.coalesce("regional", "yearly").alias("typical"))
    )


def correlations(distances: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Standard deviations and correlations of the eight columns; chance correlations are set to 0."""
    pairs = [(i, j) for i in range(len(C.INDICATORS)) for j in range(i)]
    row = distances.agg(
        F.count_distinct("entity").alias("n"),
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in C.INDICATORS],
        *[correlation(C.INDICATORS[i], C.INDICATORS[j]).alias(f"corr_{i}_{j}") for i, j in pairs],
    ).first()
    spread = np.array([row[f"sd_{c}"] or 0.0 for c in C.INDICATORS])
    matrix = np.eye(len(C.INDICATORS))
    for i, j in pairs:
        found = row[f"corr_{i}_{j}"]
        # An entity's years are alike, so only whole entities count as independent.
        if found is not None and abs(found) > 3 / np.sqrt(row["n"]):
            matrix[i, j] = matrix[j, i] = found
    values, vectors = np.linalg.eigh(matrix)
    return spread, (vectors * np.maximum(values, 0.0)) @ vectors.T + RIDGE * np.eye(len(matrix))


def expected_distance(distances: Column, spread: np.ndarray, matrix: np.ndarray) -> Column:
    """The distances of all indicators from their typical values that the known ones suggest."""

    @F.pandas_udf("array<double>")
    def expected(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return rows
        known = np.array([[np.nan if v is None else v for v in row] for row in rows], float)
        scaled = known / np.where(spread > 0, spread, 1.0)
        has = ~np.isnan(scaled)
        found = np.zeros_like(scaled)
        for pattern in np.unique(has, axis=0):
            if pattern.any():
                at = (has == pattern).all(axis=1)
                weights = np.linalg.solve(matrix[np.ix_(pattern, pattern)], matrix[pattern])
                found[at] = scaled[np.ix_(at, pattern)] @ weights
        return pd.Series(list(found * spread))

    return expected(distances)


def missing_indicator_estimates(panel: DataFrame, economies: DataFrame) -> DataFrame:
    """One estimate per entity, year it lists in the analysis window, and indicator it has no value of.

    Entities without any value get the typical values. An indicator that nobody has in a
    year takes its typical value over all years, and 0 if nobody ever has it. The
    correlations are read once when the query is built.
    """
    regions = economies_current(economies).select("entity", F.coalesce("region", F.lit("")).alias("region"))
    listed = analysis_window(panel.select("entity", "year")).distinct().join(regions, "entity", "left").fillna("", ["region"])
    values = observed_values(panel)
    known = values.join(regions, "entity", "left").fillna("", ["region"])
    typical = typical_values(known)
    away = known.join(typical, ["indicator", "year", "region"]).select(
        "entity", "year", "indicator", (F.col("value") - F.col("typical")).alias("value")
    )
    wide = pivot_indicators(away)
    spread, matrix = correlations(wide)

    # In a year without a value, the entity's mean distance over the other years stands in.
    means = wide.groupBy("entity").agg(*[F.avg(c).alias(f"mean_{c}") for c in C.INDICATORS])
    lacking = listed.join(means, "entity", "left")
    lacking = lacking.where(F.greatest(*[F.col(f"mean_{c}").isNull() for c in C.INDICATORS]))
    filled = lacking.join(wide, ["entity", "year"], "left").withColumn(
        "known", F.array(*[F.coalesce(c, f"mean_{c}") for c in C.INDICATORS])
    )
    moved = filled.select(
        "entity", "year", "region", "known", expected_distance(F.col("known"), spread, matrix).alias("expected")
    )
    names = F.array(*[F.lit(c) for c in C.INDICATORS])
    cells = moved.select(
        "entity", "year", "region", F.explode(F.arrays_zip(names.alias("indicator"), "known", "expected")).alias("cell")
    ).where("cell.known is null")
    yearly = values.groupBy("indicator", "year").agg(F.percentile_approx("value", 0.5).alias("yearly"))
    overall = values.groupBy("indicator").agg(F.percentile_approx("value", 0.5).alias("overall"))
    return (
        cells.select("entity", "year", "region", "cell.indicator", "cell.expected")
        .join(typical, ["indicator", "year", "region"], "left")
        .join(yearly, ["indicator", "year"], "left")
        .join(overall, "indicator", "left")
        .select(
            "entity",
            "year",
            "indicator",
            (F.coalesce("typical", "yearly", "overall", F.lit(0.0)) + F.col("expected")).alias("estimate"),
        )
    )
