"""Estimates of hidden series against their values and the regional mean."""

import math

import numpy as np
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.plans import estimates as ES
from macropanel.plans.series import observed_values
from macropanel.sources.registry import economies_current
from macropanel.sources.tables import read_table


def held_out_ratios(panel, economies):
    """Hide a tenth of each indicator's series; mean error as a share of the regional mean's error."""
    hidden = {c: F.abs(F.xxhash64("entity", F.lit(c))) % 10 == 0 for c in C.INDICATORS}
    blanked = panel.withColumns({c: F.when(~hidden[c], F.col(c)) for c in C.INDICATORS})
    truth, left = observed_values(panel), observed_values(blanked)
    truth = truth.join(left, ["entity", "indicator", "year"], "left_anti")
    region = economies_current(economies).select("entity", "region")
    keys = ["indicator", "year", "region"]
    means = left.join(region, "entity", "left").fillna("", ["region"]).groupBy(*keys).agg(F.avg("value").alias("mean"))
    both = truth.join(region, "entity", "left").fillna("", ["region"]).join(means, keys)
    both = both.join(ES.missing_indicator_estimates(blanked, economies), ["entity", "year", "indicator"], "left")
    rows = both.groupBy("indicator").agg(
        (F.avg(F.abs(F.col("estimate") - F.col("value"))) / F.avg(F.abs(F.col("mean") - F.col("value")))).alias("ratio"),
        F.count_if(F.col("estimate").isNull()).alias("none"),
    )
    found = {r["indicator"]: r for r in rows.collect()}
    assert not any(r["none"] for r in found.values())
    return {name: r["ratio"] for name, r in found.items()}


def test_estimates_beat_the_regional_mean(spark, data_root):
    panel, economies = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("wide_panel", "economies"))
    ratios = held_out_ratios(panel, economies)
    print(ratios)
    assert np.mean(list(ratios.values())) < 1
    tied = held_out_ratios(panel.withColumn("trade_pct_gdp", F.col("unemployment_pct") * 7.5), economies)
    print(tied)
    assert tied["trade_pct_gdp"] <= 0.5 and np.mean(list(tied.values())) < 1


def test_rows_are_those_of_wholly_missing_indicators(spark):
    rows = [
        ("A", 2001, 1.0, 2.0, *[None] * 6),
        ("A", 2001, None, 2.0, *[None] * 6),
        ("A", 2002, None, None, *[None] * 6),
        ("A", 1990, None, None, 5.0, *[None] * 5),
        ("B", 2001, None, float("nan"), 4.0, *[None] * 5),
        ("empty", 2005, *[None] * 8),
    ]
    panel = spark.createDataFrame(rows, C.WIDE_SCHEMA)
    found = {tuple(r)[:3]: r.estimate for r in ES.missing_indicator_estimates(panel, spark.createDataFrame([], C.ECONOMIES_SCHEMA)).collect()}
    lacks = {"A": C.INDICATORS[2:], "B": (*C.INDICATORS[:2], *C.INDICATORS[3:]), "empty": C.INDICATORS}
    listed = [("A", 2001), ("A", 2002), ("B", 2001), ("empty", 2005)]
    assert found.keys() == {(e, y, i) for e, y in listed for i in lacks[e]}
    assert all(math.isfinite(v) for v in found.values())
    assert found["empty", 2005, C.FX] == 4.0 and found["B", 2001, C.INFLATION] == 1.0
    assert ES.missing_indicator_estimates(panel.limit(0), spark.createDataFrame([], C.ECONOMIES_SCHEMA)).count() == 0


def test_estimates_from_constant_indicators(spark):
    panel = spark.createDataFrame([(e, 2001, 1.0, 2.0, *[None] * 6) for e in "ABC"], C.WIDE_SCHEMA)
    found = ES.missing_indicator_estimates(panel, spark.createDataFrame([], C.ECONOMIES_SCHEMA)).collect()
    assert len(found) == 18 and all(r.estimate == 0.0 for r in found)
