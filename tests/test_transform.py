"""Edge cases of the transform steps, on small panels built here."""

import pytest
from helpers import empty_lookup, full_row, wide_rows
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.functions import labels as L
from macropanel.functions.rounding import exact_mean, r2
from macropanel.operators import transform as TR


def _values(df, col, order="year"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_r2_rounds_half_to_even_on_scaled_value(spark):
    xs = [0.125, 0.545, 1.005, 1.015, -0.125, 5.004, -0.001, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["y"] for r in df.select(r2("x").alias("y")).collect()]
    assert got == [0.12, 0.55, 1.0, 1.01, -0.12, 5.0, 0.0, None]
    # -0.001 rounds to zero, never to negative zero
    assert str(got[6]) == "0.0"


def test_r2_is_idempotent_and_leaves_two_decimals(spark):
    df = spark.range(0, 20001).select(((F.col("id") - 10000) / 997.0).alias("x"))
    once = df.select(r2("x").alias("x"))
    twice = once.select(r2("x").alias("x"))
    assert once.exceptAll(twice).count() == 0
    assert once.where(F.abs(F.col("x") * 100 - F.rint(F.col("x") * 100)) > 1e-6).count() == 0


def test_exact_mean_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", 72.3), ("a", 72.4), ("b", -0.01), ("b", -0.02), ("c", None)], "k string, x double"
    )
    got = {r["k"]: (r["m1"], r["m2"]) for r in df.groupBy("k").agg(
        exact_mean("x", 1).alias("m1"), exact_mean("x").alias("m2")).collect()}
    assert got["a"] == (72.4, 72.35)
    assert got["b"] == (-0.0, -0.02) or got["b"] == (0.0, -0.02)
    assert got["c"] == (None, None)


def test_gap_fill_forward_then_leading_back(spark):
    panel = wide_rows(spark, [("A", 2000 + i, {C.INFLATION: v}) for i, v in enumerate([None, 2.0, None, 5.0, None])])
    out = TR.gap_fill(panel)
    assert _values(out, C.INFLATION) == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert _values(out, C.GROWTH) == [None] * 5


def test_forward_fill_keeps_leading_nulls(spark):
    panel = wide_rows(spark, [("A", 2000 + i, {C.INFLATION: v}) for i, v in enumerate([None, 2.0, None, 5.0, None])])
    assert _values(TR.forward_fill(panel), C.INFLATION) == [None, 2.0, 2.0, 5.0, 5.0]


def test_window_runs_before_fill(spark):
    panel = wide_rows(
        spark, [("A", 1999, {C.INFLATION: 9.0}), ("A", 2000, {}), ("A", 2001, {C.INFLATION: 4.0})]
    )
    fact = TR.transform_panel(panel, empty_lookup(spark))
    assert _values(fact, "year") == [2000, 2001]
    assert _values(fact, C.INFLATION) == [4.0, 4.0]


def test_fill_never_crosses_entities(spark):
    panel = wide_rows(spark, [("A", 2000, {C.INFLATION: 1.0}), ("B", 2001, {})])
    out = TR.gap_fill(panel)
    assert {r["entity"]: r[C.INFLATION] for r in out.collect()} == {"A": 1.0, "B": None}


def test_fx_change_uses_rounded_rates(spark):
    panel = wide_rows(spark, [("A", 2000, full_row(**{C.FX: 1.004})), ("A", 2001, full_row(**{C.FX: 1.016}))])
    fact = TR.transform_panel(panel, empty_lookup(spark))
    assert _values(fact, C.FX) == [1.0, 1.02]
    assert _values(fact, "fx_yoy_change_pct") == [None, 2.0]


def test_fx_change_from_zero_rate_is_null(spark):
    panel = wide_rows(spark, [("A", 2000, full_row(**{C.FX: 0.001})), ("A", 2001, full_row(**{C.FX: 2.0}))])
    fact = TR.transform_panel(panel, empty_lookup(spark))
    assert _values(fact, "fx_yoy_change_pct") == [None, None]


def test_previous_row_is_previous_present_row(spark):
    from macropanel.plans import analyses as A

    panel = wide_rows(spark, [("A", 2000, full_row(**{C.INFLATION: 1.0})), ("A", 2003, full_row(**{C.INFLATION: 4.0}))])
    changes = A.yearly_changes(TR.transform_panel(panel, empty_lookup(spark), with_sequence=True))
    assert _values(changes, f"{C.INFLATION}_yoy") == [None, 3.0]


def test_repeated_year_order_uses_raw_values(spark):
    # 2001 appears twice; the row with null inflation sorts first even though filling changes its value.
    panel = wide_rows(
        spark,
        [
            ("A", 2000, full_row(**{C.INFLATION: 9.0, C.FX: 1.0})),
            ("A", 2001, full_row(**{C.INFLATION: 3.0, C.FX: 2.0})),
            ("A", 2001, full_row(**{C.INFLATION: None, C.FX: 4.0})),
        ],
    )
    fact = TR.transform_panel(panel, empty_lookup(spark), with_sequence=True)
    rows = [(r["row_seq"], r[C.INFLATION], r[C.FX], r["fx_yoy_change_pct"]) for r in fact.orderBy("row_seq").collect()]
    assert rows == [(1, 9.0, 1.0, None), (2, 9.0, 4.0, 300.0), (3, 3.0, 2.0, -50.0)]


@pytest.mark.parametrize(
    "value,band",
    [(5.0, "Low (<5%)"), (5.004, "Low (<5%)"), (5.01, "Moderate (5-10%)"), (10.0, "Moderate (5-10%)"),
     (20.0, "High (10-20%)"), (20.01, "Very High (>20%)"), (None, None)],
)
def test_inflation_band_after_rounding(spark, value, band):
    panel = wide_rows(spark, [("A", 2000, full_row(**{C.INFLATION: value}))])
    assert _values(TR.transform_panel(panel, empty_lookup(spark)), "inflation_band") == [band]


def test_label_boundaries(spark):
    df = spark.createDataFrame(
        [(59.99, -0.01, 15.0, 60.0), (60.0, 0.0, 20.0, 90.0), (89.99, 5.0, 20.01, 90.01), (90.0, 15.0, None, None),
         (None, 15.01, None, None)],
        "debt double, fx double, credit double, tier double",
    )
    out = df.select(
        L.debt_sustainability("debt").alias("d"), L.fx_regime("fx").alias("f"),
        L.credit_depth("credit").alias("c"), L.alert_tier("tier").alias("t"),
    ).collect()
    assert [r["d"] for r in out] == ["Sustainable (<60%)", "Warning (60-90%)", "Warning (60-90%)", "Distress (>90%)", "Unknown"]
    assert [r["f"] for r in out] == ["Appreciation", "Stable/Mild", "Stable/Mild", "Moderate Depreciation", "Sharp Depreciation"]
    assert [r["c"] for r in out] == ["Shallow", "Moderate", "Deep", "Shallow", "Shallow"]
    assert [r["t"] for r in out] == ["green", "amber", "red", "green", "green"]


def test_decade_labels(spark):
    df = spark.createDataFrame([(2000,), (2009,), (2010,), (2023,)], "year int")
    assert [r[0] for r in df.select(L.decade("year")).collect()] == ["2000s", "2000s", "2010s", "2020s"]


def test_debt_lookup_only_for_wholly_missing_series(spark):
    panel = wide_rows(
        spark,
        [
            ("HAS", 2000, full_row(**{C.DEBT: None})),
            ("HAS", 2001, full_row(**{C.DEBT: 70.0})),
            ("NONE", 2000, full_row(**{C.DEBT: None})),
            ("NONE", 2001, full_row(**{C.DEBT: None})),
            ("NONE", 2022, full_row(**{C.DEBT: None})),
        ],
    )
    lookup = spark.createDataFrame(
        [("HAS", 2000, 10.0), ("NONE", 2000, 61.235), ("NONE", 2001, None), ("NONE", 2000, 61.235)],
        C.DEBT_LOOKUP_SCHEMA,
    )
    fact = TR.transform_panel(panel, lookup)
    got = {(r["entity"], r["year"]): (r[C.DEBT], r["debt_sustainability"]) for r in fact.collect()}
    assert got[("HAS", 2000)] == (70.0, "Warning (60-90%)")
    assert got[("NONE", 2000)] == (61.24, "Warning (60-90%)")
    assert got[("NONE", 2001)] == (None, "Unknown")
    assert got[("NONE", 2022)] == (None, "Unknown")


def test_fact_has_declared_columns_and_lineage(spark):
    from datetime import datetime, timezone

    panel = wide_rows(spark, [("A", 2000, full_row())])
    when = datetime(2025, 6, 1, 12, 30, 45, 123456, tzinfo=timezone.utc)
    fact = TR.transform_panel(panel, empty_lookup(spark), "bulk feed", when)
    assert fact.schema == C.FACT_SCHEMA or [f.name for f in fact.schema] == list(C.FACT_COLUMNS)
    assert [f.dataType for f in fact.schema] == [f.dataType for f in C.FACT_SCHEMA]
    stamped = TR.lineage_stamp(fact.select("entity", "year"), "bulk feed", when).first()
    assert stamped["data_source"] == "bulk feed"
    assert stamped["loaded_text"] == "2025-06-01 12:30:45"


def test_nan_counts_as_missing(spark):
    panel = wide_rows(spark, [("A", 2000, full_row(**{C.INFLATION: float("nan")})), ("A", 2001, full_row(**{C.INFLATION: 3.0}))])
    fact = TR.transform_panel(panel, empty_lookup(spark))
    assert _values(fact, C.INFLATION) == [3.0, 3.0]
