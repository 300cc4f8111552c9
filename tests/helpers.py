"""Small builders for test inputs."""

from __future__ import annotations

from macropanel import catalog as C


def wide_rows(spark, rows):
    """A wide panel from ``(entity, year, {indicator: value})`` triples; missing indicators are null."""
    data = [(e, y, *[vals.get(c) for c in C.INDICATORS]) for e, y, vals in rows]
    return spark.createDataFrame(data, C.WIDE_SCHEMA)


def full_row(**overrides):
    """Indicator values that pass every check, with overrides."""
    base = {
        C.INFLATION: 7.0,
        C.GROWTH: 3.0,
        C.FX: 2.0,
        C.CREDIT: 18.0,
        C.DEBT: 55.0,
        "current_account_pct_gdp": -2.0,
        "trade_pct_gdp": 80.0,
        "unemployment_pct": 6.0,
    }
    base.update(overrides)
    return base


def empty_lookup(spark):
    return spark.createDataFrame([], C.DEBT_LOOKUP_SCHEMA)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
