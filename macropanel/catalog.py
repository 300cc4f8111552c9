"""Indicators, table schemas, labels and defaults shared by every job.

The panel is keyed by ``(entity, year)`` and carries eight annual indicators.
Everything here is data, not logic: schemas are declared once so that every
read is typed up front and no job ever infers a schema from the data.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# Panel column names of the eight indicators, in catalog order.
INDICATORS: tuple[str, ...] = (
    "inflation_pct",
    "gdp_growth_pct",
    "official_fx_rate",
    "private_credit_pct_gdp",
    "central_govt_debt_pct_gdp",
    "current_account_pct_gdp",
    "trade_pct_gdp",
    "unemployment_pct",
)

INFLATION = "inflation_pct"
GROWTH = "gdp_growth_pct"
FX = "official_fx_rate"
CREDIT = "private_credit_pct_gdp"
DEBT = "central_govt_debt_pct_gdp"

KEYS: tuple[str, ...] = ("entity", "year")

# Analysis window applied before any gap filling.
WINDOW_START = 2000
WINDOW_END = 2023

# Lineage defaults; both are parameters of every loading job.
DEFAULT_SOURCE_LABEL = "indicator service"
DEFAULT_RUN_TIME = datetime(2024, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

# Inflation band labels, upper bounds inclusive (<=5, <=10, <=20, above).
INFLATION_BANDS = ("Low (<5%)", "Moderate (5-10%)", "High (10-20%)", "Very High (>20%)")
INFLATION_EDGES = (5.0, 10.0, 20.0)

# Debt sustainability labels, upper bounds exclusive (<60, <90, rest), and the null label.
DEBT_CLASSES = ("Sustainable (<60%)", "Warning (60-90%)", "Distress (>90%)")
DEBT_EDGES = (60.0, 90.0)
DEBT_UNKNOWN = "Unknown"

# FX regime labels for the year-on-year FX change (>15, >5, >=0, below 0).
FX_REGIMES = ("Sharp Depreciation", "Moderate Depreciation", "Stable/Mild", "Appreciation")

# Private credit depth labels (>20, >15, otherwise including null).
CREDIT_DEPTHS = ("Deep", "Moderate", "Shallow")

# Debt alert colours as the dashboard marks them (>90, >60, otherwise including null).
ALERT_TIERS = ("red", "amber", "green")

# Names of the six data-quality checks, in report order.
CHECK_NAMES = (
    "No duplicate years",
    "Year range 2000-2023",
    "Inflation > -5%",
    "GDP growth in [-20%, 30%]",
    "FX rate positive",
    "No fully null rows",
)

# Top-k categories of the best/worst growth report.
TOP_LABEL = "Top 5"
BOTTOM_LABEL = "Bottom 5"

# Payload status values.
STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_ERROR = "error"

# Reading rejection reasons, in the order they are tested.
READING_REASONS = ("unknown_code", "unknown_entity", "missing_value", "year_out_of_window")

# Service request query string for the analysis window.
REQUEST_QUERY = "?format=json&date={start}:{end}&per_page=100"


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


CATALOG_SCHEMA = T.StructType(
    _fields(
        ("code", T.StringType()),
        ("indicator", T.StringType()),
        ("unit", T.StringType()),
        ("description", T.StringType()),
    )
)

ECONOMIES_SCHEMA = T.StructType(
    _fields(
        ("entity_id", T.LongType()),
        ("entity", T.StringType()),
        ("name", T.StringType()),
        ("kind", T.StringType()),
        ("region", T.StringType()),
        ("currency", T.StringType()),
        ("updated_at", T.TimestampType()),
    )
)

PAYLOADS_SCHEMA = T.StructType(
    _fields(
        ("payload_id", T.LongType()),
        ("entity", T.StringType()),
        ("code", T.StringType()),
        ("request_url", T.StringType()),
        ("fetched_at", T.TimestampType()),
        ("http_status", T.IntegerType()),
        ("body", T.StringType()),
        ("error", T.StringType()),
    )
)

WIDE_SCHEMA = T.StructType(
    _fields(("entity", T.StringType()), ("year", T.IntegerType()))
    + _fields(*[(name, T.DoubleType()) for name in INDICATORS])
)

DEBT_LOOKUP_SCHEMA = T.StructType(
    _fields(("entity", T.StringType()), ("year", T.IntegerType()), ("value", T.DoubleType()))
)

READINGS_SCHEMA = T.StructType(
    _fields(
        ("reading_id", T.LongType()),
        ("entity", T.StringType()),
        ("code", T.StringType()),
        ("year", T.IntegerType()),
        ("value", T.DoubleType()),
        ("vintage", T.TimestampType()),
        ("received_at", T.TimestampType()),
        ("source", T.StringType()),
        ("note", T.StringType()),
    )
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "indicator_catalog": CATALOG_SCHEMA,
    "economies": ECONOMIES_SCHEMA,
    "api_payloads": PAYLOADS_SCHEMA,
    "wide_panel": WIDE_SCHEMA,
    "debt_lookup": DEBT_LOOKUP_SCHEMA,
    "indicator_readings": READINGS_SCHEMA,
}

DERIVED_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("inflation_band", T.StringType()),
    ("fx_yoy_change_pct", T.DoubleType()),
    ("debt_sustainability", T.StringType()),
    ("real_gdp_proxy", T.DoubleType()),
    ("data_source", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

FACT_SCHEMA = T.StructType(list(WIDE_SCHEMA.fields) + _fields(*DERIVED_COLUMNS))
FACT_COLUMNS: tuple[str, ...] = tuple(FACT_SCHEMA.fieldNames())

SUMMARY_COLUMNS: tuple[str, ...] = (
    "entity",
    "year",
    INFLATION,
    GROWTH,
    FX,
    DEBT,
    "inflation_band",
    "debt_sustainability",
)

CHANGE_MEASURES: tuple[str, ...] = (INFLATION, GROWTH, FX)
CHANGES_COLUMNS: tuple[str, ...] = ("entity", "year", *CHANGE_MEASURES) + tuple(
    f"{name}_yoy" for name in CHANGE_MEASURES
)

SUMMARY_SCHEMA = T.StructType([FACT_SCHEMA[name] for name in SUMMARY_COLUMNS])
CHANGES_SCHEMA = T.StructType(
    [FACT_SCHEMA[name] for name in ("entity", "year", *CHANGE_MEASURES)]
    + _fields(*[(f"{name}_yoy", T.DoubleType()) for name in CHANGE_MEASURES])
)

# Warehouse table names.
FACT_TABLE = "macro_indicators"
SUMMARY_TABLE = "macro_summary"
CHANGES_TABLE = "yearly_changes"
QUARANTINE_TABLE = "macro_indicators_quarantine"

QUARANTINE_SCHEMA = T.StructType(
    list(FACT_SCHEMA.fields) + [T.StructField("failed_checks", T.ArrayType(T.StringType()), True)]
)
