"""The panel transform: window, gap fill, rounding, bands, changes, debt fallback, lineage.

Every series operation runs over one window specification: rows of an entity
ordered by year, then by the eight indicators ascending with nulls first. That
order only matters for a repeated year and makes results independent of how
the input is stored or partitioned. All windows share that specification, so
the whole transform needs a single exchange (hash on ``entity``) and a single
sort; the debt lookup is joined after the windows on ``entity`` alone, so it
reuses that partitioning and the window's sort order.

Per-entity series are bounded by the analysis window (24 years) times the
number of times a year repeats, so one entity per window partition is a small
unit of work even for a very large panel.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel import catalog as C
from macropanel.functions import labels as L
from macropanel.functions.rounding import nan_to_null, r2

_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)

# Measures whose previous-row value the fact table carries (with its sequence).
NEIGHBOUR_MEASURES = (C.INFLATION, C.GROWTH, C.FX, C.CREDIT, C.DEBT)
SEQUENCE_COLUMNS = (
    "row_seq",
    "prev_year",
    "next_year",
    *[f"prev_{c}" for c in NEIGHBOUR_MEASURES],
    f"next_{C.DEBT}",
)
_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def panel_window(entity: str = "entity", year: str = "year", tie_columns=C.INDICATORS) -> WindowSpec:
    """Rows of one entity in year order, repeated years ordered by the indicators (nulls first)."""
    order = [F.col(year).asc()] + [F.col(c).asc_nulls_first() for c in tie_columns]
    return Window.partitionBy(entity).orderBy(*order)


def analysis_window(df: DataFrame, start: int = C.WINDOW_START, end: int = C.WINDOW_END) -> DataFrame:
    """Keep rows with ``start <= year <= end``. Runs before any filling, so outside years never donate."""
    return df.where(F.col("year").between(start, end))


def clean_measures(df: DataFrame, columns=C.INDICATORS) -> DataFrame:
    """Treat NaN as missing on entry."""
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def numeric_measures(df: DataFrame, keys=C.KEYS) -> list[str]:
    """Names of the numeric, non-key columns: the targets of fill and rounding."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in keys
    ]


def round_measures(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Round every numeric measure column with :func:`r2`; keys and other columns unchanged."""
    columns = numeric_measures(df) if columns is None else columns
    return df.withColumns({c: r2(c) for c in columns})


def forward_fill(df: DataFrame, columns=C.INDICATORS, entity: str = "entity") -> DataFrame:
    """A null takes the nearest earlier non-null value of the same entity; leading nulls stay."""
    w = panel_window(entity).rowsBetween(*_TO_HERE)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def gap_fill_columns(columns=C.INDICATORS, entity: str = "entity") -> dict[str, Column]:
    """Forward fill, then back-fill only the leading gap from the first non-null value.

    The back-fill reads ``first(ignorenulls)`` over the whole partition, which is
    computed once per partition; a frame running to the end of the partition
    would be quadratic in the series length.
    """
    w = panel_window(entity)
    return {
        c: F.coalesce(
            F.last(c, ignorenulls=True).over(w.rowsBetween(*_TO_HERE)),
            F.first(c, ignorenulls=True).over(w.rowsBetween(*_ALL)),
        )
        for c in columns
    }


def gap_fill(df: DataFrame, columns=C.INDICATORS, entity: str = "entity") -> DataFrame:
    """Fill each indicator forward per entity, then its leading nulls backward; all-null stays null."""
    return df.withColumns(gap_fill_columns(columns, entity))


def previous(c: str, entity: str = "entity") -> Column:
    """The value on the previous row of the same entity (previous row present, across gaps)."""
    return F.lag(c).over(panel_window(entity))


def pct_change(c: str, entity: str = "entity") -> Column:
    """r2 of the percent change from the previous row; null on the first row, a null or a zero base."""
    return r2((F.try_divide(F.col(c), previous(c, entity)) - 1.0) * 100.0)


def first_difference(c: str, entity: str = "entity") -> Column:
    """r2 of the absolute change from the previous row; null on the first row or a null operand."""
    return r2(F.col(c) - previous(c, entity))


def debt_lookup_by_entity(lookup: DataFrame, start: int = C.WINDOW_START, end: int = C.WINDOW_END) -> DataFrame:
    """Stand-in debt values grouped per entity as a set of ``(year, value)`` pairs.

    The year filter reaches the Parquet scan. ``collect_set`` merges copies in the
    map-side partial aggregate, and ``(entity, year)`` does not repeat, so each set
    holds at most one entry per year of the window.
    """
    return (
        analysis_window(lookup, start, end)
        .groupBy("entity")
        .agg(F.collect_set(F.struct("year", "value")).alias("_debt_lookup"))
    )


def _lookup_value(year: Column) -> Column:
    hits = F.filter(F.col("_debt_lookup"), lambda s: s["year"] == year)
    return F.array_max(F.transform(hits, lambda s: s["value"]))


def apply_debt_lookup(
    panel: DataFrame,
    lookup: DataFrame,
    has_debt: Column | None = None,
    start: int = C.WINDOW_START,
    end: int = C.WINDOW_END,
    neighbours: bool = False,
) -> DataFrame:
    """Replace a wholly missing debt series by r2 of the stand-in value for the same year.

    Only entities whose debt is null on every row use the lookup; any other
    entity keeps its own values, null or not. Adds ``from_lookup``. With
    ``neighbours`` the ``prev_``/``next_`` debt columns are replaced the same
    way, from the stand-in values of ``prev_year`` and ``next_year``.
    """
    if has_debt is None:
        has_debt = F.count(C.DEBT).over(Window.partitionBy("entity")) > 0
    flagged = panel.withColumn("from_lookup", ~has_debt)
    joined = flagged.join(debt_lookup_by_entity(lookup, start, end), "entity", "left")
    def looked_up(year: str, own: str) -> Column:
        return F.when(F.col("from_lookup"), r2(_lookup_value(F.col(year)))).otherwise(F.col(own))

    replaced = {C.DEBT: looked_up("year", C.DEBT)}
    if neighbours:
        replaced[f"prev_{C.DEBT}"] = looked_up("prev_year", f"prev_{C.DEBT}")
        replaced[f"next_{C.DEBT}"] = looked_up("next_year", f"next_{C.DEBT}")
    return joined.withColumns(replaced).drop("_debt_lookup")


def lineage_columns(source_label: str, run_time: datetime) -> dict[str, Column]:
    """Constant lineage columns, identical on every row of a run."""
    return {
        "data_source": F.lit(source_label).cast("string"),
        "loaded_at": F.lit(run_time).cast("timestamp"),
    }


def lineage_stamp(df: DataFrame, source_label: str, run_time: datetime) -> DataFrame:
    """Stamp rows with the run's source label and load time, plus the time as UTC text.

    The text is formatted once from the parameter, so it is UTC whatever the
    session time zone.
    """
    text = run_time.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return df.withColumns(lineage_columns(source_label, run_time)).withColumn("loaded_text", F.lit(text))


def transform_panel(
    panel: DataFrame,
    debt_lookup: DataFrame,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
    start: int = C.WINDOW_START,
    end: int = C.WINDOW_END,
    with_sequence: bool = False,
) -> DataFrame:
    """Turn a raw wide panel into the 16-column fact table.

    Steps, in order: analysis window; gap fill; r2 rounding; inflation band; FX
    percent change on the rounded rate; debt lookup for entities with no debt
    at all; debt label; real growth proxy; lineage.

    Derived values are computed under temporary names so that every window
    keeps ordering by the raw indicator values: the row order stays the input
    order, and all windows share one sort.

    With ``with_sequence`` the result also carries ``row_seq``, numbering each
    entity's rows in that order, and the previous and next rows' values
    (``prev_*``, ``next_*``, computed in the same window), so that later
    operators reading a neighbouring row need no window of their own.
    """
    raw = clean_measures(analysis_window(panel.select(*C.WIDE_SCHEMA.fieldNames()), start, end))
    w = panel_window()
    tmp = {c: f"_v_{c}" for c in C.INDICATORS}
    fills = gap_fill_columns()
    filled = raw.withColumns({tmp[c]: r2(fills[c]) for c in C.INDICATORS}).withColumns(
        {
            "_has_debt": F.count(C.DEBT).over(w.rowsBetween(*_ALL)) > 0,
            "row_seq": F.row_number().over(w),
        }
    )
    fx = F.col(tmp[C.FX])
    neighbours = {
        "prev_year": F.lag("year").over(w),
        "next_year": F.lead("year").over(w),
        **{f"prev_{c}": F.lag(tmp[c]).over(w) for c in NEIGHBOUR_MEASURES},
        f"next_{C.DEBT}": F.lead(tmp[C.DEBT]).over(w),
    }
    changed = filled.withColumns(
        {"fx_yoy_change_pct": r2((F.try_divide(fx, F.lag(fx).over(w)) - 1.0) * 100.0), **neighbours}
    )
    values = changed.select(
        "entity", "year", *[F.col(tmp[c]).alias(c) for c in C.INDICATORS],
        "fx_yoy_change_pct", "_has_debt", "row_seq", *neighbours,
    )
    with_debt = apply_debt_lookup(values, debt_lookup, F.col("_has_debt"), start, end, neighbours=True)
    fact = with_debt.withColumns(
        {
            "inflation_band": L.inflation_band(C.INFLATION),
            "debt_sustainability": L.debt_sustainability(C.DEBT),
            "real_gdp_proxy": r2(F.col(C.GROWTH) - F.col(C.INFLATION)),
            **lineage_columns(source_label, run_time),
        }
    )
    return fact.select(*C.FACT_COLUMNS, *(SEQUENCE_COLUMNS if with_sequence else []))
