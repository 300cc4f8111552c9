"""The six data-quality checks, per entity and pooled.

Each check counts offending rows; it passes when the count is 0. A null
offends every range check, and an empty input passes everything. All six are
computed in one aggregate keyed by entity: the pooled report sums the
per-entity counts, so no check needs a global distinct or a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel import catalog as C

CHECK_COLUMNS = (
    "unique_key",
    "year_range",
    "inflation_floor",
    "growth_range",
    "fx_positive",
    "not_all_null",
)


def _offends(passes: Column) -> Column:
    # A row offends unless its condition is true; null counts as an offence.
    return F.count_if(~F.coalesce(passes, F.lit(False)))


def check_expressions(
    start: int = C.WINDOW_START, end: int = C.WINDOW_END
) -> dict[str, Column]:
    """Aggregate expressions counting offending rows of each check, keyed by check column."""
    year, infl, growth, fx = (F.col(c) for c in ("year", C.INFLATION, C.GROWTH, C.FX))
    return {
        "unique_key": F.count(F.lit(1)) - F.count_distinct(year),
        "year_range": _offends(year.between(start, end)),
        "inflation_floor": _offends(infl > -5),
        "growth_range": _offends(growth.between(-20, 30)),
        "fx_positive": _offends(fx > 0),
        "not_all_null": F.count_if(infl.isNull() & growth.isNull()),
    }


def checks_by_entity(df: DataFrame, entity: str = "entity") -> DataFrame:
    """One row per entity: ``n_rows`` and the offending-row count of every check."""
    exprs = check_expressions()
    return df.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[exprs[name].cast("long").alias(name) for name in CHECK_COLUMNS],
    )


def single_check(df: DataFrame, check: str, entity: str = "entity") -> DataFrame:
    """Per entity: ``violations`` of one check and ``passed``."""
    violations = check_expressions()[check].cast("long")
    out = df.groupBy(entity).agg(violations.alias("violations"))
    return out.withColumn("passed", F.col("violations") == 0)


def failed_check_names(counts: DataFrame) -> Column:
    """Names of the failed checks of a ``checks_by_entity`` row, in report order."""
    names = F.array(
        *[F.when(F.col(col) > 0, F.lit(name)) for col, name in zip(CHECK_COLUMNS, C.CHECK_NAMES)]
    )
    return F.filter(names, lambda n: n.isNotNull())


def quality_report(df: DataFrame, entity: str = "entity") -> DataFrame:
    """Six rows, one per check, with pooled ``violations``, ``passed`` and ``all_passed``.

    Pooled violations are sums of per-entity counts (rows minus distinct
    entity-years for the key check). With no input rows all six pass with 0.
    """
    per_entity = checks_by_entity(df, entity)
    totals = per_entity.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in CHECK_COLUMNS]
    )
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(name).alias("check_name"), F.col(col).alias("violations"))
                    for i, (col, name) in enumerate(zip(CHECK_COLUMNS, C.CHECK_NAMES))
                ]
            )
        ).alias("c"),
        (F.greatest(*[F.col(c) for c in CHECK_COLUMNS]) == 0).alias("all_passed"),
    )
    return stacked.select(
        F.col("c.check_name").alias("check_name"),
        F.col("c.violations").alias("violations"),
        (F.col("c.violations") == 0).alias("passed"),
        "all_passed",
    )


def totals(df: DataFrame, entity: str = "entity") -> dict[str, int]:
    """Collect, in one pass, the pooled offending-row count of every check and ``n_rows``."""
    sums = checks_by_entity(df, entity).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHECK_COLUMNS],
    ).first()
    return {k: int(sums[k]) for k in ("n_rows", *CHECK_COLUMNS)}


def verdict(report: DataFrame) -> bool:
    """Collect the overall verdict of a quality report (one boolean)."""
    row = report.agg(F.bool_and("passed").alias("ok")).first()
    return bool(row["ok"]) if row is not None and row["ok"] is not None else True


def checks_by_region(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Offending rows of every check per region of the entity's current registry row.

    The per-entity counts are joined to the registry (one row per entity), then
    summed; unregistered entities and entities without a region form the null
    region. ``n_failed_entities`` counts entities failing any check.
    """
    per_entity = checks_by_entity(df).join(registry.select("entity", "region"), "entity", "left")
    failing = F.greatest(*[F.col(c) for c in CHECK_COLUMNS]) > 0
    return per_entity.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.sum("n_rows").alias("n_rows"),
        F.count_if(failing).alias("n_failed_entities"),
        *[F.sum(c).cast("long").alias(c) for c in CHECK_COLUMNS],
    )
