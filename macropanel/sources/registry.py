"""The entity registry and the indicator catalog as lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that count as white space around a code.
WHITE_SPACE = " \t\n\r\f\x0b"


def economies_current(economies: DataFrame) -> DataFrame:
    """Current registry row per entity code: latest ``updated_at``, ties to the greater ``entity_id``.

    A ``max`` over a struct led by the ordering keys is a partial aggregate, so
    an entity registered many times is reduced map-side. ``n_versions`` counts
    the entity's rows.
    """
    cols = ["name", "kind", "region", "currency"]
    best = F.max(F.struct("updated_at", "entity_id", *cols)).alias("_best")
    return economies.groupBy("entity").agg(best, F.count(F.lit(1)).alias("n_versions")).select(
        "entity",
        F.col("_best.entity_id").alias("entity_id"),
        *[F.col(f"_best.{c}").alias(c) for c in cols],
        F.col("_best.updated_at").alias("updated_at"),
        "n_versions",
    )


def registered_entities(economies: DataFrame) -> DataFrame:
    """Distinct entity codes of the registry, compared exactly as stored."""
    return economies.select("entity").distinct()


def catalog_entries(catalog: DataFrame) -> list[tuple[str, str]]:
    """The ``(code, indicator)`` pairs of the catalog, in catalog order of the indicators.

    The catalog has one row per panel column, so it is as small as a table is wide.
    """
    rows = catalog.select("code", "indicator").collect()
    return [(r["code"], r["indicator"]) for r in rows]


def code_to_indicator(entries: list[tuple[str, str]]) -> Column:
    """A literal map from catalog code to indicator name, evaluated inside codegen."""
    if not entries:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for pair in entries for x in pair])


def normalise_code(code: Column | str) -> Column:
    """Codes are matched trimmed of white space and upper-cased."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.trim(c, F.lit(WHITE_SPACE)))
