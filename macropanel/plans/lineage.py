"""Where every number of the fact table comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.functions.rounding import r2
from macropanel.operators import transform as TR
from macropanel.sources.registry import code_to_indicator

ORIGINS = ("payload", "stand_in", "debt_lookup")


def current_payload_ids(status: DataFrame, catalog: list[tuple[str, str]]) -> DataFrame:
    """Per entity, the id of the current payload of each indicator, as a map ``payload_ids``.

    An entity has one current payload per catalog code, so the map stays small.
    """
    named = status.select("entity", code_to_indicator(catalog)[F.col("code")].alias("indicator"), "payload_id")
    newest = named.groupBy("entity", "indicator").agg(F.max("payload_id").alias("payload_id"))
    return newest.groupBy("entity").agg(
        F.map_from_entries(F.collect_list(F.struct("indicator", "payload_id"))).alias("payload_ids")
    )


def cell_lineage(
    panel: DataFrame, debt_lookup: DataFrame, status: DataFrame, catalog: list[tuple[str, str]]
) -> DataFrame:
    """One row per fact row and indicator: the value, its origin and the year it was observed in.

    ``panel`` is the aligned panel with ``from_fallback``. The transform's own window fills
    the years of the known values exactly as it fills the values, so each filled cell
    names the year that gave it.
    """
    raw = TR.clean_measures(TR.analysis_window(panel.select(*C.WIDE_SCHEMA.fieldNames(), "from_fallback")))
    own = {f"_year_{c}": F.when(F.col(c).isNotNull(), F.col("year")) for c in C.INDICATORS}
    values, years = TR.gap_fill_columns(), TR.gap_fill_columns(tuple(own))
    whole_entity = TR.panel_window().rowsBetween(*TR._ALL)
    filled = raw.withColumns(own).select(
        "entity",
        "year",
        "from_fallback",
        (F.count(C.DEBT).over(whole_entity) > 0).alias("_has_debt"),
        *[F.col(c).isNull().alias(f"_gap_{c}") for c in C.INDICATORS],
        *[r2(values[c]).alias(f"_value_{c}") for c in C.INDICATORS],
        *[years[f"_year_{c}"].alias(f"_year_{c}") for c in C.INDICATORS],
    )
    filled = filled.withColumnRenamed(f"_value_{C.DEBT}", C.DEBT)
    facts = TR.apply_debt_lookup(filled, debt_lookup, F.col("_has_debt")).withColumnRenamed(C.DEBT, f"_value_{C.DEBT}")
    facts = facts.join(current_payload_ids(status, catalog), "entity", "left")
    payload, stand_in, lookup = ORIGINS

    def cell(c: str):
        looked_up = F.col("from_lookup") if c == C.DEBT else F.lit(False)
        origin = F.when(looked_up, lookup).when(F.col("from_fallback"), stand_in).otherwise(payload)
        known = F.col(f"_value_{c}").isNotNull()
        return F.struct(
            F.lit(c).alias("indicator"),
            F.col(f"_value_{c}").alias("value"),
            F.when(known, origin).alias("origin"),
            (known & ~looked_up & F.col(f"_gap_{c}")).alias("filled"),
            F.when(known, F.when(looked_up, F.col("year")).otherwise(F.col(f"_year_{c}"))).alias("source_year"),
            F.when(known & (origin == payload), F.try_element_at("payload_ids", F.lit(c))).alias("payload_id"),
        )

    cells = facts.select("entity", "year", F.explode(F.array(*[cell(c) for c in C.INDICATORS])).alias("cell"))
    return cells.select("entity", "year", "cell.*")
