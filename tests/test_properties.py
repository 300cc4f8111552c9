"""Laws of the transform on the sf0.01 panel: idempotent fill, order and partition independence."""

from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.operators import transform as TR
from macropanel.sources.tables import read_table


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gap_fill_is_idempotent_and_keeps_observed_values(spark, sf001):
    panel = TR.clean_measures(TR.analysis_window(read_table(spark, sf001, "wide_panel")))
    once = TR.gap_fill(panel)
    assert _same(once, TR.gap_fill(once))
    observed = panel.where(F.col(C.INFLATION).isNotNull()).select("entity", "year", C.INFLATION)
    assert observed.exceptAll(once.select("entity", "year", C.INFLATION)).count() == 0


def test_transform_ignores_row_order_and_partitioning(spark, sf001):
    panel = read_table(spark, sf001, "wide_panel")
    lookup = read_table(spark, sf001, "debt_lookup")
    base = TR.transform_panel(panel, lookup)
    shuffled = TR.transform_panel(panel.repartition(13).orderBy(F.rand(7)), lookup.repartition(3))
    assert _same(base, shuffled)


def test_adding_an_entity_changes_no_other_entity(spark, sf001):
    panel = read_table(spark, sf001, "wide_panel")
    lookup = read_table(spark, sf001, "debt_lookup")
    extra = panel.where(F.col("entity") == panel.select(F.min("entity")).first()[0]).withColumn(
        "entity", F.lit("NEW-ENTITY")
    )
    base = TR.transform_panel(panel, lookup)
    grown = TR.transform_panel(panel.unionByName(extra), lookup).where(F.col("entity") != "NEW-ENTITY")
    assert _same(base, grown)
