"""Incremental loads, the star schema and clean-ups keep their promises over the sf0.001 tables."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.operators.transform import transform_panel
from macropanel.plans import incremental as INC
from macropanel.plans import pipeline as PL
from macropanel.plans import star as ST
from macropanel.sources import readings as R
from macropanel.sources import warehouse as WH
from macropanel.sources.registry import catalog_entries
from macropanel.sources.tables import read_tables

SINCE = datetime(2021, 1, 1, tzinfo=timezone.utc)
LATER = datetime(2026, 7, 1, tzinfo=timezone.utc)
VALUES = [c for c in C.FACT_COLUMNS if c not in INC.LINEAGE]


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    """Usable readings of entities that pass all checks, with the registry and the debt lookup."""
    names = ("indicator_readings", "indicator_catalog", "economies", "debt_lookup")
    readings, catalog, economies, lookup = read_tables(spark, sf0001, *names)
    usable = R.usable_readings(readings, catalog_entries(catalog))
    sound = (F.col("indicator") != C.INFLATION) | (F.col("value") > -4)
    sound &= (F.col("indicator") != C.GROWTH) | F.col("value").between(-19, 29)
    sound &= (F.col("indicator") != C.FX) | (F.col("value") > 0.01)
    usable = usable.where(sound)
    complete = usable.groupBy("entity").agg(F.count_distinct("indicator").alias("n")).where("n = 8").select("entity")
    early = usable.where(F.col("received_at") < F.lit(SINCE)).where(F.col("indicator").isin(C.INFLATION, C.GROWTH, C.FX))
    early = early.groupBy("entity").agg(F.count_distinct("indicator").alias("n")).where("n = 3").select("entity")
    return usable.join(complete, "entity", "left_semi").join(early, "entity", "left_semi").cache(), economies, lookup


def load(spark, inputs, warehouse, readings, as_of=None, run_time=C.DEFAULT_RUN_TIME):
    _, economies, lookup = inputs
    panel = R.panel_as_of(readings, as_of, economies)
    fact = transform_panel(panel, lookup, run_time=run_time, with_sequence=True)
    run_id = WH.new_run_id()
    WH.publish(spark, warehouse, PL.derived_tables(PL.stage(spark, fact, warehouse, run_id)), run_id)


def current(spark, warehouse):
    schemas = {C.FACT_TABLE: C.FACT_SCHEMA, C.SUMMARY_TABLE: C.SUMMARY_SCHEMA, C.CHANGES_TABLE: C.CHANGES_SCHEMA}
    return {name: sorted(map(str, WH.read_current(spark, warehouse, name, schema).collect())) for name, schema in schemas.items()}


def test_incremental_load_equals_a_rebuild(spark, inputs, scratch):
    usable, economies, lookup = inputs
    grown, rebuilt = f"{scratch}/grown", f"{scratch}/rebuilt"
    load(spark, inputs, grown, usable.where(F.col("received_at") < F.lit(SINCE)))
    load(spark, inputs, rebuilt, usable)
    before = {(r.entity, r.year): r for r in WH.read_current(spark, grown, C.FACT_TABLE, C.FACT_SCHEMA).collect()}

    arguments = (usable, SINCE, economies, lookup, "late feed", LATER)
    result = INC.load_changes(spark, grown, *arguments)
    assert result.verdict and result.written
    changes = {(r.entity, r.year): r for r in result.changes.collect()}
    assert {r.change for r in changes.values()} == {"insert", "update"}

    after = WH.read_current(spark, grown, C.FACT_TABLE, C.FACT_SCHEMA)
    whole = WH.read_current(spark, rebuilt, C.FACT_TABLE, C.FACT_SCHEMA)
    assert sorted(map(str, after.select(VALUES).collect())) == sorted(map(str, whole.select(VALUES).collect()))
    for row in after.collect():
        key = row.entity, row.year
        assert row.data_source == ("late feed" if key in changes else before[key].data_source)
        assert key in changes or row == before[key]
    now, expected = current(spark, grown), current(spark, rebuilt)
    assert all(now[name] == expected[name] for name in (C.SUMMARY_TABLE, C.CHANGES_TABLE))

    again = INC.load_changes(spark, grown, *arguments)
    assert again.changes.count() == 0 and not again.written and current(spark, grown) == now


def test_failed_checks_keep_the_tables(spark, inputs, scratch):
    usable, economies, lookup = inputs
    warehouse = f"{scratch}/refused"
    load(spark, inputs, warehouse, usable.where(F.col("received_at") < F.lit(SINCE)))
    before = current(spark, warehouse)
    wrong = F.when(F.col("indicator") == C.GROWTH, 99.0).otherwise(F.col("value"))
    result = INC.load_changes(spark, warehouse, usable.withColumn("value", wrong), SINCE, economies, lookup)
    assert not result.verdict and not result.written and result.changes.count() > 0
    assert result.report.where("not passed").count() == 1 and current(spark, warehouse) == before


def test_star_schema_matches_each_fact_once(spark, sf0001, scratch):
    readings, catalog, economies = read_tables(spark, sf0001, "indicator_readings", "indicator_catalog", "economies")
    latest = R.registered_only(R.latest_readings(R.usable_readings(readings, catalog_entries(catalog))), economies)
    star = ST.load_star(spark, latest, economies, catalog, f"{scratch}/star")
    facts = star.observations
    assert facts.count() == latest.count() == facts.select("entity", "indicator", "year").distinct().count()
    joined = facts.join(star.economies, ["entity_id", "entity"]).join(star.indicators, "indicator")
    assert joined.count() == facts.count() and star.economies.count() == economies.count()


def test_versions_in_force(spark):
    day = lambda n: datetime(2020, 1, n, tzinfo=timezone.utc)
    rows = [(5, "A", day(10)), (4, "A", day(10)), (9, "A", day(20)), (1, "B", day(5))]
    economies = spark.createDataFrame([(i, e, "n", "economy", None, None, t) for i, e, t in rows], C.ECONOMIES_SCHEMA)
    facts = [("A", day(1)), ("A", day(10)), ("A", day(19)), ("A", day(20)), ("B", day(1)), ("B", day(30))]
    latest = spark.createDataFrame([(e, "x", n, 1.0, t) for n, (e, t) in enumerate(facts)], "entity string, indicator string, year int, value double, vintage timestamp")
    found = ST.observations_as_published(latest, ST.economy_versions(economies)).orderBy("year").collect()
    assert [r.entity_id for r in found] == [4, 5, 5, 9, 1, 1]


def test_clean_up(spark, inputs, scratch):
    usable, *_ = inputs
    warehouse = f"{scratch}/retention"
    moments = [datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2022, 2023, 2024)]
    for moment in moments:
        load(spark, inputs, warehouse, usable, moment, moment)
    now = current(spark, warehouse)
    WH.write_version(usable.limit(1), warehouse, C.FACT_TABLE, WH.new_run_id())  # a load that stopped
    tables = list(PL.WAREHOUSE_TABLES)
    # A load that another process wrote is listed, not removed.
    foreign = WH.table_version_path(warehouse, C.FACT_TABLE, "0")
    usable.limit(1).write.parquet(foreign)
    assert WH.clean_up(spark, warehouse, tables).left == [foreign]
    history = {r.run_time.astimezone(timezone.utc): r for r in PL.load_history(spark, warehouse).collect()}
    assert sorted(history) == moments[1:] and history[moments[2]].is_current and not history[moments[1]].is_current
    assert WH.clean_up(spark, warehouse, tables) == WH.CleanUp([], [foreign]) and current(spark, warehouse) == now
    WH.clean_up(spark, warehouse, tables, keep=1)
    assert PL.load_history(spark, warehouse).count() == 1 and current(spark, warehouse) == now
    with pytest.raises(ValueError):
        WH.clean_up(spark, warehouse, tables, keep=0)
    with pytest.raises(ValueError):
        WH.remove_own_output(spark, foreign)
    assert PL.load_history(spark, f"{scratch}/nothing").count() == 0
