"""Warehouse sinks: replacement, the quality gate, quarantine and all-or-nothing publishing."""

import tempfile

from helpers import empty_lookup, full_row, wide_rows

from macropanel import catalog as C
from macropanel.operators import transform as TR
from macropanel.plans import pipeline as PL
from macropanel.sources import warehouse as WH


def _fact(spark, rows):
    return TR.transform_panel(wide_rows(spark, rows), empty_lookup(spark), with_sequence=True)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_absent_table_reads_empty_and_typed(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    df = WH.read_current(spark, folder, C.FACT_TABLE, C.FACT_SCHEMA)
    assert df.count() == 0 and df.schema == C.FACT_SCHEMA


def test_gated_load_writes_all_three_and_rerun_replaces(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = PL.gated_load(spark, _fact(spark, [("A", 2000, full_row()), ("A", 2001, full_row())]), folder)
    assert first.verdict and first.written and first.fact_rows == 2
    second = PL.gated_load(spark, _fact(spark, [("B", 2005, full_row())]), folder)
    assert second.written
    facts = WH.read_current(spark, folder, C.FACT_TABLE, C.FACT_SCHEMA)
    assert [r["entity"] for r in facts.collect()] == ["B"]
    assert WH.read_current(spark, folder, C.SUMMARY_TABLE, C.SUMMARY_SCHEMA).count() == 1
    changes = WH.read_current(spark, folder, C.CHANGES_TABLE, C.CHANGES_SCHEMA).collect()
    assert [r[f"{C.INFLATION}_yoy"] for r in changes] == [None]


def test_failed_gate_leaves_previous_tables(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    PL.gated_load(spark, _fact(spark, [("A", 2000, full_row())]), folder)
    before = {t: _rows(WH.read_current(spark, folder, t, s)) for t, s in
              [(C.FACT_TABLE, C.FACT_SCHEMA), (C.SUMMARY_TABLE, C.SUMMARY_SCHEMA), (C.CHANGES_TABLE, C.CHANGES_SCHEMA)]}
    bad = PL.gated_load(spark, _fact(spark, [("A", 2000, full_row()), ("B", 2000, full_row(**{C.FX: 0.0}))]), folder)
    assert not bad.verdict and not bad.written and bad.fact_rows == 2
    after = {t: _rows(WH.read_current(spark, folder, t, s)) for t, s in
             [(C.FACT_TABLE, C.FACT_SCHEMA), (C.SUMMARY_TABLE, C.SUMMARY_SCHEMA), (C.CHANGES_TABLE, C.CHANGES_SCHEMA)]}
    assert before == after


def test_failed_gate_on_empty_warehouse_stays_absent(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    PL.gated_load(spark, _fact(spark, [("B", 2000, full_row(**{C.INFLATION: -9.0}))]), folder)
    assert WH.current_run(spark, folder, C.FACT_TABLE) is None


def test_uncommitted_version_is_invisible(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    fact = _fact(spark, [("A", 2000, full_row())]).select(*C.FACT_COLUMNS)
    WH.publish(spark, folder, {C.FACT_TABLE: fact})
    # A run that stopped after writing its table but before its commit.
    WH.write_version(fact.union(fact), folder, C.FACT_TABLE, WH.new_run_id())
    assert WH.read_current(spark, folder, C.FACT_TABLE, C.FACT_SCHEMA).count() == 1


def test_quarantine_load_splits_entities(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    rows = [("A", 2000, full_row()), ("B", 2000, full_row(**{C.FX: 0.0, C.INFLATION: -6.0})), ("B", 2001, full_row())]
    result = {r["entity"]: r for r in PL.quarantine_load(spark, _fact(spark, rows), folder).collect()}
    assert not result["A"]["held"] and result["A"]["failed_checks"] == []
    assert result["B"]["held"] and result["B"]["failed_checks"] == ["Inflation > -5%", "FX rate positive"]
    assert result["B"]["n_rows"] == 2
    loaded = WH.read_current(spark, folder, C.FACT_TABLE, C.FACT_SCHEMA)
    held = WH.read_current(spark, folder, C.QUARANTINE_TABLE, C.QUARANTINE_SCHEMA)
    assert {r["entity"] for r in loaded.collect()} == {"A"}
    assert held.count() == 2


def test_load_fact_replaces_whole_table(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    PL.load_fact(spark, _fact(spark, [("A", 2000, full_row()), ("A", 2001, full_row())]), folder)
    written = PL.load_fact(spark, _fact(spark, [("C", 2003, full_row())]), folder)
    assert written.count() == 1
    assert [r["entity"] for r in WH.read_current(spark, folder, C.FACT_TABLE, C.FACT_SCHEMA).collect()] == ["C"]


def test_json_lines_sink_round_trips(spark):
    import json
    from pathlib import Path

    from macropanel.plans import analyses as A

    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    summary = _fact(spark, [("A", 2000, full_row(**{C.DEBT: None}))]).select(*C.SUMMARY_COLUMNS)
    WH.write_json_lines(summary, f"{folder}/records")
    lines = [json.loads(x) for p in Path(folder, "records").glob("part-*") for x in p.read_text().splitlines()]
    assert len(lines) == 1 and list(lines[0]) == list(C.SUMMARY_COLUMNS)
    assert lines[0]["entity"] == "A" and lines[0][C.DEBT] is None
    assert json.loads(A.records_export(summary).first()["record"]) == lines[0]
