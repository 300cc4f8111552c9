"""The origin of each fact value."""

from macropanel import catalog as C
from macropanel import jobs
from macropanel.plans import lineage as LI


def _panel(spark, rows):
    values = [(e, y, i, None, None, None, d, None, None, None, back) for e, y, i, d, back in rows]
    return spark.createDataFrame(values, "entity string, year int, " + ", ".join(f"{c} double" for c in C.INDICATORS) + ", from_fallback boolean")


def test_filled_values_name_their_year(spark):
    panel = _panel(
        spark,
        [
            ("A", 1999, 9.0, None, False),
            ("A", 2001, None, None, False),
            ("A", 2002, None, None, False),
            ("A", 2002, 2.5, None, False),
            ("A", 2004, float("nan"), None, False),
            ("B", 2001, 1.0, 50.0, True),
            ("B", 2002, None, None, True),
        ],
    )
    lookup = spark.createDataFrame([("A", 2001, 70.0), ("A", 2002, 71.0), ("B", 2002, 1.0)], "entity string, year int, value double")
    status = spark.createDataFrame([("A", "CPI", 7), ("A", "DEBT", 8), ("B", "CPI", 9)], "entity string, code string, payload_id long")
    cells = LI.cell_lineage(panel, lookup, status, [("CPI", C.INFLATION), ("DEBT", C.DEBT)])
    assert cells.count() == 6 * 8
    assert cells.where("value is null and (origin is not null or filled or source_year is not null or payload_id is not null)").count() == 0
    found = sorted(tuple(r) for r in cells.where("value is not null").collect())
    assert found == sorted(
        [
            ("A", 2001, C.INFLATION, 2.5, "payload", True, 2002, 7),
            ("A", 2002, C.INFLATION, 2.5, "payload", True, 2002, 7),
            ("A", 2002, C.INFLATION, 2.5, "payload", False, 2002, 7),
            ("A", 2004, C.INFLATION, 2.5, "payload", True, 2002, 7),
            ("A", 2001, C.DEBT, 70.0, "debt_lookup", False, 2001, None),
            ("A", 2002, C.DEBT, 71.0, "debt_lookup", False, 2002, None),
            ("A", 2002, C.DEBT, 71.0, "debt_lookup", False, 2002, None),
            ("B", 2001, C.INFLATION, 1.0, "stand_in", False, 2001, None),
            ("B", 2002, C.INFLATION, 1.0, "stand_in", True, 2001, None),
            ("B", 2001, C.DEBT, 50.0, "stand_in", False, 2001, None),
            ("B", 2002, C.DEBT, 50.0, "stand_in", True, 2001, None),
        ]
    )


def test_cells_hold_the_values_of_the_refresh(spark, sf001):
    cells = jobs.fact_cell_lineage(spark, sf001).persist()
    facts = jobs.full_refresh_run(spark, sf001).unpivot(["entity", "year"], list(C.INDICATORS), "indicator", "value")
    columns = ["entity", "year", "indicator", "value"]
    assert cells.select(columns).exceptAll(facts.select(columns)).count() == 0
    assert cells.count() == facts.count()
    # Every value that wasn't filled or looked up was observed in its own year.
    assert cells.where("value is not null and not filled and source_year != year").count() == 0
    assert cells.where("origin = 'payload' and payload_id is null").count() == 0
