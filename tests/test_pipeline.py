"""The whole refresh on small inputs built here: decode, fall back, transform, gate and publish.

The service responses below are made up for the test.
"""

import tempfile
from datetime import datetime, timedelta, timezone

from macropanel import catalog as C
from macropanel.plans import pipeline as PL
from macropanel.sources import warehouse as WH

CATALOG = [
    ("CPI.CODE", C.INFLATION),
    ("GDP.CODE", C.GROWTH),
    ("FX.CODE", C.FX),
    ("CRD.CODE", C.CREDIT),
    ("DEBT.CODE", C.DEBT),
    ("CAB.CODE", "current_account_pct_gdp"),
    ("TRD.CODE", "trade_pct_gdp"),
    ("UNE.CODE", "unemployment_pct"),
]
T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
GOOD = {"CPI.CODE": 6.0, "GDP.CODE": 3.0, "FX.CODE": 2.0}


def _body(value, years=(2001, 2000)):
    recs = ",".join(f'{{"date":"{y}","value":{value + i}}}' for i, y in enumerate(years))
    return f'[{{"page":1,"pages":1}},[{recs}]]'


def _inputs(spark, bad_growth=False):
    rows = []
    for i, (code, value) in enumerate(GOOD.items()):
        v = 45.0 if bad_growth and code == "GDP.CODE" else value
        rows.append((i, "SERVED", code, "u", T0, 200, _body(v), None))
    rows.append((9, "STANDIN", "CPI.CODE", "u", T0, 403, "<html>denied</html>", "forbidden"))
    payloads = spark.createDataFrame(rows, C.PAYLOADS_SCHEMA)
    wide = spark.createDataFrame(
        [("STANDIN", 2000, 4.0, 2.0, 1.5, 20.0, 50.0, -1.0, 70.0, 5.0),
         ("STANDIN", 2001, None, 2.5, 1.6, 21.0, None, -1.0, 71.0, 5.1),
         ("SERVED", 2000, 99.0, 99.0, 99.0, 99.0, 99.0, 99.0, 99.0, 99.0),
         ("STANDIN", 1990, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        C.WIDE_SCHEMA,
    )
    lookup = spark.createDataFrame([("SERVED", 2000, 80.004), ("SERVED", 2001, 95.0)], C.DEBT_LOOKUP_SCHEMA)
    economies = spark.createDataFrame(
        [(1, "SERVED", "s", "economy", None, None, T0), (2, "STANDIN", "t", "economy", None, None, T0),
         (3, "STANDIN", "t2", "economy", None, None, T0 + timedelta(days=1))],
        C.ECONOMIES_SCHEMA,
    )
    return payloads, wide, lookup, economies


def test_clean_refresh_publishes_and_counts_stages(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    payloads, wide, lookup, economies = _inputs(spark)
    result = PL.full_refresh(spark, payloads, CATALOG, wide, lookup, economies, folder)
    assert result.load.verdict and result.load.written
    facts = {(r["entity"], r["year"]): r for r in WH.read_current(spark, folder, C.FACT_TABLE, C.FACT_SCHEMA).collect()}
    assert set(facts) == {("SERVED", 2000), ("SERVED", 2001), ("STANDIN", 2000), ("STANDIN", 2001)}
    # The served entity takes its values from the service, debt from the lookup.
    assert facts[("SERVED", 2001)][C.INFLATION] == 6.0 and facts[("SERVED", 2000)][C.DEBT] == 80.0
    assert facts[("SERVED", 2001)]["debt_sustainability"] == "Distress (>90%)"
    # The stand-in entity is filled forward within its own rows.
    assert facts[("STANDIN", 2001)][C.INFLATION] == 4.0 and facts[("STANDIN", 2001)][C.DEBT] == 50.0
    stages = {r["entity"]: r for r in result.stages.collect()}
    assert (stages["SERVED"]["from_fallback"], stages["SERVED"]["ok_series"]) == (False, 3)
    assert (stages["STANDIN"]["panel_rows"], stages["STANDIN"]["window_rows"], stages["STANDIN"]["fact_rows"]) == (3, 2, 2)
    assert stages["STANDIN"]["from_fallback"] is True
    status = {(r["entity"], r["code"]): r["status"] for r in result.status.collect()}
    assert status[("STANDIN", "CPI.CODE")] == "error"


def test_failed_refresh_keeps_previous_tables(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    payloads, wide, lookup, economies = _inputs(spark)
    PL.full_refresh(spark, payloads, CATALOG, wide, lookup, economies, folder)
    before = sorted(tuple(r) for r in WH.read_current(spark, folder, C.FACT_TABLE, C.FACT_SCHEMA).collect())
    payloads, wide, lookup, economies = _inputs(spark, bad_growth=True)
    result = PL.full_refresh(spark, payloads, CATALOG, wide, lookup, economies, folder)
    assert not result.load.verdict and not result.load.written
    assert result.load.rows.count() == 4
    after = sorted(tuple(r) for r in WH.read_current(spark, folder, C.FACT_TABLE, C.FACT_SCHEMA).collect())
    assert before == after
