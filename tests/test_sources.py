"""Payload decoding, alignment, fallback and the readings feed, on rows built here.

The response bodies below are made up for the tests, including the broken ones.
"""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.sources import payloads as P
from macropanel.sources import readings as R
from macropanel.sources import registry as REG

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


def _payloads(spark, rows):
    data = [
        (i, e, code, f"https://svc.invalid/{e}/{code}", T0 + timedelta(minutes=m), status, body, None)
        for i, (e, code, m, status, body) in enumerate(rows)
    ]
    return spark.createDataFrame(data, C.PAYLOADS_SCHEMA)


GOOD = '[{"page":1,"pages":1},[{"date":"2011","value":1.5,"unit":""},{"date":"2010","value":null}]]'


@pytest.mark.parametrize(
    "status,body,expected",
    [
        (200, GOOD, ("ok", 1)),
        (200, '[{"page":1}]', ("empty", 0)),
        (200, '[{"page":1}, null]', ("empty", 0)),
        (200, '[{"page":1}, []]', ("empty", 0)),
        (200, '[{"page":1}, [{"date":"2011","value":null}]]', ("empty", 0)),
        (403, "<html>denied</html>", ("error", 0)),
        (200, "<html>", ("error", 0)),
        (None, None, ("error", 0)),
        (200, '[{"page":1}, [{"date":"2011","value":1.5}', ("error", 0)),
        (200, '[{"page":1}, [{"date":"2020Q1","value":1.5},{"date":"2019","value":2.0}]]', ("error", 0)),
        (200, '[{"page":1}, [{"date":"2020Q1","value":null},{"date":"2019","value":2.0}]]', ("ok", 1)),
        (200, '[{"page":1,"pages":2}, [{"date":"2019","value":2.0}]]', ("error", 0)),
        (200, '[{"page":1}, {"date":"2019"}]', ("error", 0)),
        # Deliberately odd bodies, made up for the test.
        (200, "\n" + GOOD, ("ok", 1)),
        *[(200, GOOD + rest, ("error", 0)) for rest in (" trailing", ',"b":[1]', "," + GOOD, "]", "}", '} x {"a":1')],
        (200, GOOD.replace('"', "'"), ("error", 0)),
        (200, '[{"page":1}, [{"date":"2019","value":"NaN"}]]', ("error", 0)),
        (200, '[{"page":1}, [{"date":"99999999999","value":2.0}]]', ("error", 0)),
    ],
)
def test_source_status(spark, status, body, expected):
    df = _payloads(spark, [("A", "CPI.CODE", 0, status, body)])
    row = P.source_status(df, CATALOG).first()
    assert (row["status"], row["n_records"]) == expected


def test_decode_keeps_valued_records_and_catalog_codes(spark):
    df = _payloads(spark, [("A", "CPI.CODE", 0, 200, GOOD), ("A", "UNLISTED", 0, 200, GOOD)])
    rows = [tuple(r) for r in P.decode_payloads(df, CATALOG).collect()]
    assert rows == [("A", "CPI.CODE", C.INFLATION, 2011, 1.5)]


def test_latest_fetch_wins_even_when_it_failed(spark):
    df = _payloads(spark, [("A", "CPI.CODE", 0, 200, GOOD), ("A", "CPI.CODE", 5, 500, None)])
    assert P.decode_payloads(df, CATALOG).count() == 0
    assert P.source_status(df, CATALOG).first()["status"] == "error"


def _series(code, years, values=None):
    values = values or [float(y - 2000) for y in years]
    recs = ",".join(f'{{"date":"{y}","value":{v}}}' for y, v in zip(years, values))
    return f'[{{"page":1,"pages":1}},[{recs}]]'


def test_align_is_outer_join_on_year_with_products(spark):
    df = _payloads(
        spark,
        [
            ("A", "CPI.CODE", 0, 200, _series("CPI.CODE", [2000, 2001])),
            ("A", "GDP.CODE", 0, 200, _series("GDP.CODE", [2001, 2003, 2003], [1.0, 2.0, 3.0])),
        ],
    )
    aligned = P.align_indicators(P.decode_payloads(df, CATALOG))
    got = sorted((r["year"], r[C.INFLATION], r[C.GROWTH]) for r in aligned.collect())
    assert got == [(2000, 0.0, None), (2001, 1.0, 1.0), (2003, None, 2.0), (2003, None, 3.0)]


def test_seed_fallback_never_mixes_sources(spark):
    payloads = _payloads(
        spark,
        [("A", "CPI.CODE", 0, 200, _series("CPI.CODE", [2000])), ("B", "CPI.CODE", 0, 403, "<html>")],
    )
    wide = spark.createDataFrame(
        [("A", 2000, *[1.0] * 8), ("B", 2000, *[2.0] * 8), ("B", 2000, *[2.0] * 8), ("Z", 2000, *[3.0] * 8)],
        C.WIDE_SCHEMA,
    )
    economies = spark.createDataFrame(
        [(1, "A", "a", "economy", None, None, T0), (2, "B", "b", "economy", None, None, T0),
         (3, "C", "c", "economy", None, None, T0)],
        C.ECONOMIES_SCHEMA,
    )
    status = P.current_status(payloads, CATALOG)
    aligned = P.align_indicators(P.decode_status(status, CATALOG))
    seeded = P.seed_fallback(aligned, status, wide, economies).collect()
    by_entity = {}
    for r in seeded:
        by_entity.setdefault(r["entity"], []).append(r["from_fallback"])
    assert by_entity == {"A": [False], "B": [True, True]}


def test_request_manifest_one_row_per_entity_and_code(spark):
    economies = spark.createDataFrame(
        [(1, "A", "a", "economy", None, None, T0), (2, "A", "a2", "economy", None, None, T0)], C.ECONOMIES_SCHEMA
    )
    rows = P.request_manifest(economies, CATALOG, "https://svc.invalid/v1").collect()
    assert len(rows) == 8
    assert rows[0]["url"].startswith("https://svc.invalid/v1/A/indicator/")
    assert rows[0]["url"].endswith("?format=json&date=2000:2023&per_page=100")


def test_fetch_lands_rows_once_through_an_injected_transport(spark, tmp_path):
    economies = spark.createDataFrame([(1, "A", "a", "economy", None, None, T0)], C.ECONOMIES_SCHEMA)
    manifest = P.request_manifest(economies, CATALOG, "https://svc.invalid/v1")
    asked = tmp_path / "asked"
    asked.mkdir()
    folder = str(asked)

    def factory():
        def get(request):
            with open(f"{folder}/{request['code']}", "a") as log:
                log.write("x")
            return (200, GOOD, None) if request["code"] == "CPI.CODE" else (503, None, "unavailable")

        return get

    fetched = P.fetch_payloads(manifest, factory, partitions=3, fetched_at=T0)
    landed = P.land_payloads(spark, fetched, str(tmp_path / "warehouse"))
    rows = landed.collect()
    assert landed.columns == C.PAYLOADS_SCHEMA.fieldNames()
    assert len(rows) == 8 and len({r["payload_id"] for r in rows}) == 8
    assert landed.where(F.col("fetched_at") == F.lit(T0)).count() == 8
    status = {r["code"]: r["status"] for r in P.source_status(landed, CATALOG).collect()}
    assert status["CPI.CODE"] == "ok" and status["GDP.CODE"] == "error"
    assert [f.read_text() for f in asked.iterdir()] == ["x"] * 8


def _readings(spark, rows):
    data = [
        (rid, e, code, y, v, T0 + timedelta(days=vd), T0 + timedelta(days=vd, hours=h), src, None)
        for rid, e, code, y, v, vd, h, src in rows
    ]
    return spark.createDataFrame(data, C.READINGS_SCHEMA)


def test_readings_validity_and_latest(spark):
    economies = spark.createDataFrame([(1, "A", "a", "economy", None, None, T0)], C.ECONOMIES_SCHEMA)
    rows = [
        (1, "A", "CPI.CODE", 2010, 1.0, 0, 1, "bulk"),
        (2, "A", " cpi.code", 2010, 2.0, 5, 1, "api"),
        (2, "A", " cpi.code", 2010, 2.0, 5, 1, "api"),
        (3, "A", "CPI.CODE", 2010, 9.0, 3, 300 * 24, "revision"),
        (4, "A", "CPI.CODE.OLD", 2010, 1.0, 9, 1, "bulk"),
        (5, "Q", "CPI.CODE", 2010, 1.0, 9, 1, "bulk"),
        (6, "A", "CPI.CODE", 2010, float("nan"), 9, 1, "bulk"),
        (7, "A", "CPI.CODE", 1899, 1.0, 9, 1, "bulk"),
    ]
    classified = R.classify_readings(_readings(spark, rows), CATALOG, economies)
    reasons = {r["reading_id"]: r["reason"] for r in R.readings_quarantine(classified).collect()}
    assert reasons == {4: "unknown_code", 5: "unknown_entity", 6: "missing_value", 7: "year_out_of_window"}
    latest = R.latest_readings(R.valid_readings(classified)).first()
    assert (latest["value"], latest["n_vintages"]) == (2.0, 3)
    rev = R.revision_summary(R.valid_readings(classified)).first()
    assert (rev["first_value"], rev["latest_value"], rev["total_revision"]) == (1.0, 2.0, 1.0)
    late = {r["source"]: (r["n_readings"], r["n_late"]) for r in R.late_arrivals(_readings(spark, rows)).collect()}
    assert late["revision"] == (1, 1) and late["api"] == (1, 0)


def test_panel_as_of_uses_vintages_published_by_then(spark):
    economies = spark.createDataFrame([(1, "A", "a", "economy", None, None, T0)], C.ECONOMIES_SCHEMA)
    rows = [(1, "A", "CPI.CODE", 2010, 1.0, 0, 1, "bulk"), (2, "A", "CPI.CODE", 2010, 2.0, 10, 1, "api")]
    valid = R.valid_readings(R.classify_readings(_readings(spark, rows), CATALOG, economies))
    early = R.panel_as_of(valid, T0 + timedelta(days=5)).first()
    late = R.panel_as_of(valid).first()
    assert early[C.INFLATION] == 1.0 and late[C.INFLATION] == 2.0


def test_economies_current_prefers_latest_then_greater_id(spark):
    economies = spark.createDataFrame(
        [(1, "A", "old", "economy", "R1", None, T0), (5, "A", "new", "economy", "R2", None, T0 + timedelta(days=1)),
         (9, "B", "b9", "region", None, None, T0), (3, "B", "b3", "region", None, None, T0)],
        C.ECONOMIES_SCHEMA,
    )
    got = {r["entity"]: (r["entity_id"], r["name"], r["n_versions"]) for r in REG.economies_current(economies).collect()}
    assert got == {"A": (5, "new", 2), "B": (9, "b9", 2)}


def test_observation_upsert_newer_wins_and_reading_wins_ties(spark):
    from macropanel.plans.merge import upsert_observations

    target = spark.createDataFrame(
        [("A", "x", 2010, 1.0, T0), ("A", "x", 2010, 3.0, T0), ("A", "y", 2010, 1.0, T0 + timedelta(days=9)),
         ("A", "z", 2010, 1.0, T0)],
        "entity string, indicator string, year int, value double, fetched_at timestamp",
    )
    source = spark.createDataFrame(
        [("A", "x", 2010, 2.0, T0), ("A", "y", 2010, 2.0, T0), ("A", "w", 2010, 5.0, T0)],
        "entity string, indicator string, year int, value double, vintage timestamp",
    )
    got = {r["indicator"]: (r["value"], r["origin"]) for r in upsert_observations(target, source).collect()}
    assert got == {"x": (2.0, "reading"), "y": (1.0, "payload"), "z": (1.0, "payload"), "w": (5.0, "reading")}


def test_readings_need_a_known_code_an_entity_and_a_year(spark):
    from macropanel.sources import readings as R

    at = datetime(2024, 1, 1)
    rows = [
        (1, "A", "\tcpi.code\n", 2010, 1.0, at, at, "bulk", None),
        (2, None, "CPI.CODE", 2010, 1.0, at, at, "bulk", None),
        (3, "A", "CPI.CODE", None, 1.0, at, at, "bulk", None),
    ]
    economies = spark.createDataFrame([(1, "A", "a", "economy", None, None, at)], C.ECONOMIES_SCHEMA)
    classified = R.classify_readings(spark.createDataFrame(rows, C.READINGS_SCHEMA), CATALOG, economies)
    reasons = {r["reading_id"]: r["reason"] for r in classified.collect()}
    assert reasons == {1: None, 2: C.READING_REASONS[1], 3: C.READING_REASONS[3]}
