"""Streaming jobs: the final state equals the batch result, across restarts and repeated rows."""

import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.sources import payloads as P
from macropanel.sources import readings as R
from macropanel.streaming import payloads as SP
from macropanel.streaming import readings as SR

CATALOG = [("CPI.CODE", C.INFLATION), ("GDP.CODE", C.GROWTH)]
T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _readings(spark, rows):
    data = [
        (rid, e, code, y, v, T0 + timedelta(days=vd), T0 + timedelta(days=vd, hours=h), src, None)
        for rid, e, code, y, v, vd, h, src in rows
    ]
    return spark.createDataFrame(data, C.READINGS_SCHEMA)


def _write(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


# Readings delivered in three files: a redelivered copy, an older vintage arriving
# late, an invalid code and an unknown entity, spread over the files.
PART1 = [
    (1, "A", "CPI.CODE", 2010, 1.0, 0, 1, "bulk"),
    (2, "A", "CPI.CODE", 2010, 2.0, 10, 1, "api"),
    (3, "A", "gdp.code ", 2011, 5.0, 2, 30, "api"),
]
PART2 = [
    (2, "A", "CPI.CODE", 2010, 2.0, 10, 1, "api"),
    (4, "A", "CPI.CODE", 2010, 7.0, 5, 24 * 40, "revision"),
    (5, "A", "XX.CODE", 2010, 7.0, 5, 1, "bulk"),
]
PART3 = [
    (6, "Q", "CPI.CODE", 2010, 7.0, 5, 1, "bulk"),
    (7, "A", "GDP.CODE", 2011, 6.0, 4, 2, "national_office"),
    (8, "A", "GDP.CODE", 2012, float("nan"), 4, 2, "bulk"),
]


def _economies(spark):
    return spark.createDataFrame([(1, "A", "a", "economy", None, None, T0)], C.ECONOMIES_SCHEMA)


def _batch_latest(spark, rows):
    classified = R.classify_readings(_readings(spark, rows), CATALOG, _economies(spark))
    return sorted(tuple(r) for r in R.latest_readings(R.valid_readings(classified)).collect())


def test_latest_readings_stream_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    _write(_readings(spark, PART1), src, "part1")
    for q in SR.start_latest_readings(SR.read_feed(spark, src), CATALOG, _economies(spark), out, f"{out}/ck"):
        q.awaitTermination()
    first = sorted(tuple(r) for r in SR.current_latest(spark, out, _economies(spark)).collect())
    assert first == _batch_latest(spark, PART1)

    _write(_readings(spark, PART2), src, "part2")
    _write(_readings(spark, PART3), src, "part3")
    for q in SR.start_latest_readings(SR.read_feed(spark, src, 1), CATALOG, _economies(spark), out, f"{out}/ck"):
        q.awaitTermination()
    final = sorted(tuple(r) for r in SR.current_latest(spark, out, _economies(spark)).collect())
    assert final == _batch_latest(spark, PART1 + PART2 + PART3)
    assert {r["reading_id"]: r["reason"] for r in SR.quarantined(spark, out, _economies(spark)).collect()} == {
        5: "unknown_code", 6: "unknown_entity", 8: "missing_value"}

    # Entity Q is registered only now: its reading counts without arriving again.
    later = _economies(spark).union(spark.createDataFrame([(2, "Q", "q", "economy", None, None, T0)], C.ECONOMIES_SCHEMA))
    classified = R.classify_readings(_readings(spark, PART1 + PART2 + PART3), CATALOG, later)
    expected = sorted(tuple(r) for r in R.latest_readings(R.valid_readings(classified)).collect())
    assert sorted(tuple(r) for r in SR.current_latest(spark, out, later).collect()) == expected
    assert {r["reading_id"] for r in SR.quarantined(spark, out, later).collect()} == {5, 8}


def test_daily_counts_stream_counts_each_reading_once(spark):
    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    _write(_readings(spark, PART1), src, "part1")
    SR.start_daily_counts(SR.read_feed(spark, src), out, f"{out}/ck").awaitTermination()
    _write(_readings(spark, PART2 + PART3), src, "part2")
    SR.start_daily_counts(SR.read_feed(spark, src), out, f"{out}/ck").awaitTermination()
    got = {(str(r["day"]), r["source"]): (r["n_readings"], r["n_with_value"])
           for r in SR.current_daily_counts(spark, out).collect()}
    assert got[("2024-03-11", "api")] == (1, 1)
    assert got[("2024-04-15", "revision")] == (1, 1)
    assert got[("2024-03-05", "bulk")] == (1, 0)
    assert got[("2024-03-06", "bulk")] == (2, 2)
    assert sum(n for n, _ in got.values()) == 8


def _payload_rows(spark, rows):
    data = [
        (pid, e, code, "https://svc.invalid/x", T0 + timedelta(hours=h), status, body, None)
        for pid, e, code, h, status, body in rows
    ]
    return spark.createDataFrame(data, C.PAYLOADS_SCHEMA)


def _body(pairs):
    recs = ",".join(f'{{"date":"{y}","value":{v}}}' for y, v in pairs)
    return f'[{{"page":1,"pages":1}},[{recs}]]'


def test_payload_stream_replaces_series_on_refetch(spark):
    src = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    first = [
        (1, "A", "CPI.CODE", 0, 200, _body([(2001, 1.0), (2000, 2.0)])),
        (2, "B", "CPI.CODE", 0, 200, _body([(2001, 3.0)])),
    ]
    # Later fetches: A's series changes, B's refetch fails, and an older copy of A arrives late.
    second = [
        (3, "A", "CPI.CODE", 5, 200, _body([(2002, 9.0)])),
        (4, "B", "CPI.CODE", 5, 503, None),
        (5, "A", "CPI.CODE", -1, 200, _body([(1999, 0.5)])),
    ]
    _write(_payload_rows(spark, first), src, "p1")
    SP.start_payload_ingest(spark, src, CATALOG, out, f"{out}/ck").awaitTermination()
    assert sorted(r["value"] for r in SP.current_observations(spark, out, CATALOG).collect()) == [1.0, 2.0, 3.0]
    _write(_payload_rows(spark, second), src, "p2")
    SP.start_payload_ingest(spark, src, CATALOG, out, f"{out}/ck").awaitTermination()
    streamed = sorted(tuple(r) for r in SP.current_observations(spark, out, CATALOG).collect())
    batch = sorted(tuple(r) for r in P.decode_payloads(_payload_rows(spark, first + second), CATALOG).collect())
    assert streamed == batch == [("A", "CPI.CODE", C.INFLATION, 2002, 9.0)]


def test_utc_labels_do_not_depend_on_session_time_zone(spark):
    from macropanel.operators.transform import lineage_stamp

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime(2024, 3, 1, 2, 30, tzinfo=timezone.utc),)], "ts timestamp")
        assert str(df.select(SR.utc_day(F.col("ts"))).first()[0]) == "2024-03-01"
        stamped = lineage_stamp(df, "x", datetime(2024, 3, 1, 2, 30, 5, 999, tzinfo=timezone.utc)).first()
        assert stamped["loaded_text"] == "2024-03-01 02:30:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_compaction_keeps_current_values(spark):
    from macropanel.streaming.changelog import compact

    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    _write(_readings(spark, PART1 + PART2), src, "part1")
    for q in SR.start_latest_readings(SR.read_feed(spark, src), CATALOG, _economies(spark), out, f"{out}/ck"):
        q.awaitTermination()
    assert compact(spark, f"{out}/latest", SR.LATEST_SCHEMA, SR.LATEST_KEYS) is not None
    assert sorted(tuple(r) for r in SR.current_latest(spark, out, _economies(spark)).collect()) == _batch_latest(spark, PART1 + PART2)
    _write(_readings(spark, PART3), src, "part3")
    for q in SR.start_latest_readings(SR.read_feed(spark, src), CATALOG, _economies(spark), out, f"{out}/ck"):
        q.awaitTermination()
    final = sorted(tuple(r) for r in SR.current_latest(spark, out, _economies(spark)).collect())
    assert final == _batch_latest(spark, PART1 + PART2 + PART3)


def test_compaction_removes_what_it_replaces_and_may_stop_halfway(spark, monkeypatch):
    from macropanel.sources import warehouse as WH
    from macropanel.streaming import changelog as CL

    path = tempfile.mkdtemp(prefix="log-", dir="/tmp") + "/daily"
    write = CL.batch_writer(path)
    day = T0.date()

    def batch(number, *counts):
        write(spark.createDataFrame([(day, source, n, n) for source, n in counts], SR.DAILY_SCHEMA), number)

    def current():
        return sorted((r.source, r.n_readings) for r in CL.current_rows(spark, path, SR.DAILY_SCHEMA, SR.DAILY_KEYS).collect())

    left = lambda: CL.superseded_rows(spark, path, SR.DAILY_SCHEMA, SR.DAILY_KEYS)
    batch(0, ("a", 1), ("b", 1))
    batch(1, ("a", 2))
    assert left() == 1
    with monkeypatch.context() as stopped:
        stopped.setattr(WH, "own_outputs", lambda folder: [])
        CL.compact(spark, path, SR.DAILY_SCHEMA, SR.DAILY_KEYS)
    assert current() == [("a", 2), ("b", 1)] and left() == 3
    for _ in range(2):
        assert CL.compact(spark, path, SR.DAILY_SCHEMA, SR.DAILY_KEYS) == 1
        assert current() == [("a", 2), ("b", 1)] and left() == 0
    batch(2, ("b", 5), ("c", 1))
    assert current() == [("a", 2), ("b", 5), ("c", 1)] and left() == 1
    assert CL.compact(spark, path, SR.DAILY_SCHEMA, SR.DAILY_KEYS) == 2
    assert current() == [("a", 2), ("b", 5), ("c", 1)] and left() == 0


def test_readings_of_one_entity_are_checked_by_many_tasks(spark):
    rows = spark.range(4000).selectExpr("id reading_id", "'AAA' entity", "'none' code", "2001 year", "1.0D value")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        classified = R.classify_readings(rows, CATALOG, _economies(spark), spread=SR.ENTITY_SPREAD)
        counts = [r["count"] for r in classified.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(counts) == 4000 and max(counts) < 2000
