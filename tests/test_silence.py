"""Alerts for silent series: made-up readings in any order, batching and with restarts."""

import random
import tempfile
from datetime import datetime, timedelta, timezone

from macropanel import catalog as C
from macropanel.streaming import readings as SR
from macropanel.streaming import silence as SI

CATALOG = [("CPI", C.INFLATION), ("GDP", C.GROWTH)]
START = datetime(2020, 1, 1, tzinfo=timezone.utc)
LONGEST = timedelta(days=30)


def expected(rows):
    times = {}
    for _, entity, code, _, value, _, received_at, *_ in rows:
        if entity != "unknown" and value is not None:
            times.setdefault((entity, dict(CATALOG)[code]), set()).add(received_at)
    latest = max(max(t) for t in times.values())
    found = []
    for key, arrivals in times.items():
        ordered = sorted(arrivals)
        for at, following in zip(ordered, [*ordered[1:], None]):
            if (following or latest) - at > LONGEST:
                found.append((*key, at, at + LONGEST, following))
    return sorted(found, key=str)


def alerts(rows):
    utc = lambda at: at and at.astimezone(timezone.utc)
    return sorted(((r.entity, r.indicator, utc(r.silent_since), utc(r.alert_at), utc(r.resumed_at)) for r in rows), key=str)


def test_alerts_do_not_depend_on_order_batches_or_restarts(spark):
    random.seed(4)
    rows = []
    for number in range(160):
        entity, code = random.choice(["A", "B", "unknown"]), random.choice(["CPI", "GDP"])
        received = START + timedelta(days=random.randrange(900) if entity != "unknown" else 5000)
        value = None if number % 9 == 0 else 1.0
        rows.append((number, entity, code, 2010, value, received, received, "api", None))
    # Neighbours exactly as far apart as allowed, and just over.
    rows += [(900 + n, "C", "CPI", 2010, 1.0, at, at, "api", None) for n, at in enumerate(START + d * LONGEST for d in range(3))]
    late = START + 3 * LONGEST + timedelta(microseconds=1)
    rows += [(999, "C", "CPI", 2010, 1.0, late, late, "api", None)] + rows[:20]
    random.shuffle(rows)
    economies = spark.createDataFrame([(n, e, e, "economy", None, None, START) for n, e in enumerate("ABC")], C.ECONOMIES_SCHEMA)
    feed, base = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("feed-", "alerts-"))
    for part in range(4):
        arrived = rows[: 50 * (part + 1)] if part < 3 else rows
        new = arrived[50 * part :]
        spark.createDataFrame(new, C.READINGS_SCHEMA).repartition(2).write.parquet(f"{feed}/{part}")
        # Each start goes on from the checkpoint of the one before.
        stream = SR.read_feed(spark, feed, max_files_per_trigger=1)
        SI.start_silence_alerts(stream, CATALOG, economies, f"{base}/out", f"{base}/progress", LONGEST).awaitTermination()
        assert alerts(SI.standing_alerts(spark, f"{base}/out").collect()) == expected(arrived)
    log = spark.read.parquet(f"{base}/out/alerts")
    assert log.select("batch_id").distinct().count() > 4
    # A silence that stays as it is isn't reported again.
    assert log.count() == log.dropDuplicates([*SI.ALERT_KEYS, "batch_id"]).count()
