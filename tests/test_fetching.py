"""A stopped fetch goes on where it left off, against a made-up service that fails at times."""

import itertools
import resource

from pyspark.sql import functions as F

from macropanel.sources import fetching as FE
from macropanel.sources import payloads as P

CATALOG_ROWS = [(f"E{i}", code, "x", f"https://svc.invalid/{i}/{code}") for i in range(12) for code in ("A", "B")]


def flaky_service():
    """A transport factory: entity n fails n % 5 times before it answers; E11 times out for ever."""

    def connect():
        def get(request):
            n = int(request["entity"][1:])
            if n == 11:
                return None, None, "timed out"
            if request["n_attempts"] < n % 5:
                return 503, None, "busy"
            return (404, None, "missing") if n == 10 else (200, f"body {request['code']}", None)

        return get

    return connect


def test_where_a_run_stops_changes_nothing(spark, scratch):
    manifest = spark.createDataFrame(CATALOG_ROWS, "entity string, code string, indicator string, url string")
    results = []
    for stops in ([], [1], [2, 1, 3]):
        folder = f"{scratch}/fetch{len(results)}"
        start = lambda: FE.fetch_with_retries(spark, manifest, folder, flaky_service(), batch_requests=9, wait_seconds=0)
        for stop in stops:
            assert len(list(itertools.islice(start(), stop))) == stop
        list(start())
        attempts = FE.landed_attempts(spark, folder)
        outcome = FE.request_outcomes(manifest, attempts)
        results.append(sorted(map(str, outcome.collect())))
        assert outcome.agg(F.sum("n_attempts")).first()[0] == attempts.count()
        assert list(start()) == []  # nothing is left to send
    assert results[0] == results[1] == results[2]
    found = {r.entity: (r.http_status, r.n_attempts, r.answered) for r in outcome.collect()}
    assert found["E0"] == (200, 1, True) and found["E2"] == (200, 3, True) and found["E10"] == (404, 1, True)
    assert found["E3"] == (503, 3, False) and found["E11"] == (None, 3, False)


def test_fetch_passes_answers_on_instead_of_holding_them(spark):
    def memory_reports():
        def get(request):
            peak = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
            return 200, chr(65 + peak % 26) * 200_000, str(peak)

        return get

    manifest = spark.range(3000, numPartitions=1).selectExpr("string(id) entity", "'c' code", "'i' indicator", "'u' url")
    fetched = P.fetch_payloads(manifest, memory_reports)
    row = fetched.selectExpr("sum(length(body)) total", "max(bigint(error)) - min(bigint(error)) grown").first()
    # The answers take 600 MB; kilobytes of the fetching process are counted here.
    assert row.total == 600_000_000 and row.grown < 400_000
    print(row.grown)
