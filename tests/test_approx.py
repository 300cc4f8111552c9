"""Approximate queries stay within their stated error of the exact answers."""

import bisect
import math

from oracle import duckdb_rows

from macropanel import catalog as C
from macropanel import jobs
from macropanel.plans import analyses_sql as S
from macropanel.sources import readings_sql as RS


def test_reading_coverage_within_two_percent(spark, sf001):
    exact_sql = f"""
    SELECT indicator, count(DISTINCT reading_id), count(DISTINCT (entity, year)), count(DISTINCT entity)
    FROM ({RS.CLASSIFIED_SQL}) WHERE reason IS NULL GROUP BY indicator
    """
    _, rows = duckdb_rows(sf001, exact_sql)
    exact = {r[0]: r[1:] for r in rows}
    got = {r["indicator"]: r for r in jobs.approx_reading_coverage(spark, sf001).collect()}
    assert set(got) == set(exact)
    for indicator, (n, pairs, entities) in exact.items():
        row = got[indicator]
        assert row["n_readings"] == n
        assert abs(row["approx_pairs"] - pairs) <= 0.02 * pairs
        assert abs(row["approx_entities"] - entities) <= 0.02 * entities


def _rank_ok(values, v, q):
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    return lo <= hi and lo - tol <= target <= hi + tol


def test_indicator_quantiles_within_rank_error(spark, sf001):
    unpivot = " UNION ALL ".join(
        f"SELECT '{c}' AS indicator, CAST(year - year % 10 AS VARCHAR) || 's' AS decade, {c} AS v FROM fact"
        for c in C.INDICATORS
    )
    _, rows = duckdb_rows(sf001, f"WITH fact AS ({S.FACT_SQL}) SELECT * FROM ({unpivot}) WHERE v IS NOT NULL")
    groups = {}
    for indicator, decade, v in rows:
        groups.setdefault((indicator, decade), []).append(v)
    got = {(r["indicator"], r["decade"]): r for r in jobs.indicator_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        row = got[key]
        assert row["n"] == len(values)
        assert _rank_ok(values, row["p50"], 0.5) and _rank_ok(values, row["p90"], 0.9)
