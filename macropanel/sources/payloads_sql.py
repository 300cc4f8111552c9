"""Reference SQL (DuckDB dialect) for the payload jobs."""

from __future__ import annotations

from macropanel import catalog as C

CURRENT_SQL = """
SELECT * FROM (
  SELECT p.*, row_number() OVER (PARTITION BY entity, code ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM api_payloads p WHERE code IN (SELECT code FROM indicator_catalog)
) WHERE rn = 1
"""

PARSED_SQL = f"""
SELECT *,
  CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n,
  CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
       AND json_type(json_extract(body, '$[1]')) IS NOT NULL AND json_type(json_extract(body, '$[1]')) <> 'NULL'
       THEN json_extract(body, '$[1]') END AS e1
FROM ({CURRENT_SQL})
"""

RECORDS_SQL = f"""
SELECT entity, code, json_extract_string(r, '$.date') AS date, json_extract_string(r, '$.value') AS value
FROM (SELECT entity, code, unnest(json_extract(e1, '$[*]')) AS r FROM ({PARSED_SQL})
      WHERE json_type(e1) = 'ARRAY')
"""

STATUS_SQL = f"""
WITH parsed AS ({PARSED_SQL}),
rec AS (
  SELECT entity, code,
    count(value) AS n_valued,
    sum(CASE WHEN value IS NOT NULL AND (NOT coalesce(regexp_full_match(date, '[0-9]+'), false)
                                         OR TRY_CAST(value AS DOUBLE) IS NULL) THEN 1 ELSE 0 END) AS n_bad
  FROM ({RECORDS_SQL}) GROUP BY entity, code
)
SELECT p.entity, p.code,
  CASE WHEN coalesce(p.http_status <> 200, true) OR p.body IS NULL OR p.n IS NULL THEN 'error'
       WHEN coalesce(TRY_CAST(json_extract_string(p.body, '$[0].pages') AS DOUBLE) > 1, false) THEN 'error'
       WHEN p.e1 IS NOT NULL AND json_type(p.e1) <> 'ARRAY' THEN 'error'
       WHEN coalesce(r.n_bad, 0) > 0 THEN 'error'
       WHEN p.n < 2 OR p.e1 IS NULL OR coalesce(r.n_valued, 0) = 0 THEN 'empty'
       ELSE 'ok' END AS status,
  r.n_valued, p.http_status, p.fetched_at
FROM parsed p LEFT JOIN rec r ON p.entity = r.entity AND p.code = r.code
"""

SOURCE_STATUS_SQL = f"""
SELECT entity, code, status, CAST(CASE WHEN status = 'ok' THEN n_valued ELSE 0 END AS BIGINT) AS n_records,
       http_status, fetched_at
FROM ({STATUS_SQL})
"""

DECODE_PAYLOADS_SQL = f"""
SELECT r.entity, r.code, c.indicator, TRY_CAST(r.date AS INTEGER) AS year, TRY_CAST(r.value AS DOUBLE) AS value
FROM ({RECORDS_SQL}) r
JOIN ({STATUS_SQL}) s ON r.entity = s.entity AND r.code = s.code AND s.status = 'ok'
JOIN indicator_catalog c ON r.code = c.code
WHERE r.value IS NOT NULL
"""

_LISTS = ", ".join(f"list(value) FILTER (WHERE indicator = '{c}') AS {c}" for c in C.INDICATORS)


def _explode(source: str) -> str:
    sql = f"SELECT entity, year, {_LISTS} FROM ({source}) GROUP BY entity, year"
    for c in C.INDICATORS:
        others = ", ".join(x for x in C.INDICATORS if x != c)
        sql = (
            f"SELECT entity, year, {others}, v AS {c} FROM ({sql}) t "
            f"LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(t.{c}) > 0 THEN t.{c} ELSE [NULL] END) AS v) u ON true"
        )
    return f"SELECT entity, year, {', '.join(C.INDICATORS)} FROM ({sql})"


ALIGN_INDICATORS_SQL = _explode(DECODE_PAYLOADS_SQL)

SEED_FALLBACK_SQL = f"""
WITH reg AS (SELECT DISTINCT entity FROM economies),
ok AS (SELECT DISTINCT entity FROM ({STATUS_SQL}) WHERE status = 'ok')
SELECT a.*, false AS from_fallback FROM ({ALIGN_INDICATORS_SQL}) a WHERE a.entity IN (SELECT entity FROM reg)
UNION ALL
SELECT w.entity, w.year, {", ".join("w." + c for c in C.INDICATORS)}, true AS from_fallback FROM wide_panel w
WHERE w.entity IN (SELECT entity FROM reg) AND w.entity NOT IN (SELECT entity FROM ok)
"""

INDICATOR_COVERAGE_SQL = f"""
SELECT entity, indicator, min(year) AS first_year, max(year) AS last_year,
  CAST(count(DISTINCT year) AS INTEGER) AS n_years,
  CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS INTEGER) AS n_missing
FROM ({DECODE_PAYLOADS_SQL}) GROUP BY entity, indicator
"""

FETCH_FAILURE_SUMMARY_SQL = f"""
WITH req AS (SELECT code, count(*) AS n_requests FROM api_payloads
             WHERE code IN (SELECT code FROM indicator_catalog) GROUP BY code),
st AS (SELECT code, count(*) AS n_series,
         sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS n_ok,
         sum(CASE WHEN status = 'empty' THEN 1 ELSE 0 END) AS n_empty,
         sum(CASE WHEN status = 'error' THEN 1 ELSE 0 END) AS n_error
       FROM ({STATUS_SQL}) GROUP BY code)
SELECT req.code, req.n_requests, CAST(coalesce(n_series, 0) AS BIGINT) AS n_series,
  CAST(coalesce(n_ok, 0) AS BIGINT) AS n_ok, CAST(coalesce(n_empty, 0) AS BIGINT) AS n_empty,
  CAST(coalesce(n_error, 0) AS BIGINT) AS n_error
FROM req LEFT JOIN st ON req.code = st.code
"""

REQUEST_MANIFEST_SQL = """
SELECT e.entity, c.code, c.indicator,
  'https://stats.example.invalid/v2/area/' || e.entity || '/indicator/' || c.code
    || '?format=json&date=2000:2023&per_page=100' AS url
FROM (SELECT DISTINCT entity FROM economies) e, indicator_catalog c
"""

REFETCH_MANIFEST_SQL = f"""
WITH attempts AS (SELECT entity, code, count(*) AS n FROM api_payloads GROUP BY entity, code),
looked_up AS (
  SELECT m.entity, m.code, m.url, s.fetched_at, coalesce(a.n, 0) AS n_attempts,
    CASE WHEN a.n IS NULL THEN 'never_fetched'
         WHEN s.status = 'error' THEN 'failed'
         WHEN s.fetched_at < TIMESTAMP '2026-07-01' - INTERVAL 365 DAY THEN 'stale' END AS reason
  FROM ({REQUEST_MANIFEST_SQL}) m
  LEFT JOIN attempts a ON m.entity = a.entity AND m.code = a.code
  LEFT JOIN ({SOURCE_STATUS_SQL}) s ON m.entity = s.entity AND m.code = s.code
)
SELECT entity, code, url, reason, n_attempts, fetched_at AS last_fetched_at FROM looked_up WHERE reason IS NOT NULL
"""
