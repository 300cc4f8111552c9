"""Reference SQL (DuckDB dialect) for the refresh pipelines and the observation merge."""

from __future__ import annotations

from macropanel import catalog as C
from macropanel.plans.analyses_sql import FACT_COLS, fact_sql
from macropanel.sources.payloads_sql import DECODE_PAYLOADS_SQL, SEED_FALLBACK_SQL, STATUS_SQL
from macropanel.sources.readings_sql import LATEST_READINGS_SQL, panel_as_of_sql

READINGS_FACT_REFRESH_SQL = f"SELECT {FACT_COLS} FROM ({fact_sql(f'({panel_as_of_sql(None)})')})"

FULL_REFRESH_RUN_SQL = f"SELECT {FACT_COLS} FROM ({fact_sql(f'({SEED_FALLBACK_SQL})')})"

STAGE_COUNTS_SQL = f"""
WITH panel AS ({SEED_FALLBACK_SQL}),
counts AS (
  SELECT entity, count(*) AS panel_rows,
    sum(CASE WHEN year BETWEEN {C.WINDOW_START} AND {C.WINDOW_END} THEN 1 ELSE 0 END)::BIGINT AS window_rows,
    bool_or(from_fallback) AS from_fallback
  FROM panel GROUP BY entity
),
facts AS (SELECT entity, count(*) AS fact_rows FROM ({FULL_REFRESH_RUN_SQL}) GROUP BY entity),
ok AS (SELECT entity, CAST(sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS INTEGER) AS ok_series
       FROM ({STATUS_SQL}) GROUP BY entity)
SELECT c.entity, c.panel_rows, c.window_rows, CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows,
       c.from_fallback, CAST(coalesce(o.ok_series, 0) AS INTEGER) AS ok_series
FROM counts c LEFT JOIN facts f ON c.entity = f.entity LEFT JOIN ok o ON c.entity = o.entity
"""

OBSERVATION_UPSERT_SQL = f"""
WITH cur AS (
  SELECT entity, code, fetched_at FROM (
    SELECT entity, code, fetched_at,
           row_number() OVER (PARTITION BY entity, code ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM api_payloads WHERE code IN (SELECT code FROM indicator_catalog)) WHERE rn = 1
),
target AS (
  SELECT d.entity, d.indicator, d.year, max(d.value) AS value, max(c.fetched_at) AS as_of, 0 AS rnk
  FROM ({DECODE_PAYLOADS_SQL}) d JOIN cur c ON d.entity = c.entity AND d.code = c.code
  WHERE d.year BETWEEN {C.WINDOW_START} AND {C.WINDOW_END}
  GROUP BY d.entity, d.indicator, d.year
),
source AS (SELECT entity, indicator, year, value, vintage AS as_of, 1 AS rnk FROM ({LATEST_READINGS_SQL})),
both_sides AS (SELECT * FROM target UNION ALL SELECT * FROM source)
SELECT entity, indicator, year, value, as_of, CASE WHEN rnk = 1 THEN 'reading' ELSE 'payload' END AS origin FROM (
  SELECT *, row_number() OVER (PARTITION BY entity, indicator, year ORDER BY as_of DESC, rnk DESC, value DESC) AS rn
  FROM both_sides
) WHERE rn = 1
"""
