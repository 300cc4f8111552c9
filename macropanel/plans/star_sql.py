"""Reference SQL (DuckDB dialect) for the observation star schema."""

from __future__ import annotations

from macropanel.sources.readings_sql import LATEST_READINGS_SQL

# The version in force is the latest one registered by the vintage, else the earliest of all.
OBSERVATION_STAR_SQL = f"""
SELECT f.entity, f.indicator, f.year, f.value, f.vintage, e.entity_id, e.kind, e.region, e.currency
FROM ({LATEST_READINGS_SQL}) f JOIN economies e ON f.entity = e.entity
QUALIFY row_number() OVER (
  PARTITION BY f.entity, f.indicator, f.year
  ORDER BY CASE WHEN e.updated_at <= f.vintage THEN 0 ELSE 1 END,
           CASE WHEN e.updated_at <= f.vintage THEN -epoch_us(e.updated_at) ELSE epoch_us(e.updated_at) END,
           CASE WHEN e.updated_at <= f.vintage THEN -e.entity_id ELSE e.entity_id END) = 1
"""
