"""Reference SQL (DuckDB dialect) for the vulnerability index and the distances between entities."""

from __future__ import annotations

from macropanel.plans.analyses_sql import FACT_SQL
from macropanel.plans.comparison import PROFILE, RISKS

_RANKED = "\nUNION ALL\n".join(
    f"""SELECT entity, year, {place} AS place, '{name}' AS measure,
       (rank() OVER (PARTITION BY year ORDER BY {sign} * {name}) - 1) / count(*) OVER (PARTITION BY year) AS share
FROM last WHERE {name} IS NOT NULL"""
    for place, (name, sign) in enumerate(RISKS)
)

VULNERABILITY_INDEX_SQL = f"""
WITH fact AS ({FACT_SQL}),
last AS (SELECT * FROM fact QUALIFY row_number() OVER (PARTITION BY entity, year ORDER BY row_seq DESC) = 1),
ranked AS ({_RANKED})
SELECT entity, year, CAST(count(*) AS INTEGER) AS n_measures, avg(share) AS score,
       first(measure ORDER BY share DESC, place) AS main_driver
FROM ranked GROUP BY entity, year
"""

_MEDIANS = ", ".join(f"median({name}) AS {name}" for name in PROFILE)
_STANDARD = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}" for name in PROFILE
)
_DISTANCE = " + ".join(f"(a.{name} - b.{name}) ** 2" for name in PROFILE)

# Every entity compared with every other one.
PEER_ECONOMIES_SQL = f"""
WITH fact AS ({FACT_SQL}),
medians AS (SELECT entity, {_MEDIANS} FROM fact GROUP BY entity),
standard AS (SELECT entity, {_STANDARD} FROM medians),
pairs AS (SELECT a.entity, b.entity AS peer, sqrt({_DISTANCE}) AS distance
          FROM standard a JOIN standard b ON a.entity != b.entity)
SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY distance, peer) AS INTEGER) AS peer_rank, peer, distance
FROM pairs QUALIFY peer_rank <= 5
"""
