"""Reference SQL (DuckDB dialect) for analyses of observed series."""

from __future__ import annotations

from macropanel import catalog as C
from macropanel.plans.analyses_sql import r2

_VALUES = f"""
SELECT entity, year, {r2("max(CASE WHEN NOT isnan(inflation_pct) THEN inflation_pct END)")} AS inflation,
       {r2("max(CASE WHEN NOT isnan(official_fx_rate) THEN official_fx_rate END)")} AS rate
FROM wide_panel WHERE year BETWEEN {C.WINDOW_START} AND {C.WINDOW_END} GROUP BY entity, year
"""

INFLATION_AROUND_DEPRECIATION_SQL = f"""
WITH v AS ({_VALUES}),
events AS (SELECT a.entity, a.year, b.inflation AS before FROM v a JOIN v b ON a.entity = b.entity AND b.year = a.year - 1
           WHERE b.rate > 0 AND {r2("(a.rate / b.rate - 1) * 100")} > 15),
offsets AS (SELECT CAST(unnest(range(-3, 6)) AS INTEGER) AS years_after),
around AS (SELECT o.years_after, v.inflation, {r2("v.inflation - e.before")} AS change
           FROM events e CROSS JOIN offsets o JOIN v ON v.entity = e.entity AND v.year = e.year + o.years_after)
SELECT o.years_after, count(a.inflation) AS n_events, median(a.inflation) AS median_inflation, median(a.change) AS median_change
FROM offsets o LEFT JOIN around a ON a.years_after = o.years_after GROUP BY o.years_after
"""
