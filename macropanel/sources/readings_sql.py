"""Reference SQL (DuckDB dialect) for the readings feed jobs."""

from __future__ import annotations

from macropanel import catalog as C

_WINDOW = f"year BETWEEN {C.WINDOW_START} AND {C.WINDOW_END}"

CLASSIFIED_SQL = f"""
SELECT r.*, c.indicator,
  CASE WHEN c.indicator IS NULL THEN 'unknown_code'
       WHEN e.entity IS NULL THEN 'unknown_entity'
       WHEN r.value IS NULL OR isnan(r.value) THEN 'missing_value'
       WHEN NOT coalesce(r.{_WINDOW}, false) THEN 'year_out_of_window' END AS reason
FROM (SELECT DISTINCT * FROM indicator_readings) r
LEFT JOIN indicator_catalog c ON upper(trim(r.code)) = c.code
LEFT JOIN (SELECT DISTINCT entity FROM economies) e ON r.entity = e.entity
"""

READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM indicator_readings"

READINGS_QUARANTINE_SQL = f"""
SELECT reading_id, entity, code, year, reason FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

_VALID = f"(SELECT * FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL)"


def latest_sql(valid: str = _VALID) -> str:
    return f"""
SELECT entity, indicator, year, value, vintage, n_vintages FROM (
  SELECT *, row_number() OVER (PARTITION BY entity, indicator, year
                               ORDER BY vintage DESC, received_at DESC, reading_id DESC) AS rn,
         count(*) OVER (PARTITION BY entity, indicator, year) AS n_vintages
  FROM {valid} v
) WHERE rn = 1
"""


LATEST_READINGS_SQL = latest_sql()

REVISION_SUMMARY_SQL = f"""
SELECT entity, indicator, year, count(*) AS n_vintages,
  arg_min(value, (vintage, received_at, reading_id)) AS first_value,
  arg_max(value, (vintage, received_at, reading_id)) AS latest_value,
  arg_max(value, (vintage, received_at, reading_id)) - arg_min(value, (vintage, received_at, reading_id)) AS total_revision,
  min(vintage) AS first_vintage, max(vintage) AS latest_vintage
FROM {_VALID} v GROUP BY entity, indicator, year
"""


def panel_as_of_sql(as_of: str | None = "2023-01-01 00:00:00+00") -> str:
    valid = _VALID if as_of is None else f"(SELECT * FROM {_VALID} WHERE vintage <= TIMESTAMPTZ '{as_of}')"
    cols = ", ".join(f"max(CASE WHEN indicator = '{c}' THEN value END) AS {c}" for c in C.INDICATORS)
    return f"SELECT entity, year, {cols} FROM ({latest_sql(valid)}) GROUP BY entity, year"


PANEL_AS_OF_SQL = panel_as_of_sql()

LATE_ARRIVALS_SQL = """
SELECT source, count(*) AS n_readings,
  sum(CASE WHEN epoch_us(received_at) - epoch_us(vintage) > 7 * 86400000000 THEN 1 ELSE 0 END)::BIGINT AS n_late,
  max(epoch_us(received_at) - epoch_us(vintage)) / 86400000000.0 AS max_lateness_days
FROM (SELECT DISTINCT reading_id, source, vintage, received_at FROM indicator_readings) GROUP BY source
"""

SOURCE_RECONCILIATION_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
once AS (SELECT * FROM wide_panel WHERE (entity, year) IN
         (SELECT (entity, year) FROM wide_panel GROUP BY entity, year HAVING count(*) = 1)),
bulk AS (UNPIVOT once ON {", ".join(C.INDICATORS)} INTO NAME indicator VALUE bulk_value),
pairs AS (
  SELECT b.indicator, b.bulk_value, l.value AS feed_value FROM bulk b
  JOIN latest l ON b.entity = l.entity AND b.year = l.year AND b.indicator = l.indicator
  WHERE b.bulk_value IS NOT NULL AND NOT isnan(b.bulk_value) AND l.value IS NOT NULL AND NOT isnan(l.value)
)
SELECT indicator, count(*) AS n_compared,
  sum(CASE WHEN round_even(bulk_value * 100, 0) / 100 + 0.0 = round_even(feed_value * 100, 0) / 100 + 0.0
      THEN 1 ELSE 0 END)::BIGINT AS n_equal,
  max(abs(bulk_value - feed_value)) AS max_abs_diff
FROM pairs GROUP BY indicator
"""

ARRIVAL_DAILY_COUNTS_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS n_readings,
  sum(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN 1 ELSE 0 END)::BIGINT AS n_with_value
FROM (SELECT DISTINCT reading_id, source, received_at, value FROM indicator_readings) GROUP BY day, source
"""


def vintage_diff_sql(earlier: str = "2023-01-01 00:00:00+00", later: str = "2025-01-01 00:00:00+00") -> str:
    def latest_by(moment: str) -> str:
        return latest_sql(f"(SELECT * FROM {_VALID} WHERE vintage <= TIMESTAMPTZ '{moment}')")

    return f"""
SELECT a.entity, a.indicator, a.year, b.value AS value_before, a.value AS value_after, a.vintage AS vintage_after,
       CASE WHEN b.entity IS NULL THEN 'added' ELSE 'revised' END AS change
FROM ({latest_by(later)}) a
LEFT JOIN ({latest_by(earlier)}) b ON a.entity = b.entity AND a.indicator = b.indicator AND a.year = b.year
WHERE b.entity IS NULL OR b.value <> a.value
"""


PANEL_VINTAGE_DIFF_SQL = vintage_diff_sql()

VALUE_HISTORY_SQL = f"""
WITH published AS (
  SELECT entity, indicator, year, vintage, arg_max(value, (received_at, reading_id)) AS value
  FROM {_VALID} v GROUP BY entity, indicator, year, vintage
),
changed AS (
  SELECT * FROM (SELECT *, lag(value) OVER k AS before FROM published
                 WINDOW k AS (PARTITION BY entity, indicator, year ORDER BY vintage))
  WHERE before IS NULL OR value <> before
)
SELECT entity, indicator, year, vintage AS known_from, lead(vintage) OVER k AS known_to, value,
       CAST(row_number() OVER k AS INTEGER) AS revision
FROM changed WINDOW k AS (PARTITION BY entity, indicator, year ORDER BY vintage)
"""


def _label_sql(value: str) -> str:
    x = f"(round_even({value} * 100, 0) / 100)"
    return f"""CASE WHEN indicator = '{C.INFLATION}' THEN
    CASE WHEN {x} <= 5 THEN 'Low (<5%)' WHEN {x} <= 10 THEN 'Moderate (5-10%)'
         WHEN {x} <= 20 THEN 'High (10-20%)' ELSE 'Very High (>20%)' END
  ELSE CASE WHEN {x} < 60 THEN 'Sustainable (<60%)' WHEN {x} < 90 THEN 'Warning (60-90%)'
            ELSE 'Distress (>90%)' END END"""


CLASSIFICATION_REVISIONS_SQL = f"""
SELECT * FROM (
  SELECT entity, indicator, year, known_from AS revised_at, old_value, value AS new_value,
    {_label_sql("old_value")} AS old_label, {_label_sql("value")} AS new_label
  FROM (SELECT *, lag(value) OVER (PARTITION BY entity, indicator, year ORDER BY known_from) AS old_value
        FROM ({VALUE_HISTORY_SQL}))
  WHERE old_value IS NOT NULL AND indicator IN ('{C.INFLATION}', '{C.DEBT}')
) WHERE old_label <> new_label
"""

OVERDUE_SERIES_SQL = f"""
WITH arrivals AS (SELECT DISTINCT entity, indicator, received_at FROM {_VALID}),
gaps AS (
  SELECT entity, indicator, received_at AS silent_since,
         lead(received_at) OVER (PARTITION BY entity, indicator ORDER BY received_at) AS resumed_at,
         max(received_at) OVER () AS latest
  FROM arrivals)
SELECT entity, indicator, silent_since, silent_since + INTERVAL 8760 HOUR AS alert_at, resumed_at
FROM gaps
WHERE coalesce(resumed_at, latest) > silent_since + INTERVAL 8760 HOUR
"""
