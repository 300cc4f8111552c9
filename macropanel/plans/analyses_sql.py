"""Reference SQL (DuckDB dialect) for the fact table and the analyses built on it.

Each constant states, as plain SQL over the input tables registered as views
under their own names, what one job returns. Tests run these in DuckDB and
compare with the Spark jobs. ``r2`` is written as ``round_even(x * 100, 0) / 100
+ 0.0``; exact means are computed from integer cents.
"""

from __future__ import annotations

from macropanel import catalog as C

_IND = C.INDICATORS
_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in _IND)
_RUN_TIME = "TIMESTAMPTZ '" + C.DEFAULT_RUN_TIME.strftime("%Y-%m-%d %H:%M:%S") + "+00'"
_SOURCE = "'" + C.DEFAULT_SOURCE_LABEL + "'"


def r2(x: str) -> str:
    """SQL text of r2(x)."""
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


def exact_mean(x: str, digits: int = 2) -> str:
    """SQL text of the exact mean of a two-decimal column, rounded half away from zero."""
    scale = 1 if digits == 2 else 10
    s = f"sum(CAST(round_even(({x}) * 100, 0) AS BIGINT))"
    n = f"count({x})"
    q = f"((2 * abs({s}) + {scale} * {n}) // (2 * {scale} * {n}))"
    return f"(CASE WHEN {n} > 0 THEN CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / {100 // scale} END)"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _fill(c: str) -> str:
    last = f"last_value({c} IGNORE NULLS) OVER (PARTITION BY entity ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    first = f"first_value({c} IGNORE NULLS) OVER (PARTITION BY entity ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return f"coalesce({last}, {first})"


def panel_rows_sql(source: str = "wide_panel") -> str:
    """Window rows of a wide panel, NaN as null, numbered in transform order."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY year ASC, {_TIE}) AS row_seq
FROM (SELECT entity, year, {", ".join(_nan(c) for c in _IND)} FROM {source} src
      WHERE year BETWEEN {C.WINDOW_START} AND {C.WINDOW_END}) w
"""


def fact_sql(source: str = "wide_panel") -> str:
    """The fact table of a wide panel (``source``), with ``row_seq``."""
    return f"""
WITH raw AS ({panel_rows_sql(source)}),
filled AS (
  SELECT entity, year, row_seq,
         {", ".join(f"{r2(_fill(c))} AS {c}" for c in _IND)},
         count({C.DEBT}) OVER (PARTITION BY entity) > 0 AS has_debt
  FROM raw
),
changed AS (
  SELECT *, lag({C.FX}) OVER (PARTITION BY entity ORDER BY row_seq) AS prev_fx FROM filled
),
lookup AS (SELECT entity, year, max(value) AS value FROM debt_lookup GROUP BY entity, year),
joined AS (
  SELECT c.entity, c.year, c.row_seq,
         {", ".join(c for c in _IND if c != C.DEBT)},
         CASE WHEN c.has_debt THEN c.{C.DEBT} ELSE {r2("l.value")} END AS {C.DEBT},
         CASE WHEN c.prev_fx IS NULL OR c.prev_fx = 0 OR c.{C.FX} IS NULL THEN NULL
              ELSE {r2(f"(c.{C.FX} / c.prev_fx - 1) * 100")} END AS fx_yoy_change_pct
  FROM changed c LEFT JOIN lookup l ON c.entity = l.entity AND c.year = l.year
)
SELECT entity, year, {", ".join(_IND)},
  CASE WHEN inflation_pct <= 5 THEN 'Low (<5%)' WHEN inflation_pct <= 10 THEN 'Moderate (5-10%)'
       WHEN inflation_pct <= 20 THEN 'High (10-20%)' WHEN inflation_pct IS NOT NULL THEN 'Very High (>20%)' END
    AS inflation_band,
  fx_yoy_change_pct,
  CASE WHEN {C.DEBT} IS NULL THEN 'Unknown' WHEN {C.DEBT} < 60 THEN 'Sustainable (<60%)'
       WHEN {C.DEBT} < 90 THEN 'Warning (60-90%)' ELSE 'Distress (>90%)' END AS debt_sustainability,
  {r2("gdp_growth_pct - inflation_pct")} AS real_gdp_proxy,
  {_SOURCE} AS data_source,
  {_RUN_TIME} AS loaded_at,
  row_seq
FROM joined
"""


FACT_SQL = fact_sql()
FACT_COLS = ", ".join(C.FACT_COLUMNS)


def _with_fact(body: str, fact: str = FACT_SQL) -> str:
    return f"WITH fact AS ({fact})\n{body}"


TRANSFORM_PANEL_SQL = _with_fact(f"SELECT {FACT_COLS} FROM fact")

MACRO_SUMMARY_REPORT_SQL = _with_fact("""
SELECT entity, year, inflation_pct, gdp_growth_pct, round(official_fx_rate, 2) AS usd_ghs_rate,
       central_govt_debt_pct_gdp AS govt_debt_pct_gdp, inflation_band, debt_sustainability
FROM fact ORDER BY entity, year DESC
""")

_DECADE = "CAST(year - year % 10 AS VARCHAR) || 's'"

DECADE_AVERAGES_SQL = _with_fact(f"""
SELECT entity, {_DECADE} AS decade,
       {exact_mean("inflation_pct")} AS avg_inflation,
       {exact_mean("gdp_growth_pct")} AS avg_gdp_growth,
       {exact_mean("official_fx_rate")} AS avg_usd_ghs,
       {exact_mean("central_govt_debt_pct_gdp", 1)} AS avg_debt_pct_gdp
FROM fact GROUP BY entity, decade ORDER BY entity, decade
""")

HIGH_INFLATION_SQL = _with_fact("""
SELECT entity, year, inflation_pct, gdp_growth_pct, official_fx_rate, real_gdp_proxy AS real_gdp_approx
FROM fact WHERE inflation_pct > 20 ORDER BY inflation_pct DESC
""")

YEARLY_CHANGES_SQL = _with_fact(f"""
SELECT entity, year, inflation_pct, gdp_growth_pct, official_fx_rate,
       {", ".join(f"{r2(f'{c} - lag({c}) OVER (PARTITION BY entity ORDER BY row_seq)')} AS {c}_yoy" for c in C.CHANGE_MEASURES)}
FROM fact
""")


def _latest_years(n: int, cols: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT *, dense_rank() OVER (PARTITION BY entity ORDER BY year DESC) AS rk FROM changes
) WHERE rk <= {n}
"""


RECENT_CHANGES_SQL = f"WITH changes AS ({YEARLY_CHANGES_SQL})" + _latest_years(
    10,
    "entity, year, inflation_pct, round(inflation_pct_yoy, 2) AS inflation_change, gdp_growth_pct, "
    "round(gdp_growth_pct_yoy, 2) AS gdp_change, official_fx_rate, round(official_fx_rate_yoy, 2) AS fx_change",
)

RECENT_CHANGES_FEED_SQL = f"WITH changes AS ({YEARLY_CHANGES_SQL})" + _latest_years(15, ", ".join(C.CHANGES_COLUMNS))

DEBT_BREAKDOWN_SQL = _with_fact(f"""
SELECT entity, debt_sustainability, count(*) AS years_count,
       {exact_mean("gdp_growth_pct")} AS avg_gdp_growth, {exact_mean("inflation_pct")} AS avg_inflation
FROM fact GROUP BY entity, debt_sustainability ORDER BY years_count DESC
""")

_FX_REGIME = """CASE WHEN fx_yoy_change_pct > 15 THEN 'Sharp Depreciation'
     WHEN fx_yoy_change_pct > 5 THEN 'Moderate Depreciation'
     WHEN fx_yoy_change_pct >= 0 THEN 'Stable/Mild'
     WHEN fx_yoy_change_pct IS NOT NULL THEN 'Appreciation' END"""

FX_REGIME_SQL = _with_fact(f"""
SELECT entity, year, inflation_pct, fx_yoy_change_pct, {_FX_REGIME} AS fx_regime
FROM fact WHERE fx_yoy_change_pct IS NOT NULL ORDER BY year
""")

BEST_WORST_SQL = _with_fact("""
SELECT entity, category, year, gdp_growth_pct, inflation_pct FROM (
  SELECT *, 'Top 5' AS category, row_number() OVER (PARTITION BY entity
      ORDER BY gdp_growth_pct DESC, year, inflation_pct ASC NULLS LAST, row_seq) AS rn
  FROM fact WHERE gdp_growth_pct IS NOT NULL
  UNION ALL
  SELECT *, 'Bottom 5' AS category, row_number() OVER (PARTITION BY entity
      ORDER BY gdp_growth_pct ASC, year, inflation_pct ASC NULLS LAST, row_seq) AS rn
  FROM fact WHERE gdp_growth_pct IS NOT NULL
) WHERE rn <= 5
""")

POOLED_BEST_WORST_SQL = _with_fact("""
SELECT * FROM (SELECT 'Top 5' AS category, entity, year, gdp_growth_pct, inflation_pct FROM fact
               WHERE gdp_growth_pct IS NOT NULL
               ORDER BY gdp_growth_pct DESC, entity, year, inflation_pct ASC NULLS LAST LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'Bottom 5' AS category, entity, year, gdp_growth_pct, inflation_pct FROM fact
               WHERE gdp_growth_pct IS NOT NULL
               ORDER BY gdp_growth_pct ASC, entity, year, inflation_pct ASC NULLS LAST LIMIT 5)
""")

CREDIT_DEPTH_SQL = _with_fact("""
SELECT entity, year, private_credit_pct_gdp,
       round(private_credit_pct_gdp - lag(private_credit_pct_gdp) OVER (PARTITION BY entity ORDER BY row_seq), 2)
         AS yoy_change,
       CASE WHEN private_credit_pct_gdp > 20 THEN 'Deep' WHEN private_credit_pct_gdp > 15 THEN 'Moderate'
            ELSE 'Shallow' END AS credit_depth
FROM fact ORDER BY entity, year
""")

INFLATION_EPISODES_SQL = _with_fact("""
, high AS (SELECT entity, year, max(inflation_pct) AS peak FROM fact GROUP BY entity, year HAVING max(inflation_pct) > 20)
, runs AS (SELECT *, year - row_number() OVER (PARTITION BY entity ORDER BY year) AS grp FROM high)
SELECT entity, min(year) AS start_year, max(year) AS end_year, CAST(max(year) - min(year) + 1 AS INTEGER) AS n_years,
       max(peak) AS peak_inflation
FROM runs GROUP BY entity, grp
""")

YEARLY_INFLATION_RANKING_SQL = _with_fact("""
, per AS (SELECT entity, year, max(inflation_pct) AS inflation_pct FROM fact
          WHERE inflation_pct IS NOT NULL GROUP BY entity, year)
SELECT year, CAST(rk AS INTEGER) AS rank, entity, inflation_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY inflation_pct DESC, entity) AS rk FROM per
) WHERE rk <= 10
""")

GROWTH_TREND_SLOPE_SQL = _with_fact("""
SELECT entity, count(*) AS n_rows, avg(gdp_growth_pct) AS mean_growth,
       CASE WHEN count(DISTINCT year) >= 2 THEN regr_slope(gdp_growth_pct, year) END AS slope
FROM fact WHERE gdp_growth_pct IS NOT NULL GROUP BY entity
""")

DEBT_ALERT_TIER_SQL = _with_fact("""
SELECT entity, year, central_govt_debt_pct_gdp,
       CASE WHEN central_govt_debt_pct_gdp > 90 THEN 'red' WHEN central_govt_debt_pct_gdp > 60 THEN 'amber'
            ELSE 'green' END AS alert_tier
FROM fact
""")

BAND_TRANSITION_COUNTS_SQL = _with_fact("""
SELECT from_band, to_band, count(*) AS n_transitions FROM (
  SELECT lag(inflation_band) OVER (PARTITION BY entity ORDER BY row_seq) AS from_band, inflation_band AS to_band
  FROM fact
) WHERE from_band IS NOT NULL AND to_band IS NOT NULL GROUP BY from_band, to_band
""")

PCT_CHANGE_SQL = _with_fact("SELECT entity, year, official_fx_rate, fx_yoy_change_pct FROM fact")
REAL_GDP_PROXY_SQL = _with_fact("SELECT entity, year, gdp_growth_pct, inflation_pct, real_gdp_proxy FROM fact")
MACRO_SUMMARY_SQL = _with_fact(f"SELECT {', '.join(C.SUMMARY_COLUMNS)} FROM fact")

ECONOMIES_CURRENT_SQL = """
SELECT entity, entity_id, name, kind, region, currency, updated_at, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY updated_at DESC, entity_id DESC) AS rn,
         count(*) OVER (PARTITION BY entity) AS n_versions
  FROM economies
) WHERE rn = 1
"""

ENTITY_SCORECARD_SQL = _with_fact(f"""
, last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY year DESC, row_seq DESC) AS rn
                          FROM fact) WHERE rn = 1)
, reg AS ({ECONOMIES_CURRENT_SQL})
SELECT l.entity, r.name, r.region, l.year, l.inflation_pct, l.inflation_band, l.fx_yoy_change_pct,
       {_FX_REGIME} AS fx_regime,
       l.central_govt_debt_pct_gdp, l.debt_sustainability,
       CASE WHEN l.central_govt_debt_pct_gdp > 90 THEN 'red' WHEN l.central_govt_debt_pct_gdp > 60 THEN 'amber'
            ELSE 'green' END AS alert_tier,
       l.private_credit_pct_gdp,
       CASE WHEN l.private_credit_pct_gdp > 20 THEN 'Deep' WHEN l.private_credit_pct_gdp > 15 THEN 'Moderate'
            ELSE 'Shallow' END AS credit_depth
FROM last l LEFT JOIN reg r ON l.entity = r.entity
""")

REGIONAL_DECADE_AVERAGES_SQL = _with_fact(f"""
, reg AS ({ECONOMIES_CURRENT_SQL})
SELECT r.region, {_DECADE} AS decade, count(DISTINCT f.entity) AS n_entities, count(*) AS n_rows,
       {exact_mean("inflation_pct")} AS avg_inflation, {exact_mean("gdp_growth_pct")} AS avg_gdp_growth,
       {exact_mean("central_govt_debt_pct_gdp", 1)} AS avg_debt_pct_gdp
FROM fact f LEFT JOIN reg r ON f.entity = r.entity
GROUP BY r.region, decade
""")


def _check_sql(condition: str, source: str = "fact") -> str:
    return f"""
SELECT entity, CAST(sum(CASE WHEN {condition} THEN 1 ELSE 0 END) AS BIGINT) AS violations,
       sum(CASE WHEN {condition} THEN 1 ELSE 0 END) = 0 AS passed
FROM {source} GROUP BY entity
"""


_OFFENDS = {
    "inflation_floor": "NOT coalesce(inflation_pct > -5, false)",
    "growth_range": "NOT coalesce(gdp_growth_pct BETWEEN -20 AND 30, false)",
    "fx_positive": "NOT coalesce(official_fx_rate > 0, false)",
    "not_all_null": "inflation_pct IS NULL AND gdp_growth_pct IS NULL",
    "year_range": f"NOT coalesce(year BETWEEN {C.WINDOW_START} AND {C.WINDOW_END}, false)",
}

CHECK_UNIQUE_KEY_SQL = _with_fact("""
SELECT entity, count(*) - count(DISTINCT year) AS violations, count(*) = count(DISTINCT year) AS passed
FROM fact GROUP BY entity
""")
CHECK_YEAR_RANGE_SQL = _check_sql(_OFFENDS["year_range"], "wide_panel")
CHECK_INFLATION_FLOOR_SQL = _with_fact(_check_sql(_OFFENDS["inflation_floor"]))
CHECK_GROWTH_RANGE_SQL = _with_fact(_check_sql(_OFFENDS["growth_range"]))
CHECK_FX_POSITIVE_SQL = _with_fact(_check_sql(_OFFENDS["fx_positive"]))
CHECK_NOT_ALL_NULL_SQL = _with_fact(_check_sql(_OFFENDS["not_all_null"]))


def quality_report_sql(fact: str = FACT_SQL) -> str:
    """Six pooled checks over a fact query, with the overall verdict."""
    counts = ",\n".join(
        [
            "  (SELECT count(*) FROM fact) - (SELECT count(*) FROM (SELECT DISTINCT entity, year FROM fact)) AS c0",
            *[
                f"  (SELECT coalesce(sum(CASE WHEN {_OFFENDS[k]} THEN 1 ELSE 0 END), 0) FROM fact) AS c{i}"
                for i, k in enumerate(
                    ["year_range", "inflation_floor", "growth_range", "fx_positive", "not_all_null"], start=1
                )
            ],
        ]
    )
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, CAST(c{i} AS BIGINT) AS violations FROM counts"
        for i, name in enumerate(C.CHECK_NAMES)
    )
    return _with_fact(
        f""", counts AS (SELECT
{counts})
, checks AS ({rows})
SELECT check_name, violations, violations = 0 AS passed,
       (SELECT max(violations) FROM checks) = 0 AS all_passed
FROM checks
""",
        fact,
    )


QUALITY_REPORT_SQL = quality_report_sql()

GATED_LOAD_SQL = f"""
WITH report AS ({QUALITY_REPORT_SQL})
SELECT bool_and(passed) AS verdict, bool_and(passed) AS written,
       (SELECT count(*) FROM ({TRANSFORM_PANEL_SQL})) AS fact_rows
FROM report
"""

WAREHOUSE_SCAN_SQL = f"""
WITH report AS ({QUALITY_REPORT_SQL}), facts AS ({TRANSFORM_PANEL_SQL})
SELECT * FROM facts WHERE (SELECT bool_and(passed) FROM report)
"""

QUARANTINE_LOAD_SQL = _with_fact(f"""
, counts AS (
  SELECT entity, count(*) AS n_rows,
    count(*) - count(DISTINCT year) AS c0,
    {", ".join(f"sum(CASE WHEN {_OFFENDS[k]} THEN 1 ELSE 0 END) AS c{i}" for i, k in enumerate(["year_range", "inflation_floor", "growth_range", "fx_positive", "not_all_null"], start=1))}
  FROM fact GROUP BY entity
)
SELECT entity, len(failed) > 0 AS held, failed AS failed_checks, n_rows FROM (
  SELECT entity, n_rows, list_filter([{", ".join(f"CASE WHEN c{i} > 0 THEN '{name}' END" for i, name in enumerate(C.CHECK_NAMES))}], lambda x: x IS NOT NULL) AS failed
  FROM counts
)
""")

GAP_FILL_SQL = f"""
WITH raw AS ({panel_rows_sql()})
SELECT entity, year, {", ".join(f"{_fill(c)} AS {c}" for c in _IND)} FROM raw
"""

FORWARD_FILL_SQL = f"""
WITH raw AS ({panel_rows_sql()})
SELECT entity, year, {", ".join(f"last_value({c} IGNORE NULLS) OVER (PARTITION BY entity ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in _IND)}
FROM raw
"""

ROUND_MEASURES_SQL = f"""
SELECT entity, year, {", ".join(f"{r2(f'CASE WHEN isnan({c}) THEN NULL ELSE {c} END')} AS {c}" for c in _IND)}
FROM wide_panel
"""

LINEAGE_STAMP_SQL = f"""
SELECT entity, year, {_SOURCE} AS data_source, {_RUN_TIME} AS loaded_at,
       strftime({_RUN_TIME} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS loaded_text
FROM wide_panel WHERE year BETWEEN {C.WINDOW_START} AND {C.WINDOW_END}
"""

MISSING_PROFILE_SQL = f"""
WITH raw AS ({panel_rows_sql()}),
per AS (SELECT entity, count(*) AS n, {", ".join(f"count({c}) AS k_{c}" for c in _IND)} FROM raw GROUP BY entity)
SELECT entity, n AS n_rows,
  CAST({" + ".join(f"CASE WHEN k_{c} > 0 THEN n - k_{c} ELSE 0 END" for c in _IND)} AS BIGINT) AS missing_before,
  CAST(0 AS BIGINT) AS missing_after,
  CAST({" + ".join(f"CASE WHEN k_{c} > 0 THEN 0 ELSE 1 END" for c in _IND)} AS INTEGER) AS n_absent
FROM per
"""

LOOKUP_FALLBACK_SQL = f"""
WITH raw AS ({panel_rows_sql()}),
flag AS (SELECT *, count({C.DEBT}) OVER (PARTITION BY entity) = 0 AS from_lookup FROM raw),
lookup AS (SELECT entity, year, max(value) AS value FROM debt_lookup GROUP BY entity, year)
SELECT f.entity, f.year,
       CASE WHEN f.from_lookup THEN {r2("l.value")} ELSE f.{C.DEBT} END AS {C.DEBT}, f.from_lookup
FROM flag f LEFT JOIN lookup l ON f.entity = l.entity AND f.year = l.year
"""

SERIES_EXPORT_SQL = _with_fact(
    "SELECT entity, "
    + ", ".join(f"list({c} ORDER BY year, row_seq) AS {c}" for c in C.FACT_COLUMNS if c != "entity")
    + " FROM fact GROUP BY entity"
)

RECORDS_EXPORT_SQL = _with_fact(
    "SELECT entity, year, to_json({"
    + ", ".join(f"'{c}': {c}" for c in C.SUMMARY_COLUMNS)
    + "}) AS record FROM fact"
)

INFLATION_FX_CORRELATION_SQL = _with_fact("""
SELECT entity, count(*) AS n_pairs,
       CASE WHEN NOT isnan(corr(inflation_pct, fx_yoy_change_pct))
            THEN corr(inflation_pct, fx_yoy_change_pct) END AS correlation
FROM fact WHERE inflation_pct IS NOT NULL AND fx_yoy_change_pct IS NOT NULL GROUP BY entity
""")

REGIONAL_QUALITY_REPORT_SQL = _with_fact(f"""
, reg AS ({ECONOMIES_CURRENT_SQL})
, per AS (
  SELECT entity, count(*) AS n_rows,
    count(*) - count(DISTINCT year) AS unique_key,
    {", ".join(f"sum(CASE WHEN {_OFFENDS[k]} THEN 1 ELSE 0 END) AS {k}" for k in ["year_range", "inflation_floor", "growth_range", "fx_positive", "not_all_null"])}
  FROM fact GROUP BY entity
)
SELECT r.region, count(*) AS n_entities, CAST(sum(p.n_rows) AS BIGINT) AS n_rows,
  CAST(sum(CASE WHEN greatest(unique_key, year_range, inflation_floor, growth_range, fx_positive, not_all_null) > 0
           THEN 1 ELSE 0 END) AS BIGINT) AS n_failed_entities,
  {", ".join(f"CAST(sum({k}) AS BIGINT) AS {k}" for k in ["unique_key", "year_range", "inflation_floor", "growth_range", "fx_positive", "not_all_null"])}
FROM per p LEFT JOIN reg r ON p.entity = r.entity GROUP BY r.region
""")

INFLATION_FORECAST_SQL = _with_fact("""
, nb AS (SELECT *, lag(inflation_pct) OVER (PARTITION BY entity ORDER BY row_seq) AS prev FROM fact)
, fit AS (
  SELECT entity, count(*) AS n_pairs, regr_slope(inflation_pct, prev) AS b, regr_intercept(inflation_pct, prev) AS a
  FROM nb WHERE prev IS NOT NULL AND inflation_pct IS NOT NULL GROUP BY entity
)
, last AS (
  SELECT entity, year, inflation_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY year DESC, row_seq DESC) AS rn
    FROM fact WHERE inflation_pct IS NOT NULL
  ) WHERE rn = 1
)
SELECT l.entity, l.year AS last_year, l.inflation_pct AS last_inflation, l.year + 1 AS forecast_year,
  CASE WHEN f.b IS NOT NULL THEN f.a + f.b * l.inflation_pct
       ELSE l.inflation_pct END AS forecast_inflation,
  CAST(coalesce(f.n_pairs, 0) AS BIGINT) AS n_pairs,
  CASE WHEN f.b IS NOT NULL THEN 'ar1' ELSE 'last_value' END AS method
FROM last l LEFT JOIN fit f ON l.entity = f.entity
""")

DEBT_DISTRESS_OUTLOOK_SQL = _with_fact("""
, nb AS (
  SELECT entity, year, row_seq, central_govt_debt_pct_gdp AS debt, debt_sustainability,
         central_govt_debt_pct_gdp - lag(central_govt_debt_pct_gdp) OVER w AS debt_change,
         CASE WHEN lead(year) OVER w = year + 1 THEN lead(debt_sustainability) OVER w END AS next_class
  FROM fact WINDOW w AS (PARTITION BY entity ORDER BY row_seq)
)
, st AS (
  SELECT *, debt_sustainability || '|' || CASE WHEN debt_change > 0 THEN 'rising'
                                               WHEN debt_change < 0 THEN 'falling' ELSE 'flat' END AS state
  FROM nb
)
, hist AS (
  SELECT state, count(*) AS n_history,
         sum(CASE WHEN next_class = 'Distress (>90%)' THEN 1 ELSE 0 END) AS n_distress
  FROM st WHERE next_class IS NOT NULL AND debt_sustainability <> 'Distress (>90%)' GROUP BY state
)
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY year DESC, row_seq DESC) AS rn FROM st)
  WHERE rn = 1
)
SELECT l.entity, l.year, l.debt AS central_govt_debt_pct_gdp, l.debt_sustainability, l.debt_change, l.state,
       CAST(coalesce(h.n_history, 0) AS BIGINT) AS n_history,
       CASE WHEN l.debt_sustainability <> 'Distress (>90%)'
            THEN (coalesce(h.n_distress, 0) + 1) / (coalesce(h.n_history, 0) + 2) END AS distress_probability
FROM latest l LEFT JOIN hist h ON l.state = h.state
""")

INFLATION_FORECAST_BACKTEST_SQL = _with_fact("""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY row_seq DESC) AS from_end,
         lag(inflation_pct) OVER (PARTITION BY entity ORDER BY row_seq) AS prev
  FROM fact
)
, train AS (SELECT * FROM ranked WHERE from_end > 1)
, fit AS (
  SELECT entity, count(*) AS n_pairs, regr_slope(inflation_pct, prev) AS b, regr_intercept(inflation_pct, prev) AS a
  FROM train WHERE prev IS NOT NULL AND inflation_pct IS NOT NULL GROUP BY entity
)
, last AS (
  SELECT entity, year, inflation_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY year DESC, row_seq DESC) AS rn
    FROM train WHERE inflation_pct IS NOT NULL
  ) WHERE rn = 1
)
, pred AS (
  SELECT l.entity, l.year AS last_year, l.inflation_pct AS last_inflation,
         CASE WHEN f.b IS NOT NULL THEN f.a + f.b * l.inflation_pct
              ELSE l.inflation_pct END AS forecast
  FROM last l LEFT JOIN fit f ON l.entity = f.entity
)
, test AS (SELECT entity, year AS forecast_year, inflation_pct AS actual FROM ranked WHERE from_end = 1)
SELECT t.entity, t.forecast_year, abs(p.forecast - t.actual) AS model_error, abs(p.last_inflation - t.actual) AS naive_error,
       t.forecast_year - p.last_year AS years_ahead
FROM test t LEFT JOIN pred p ON p.entity = t.entity
WHERE t.actual IS NOT NULL
""")
