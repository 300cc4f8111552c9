"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timezone

import duckdb

TABLES = (
    "indicator_catalog",
    "economies",
    "api_payloads",
    "wide_panel",
    "debt_lookup",
    "indicator_readings",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, json_cols: bool = False):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool) or v is None or isinstance(v, (str, date)):
        return v
    if isinstance(v, int):
        return v
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _key(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (1, v) if not isinstance(v, (str, datetime, date)) else (3, str(v))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def canonical(rows, json_columns=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_columns and isinstance(v, str):
                v = json.loads(v)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def compare(spark_df, tables_dir: str, sql: str, tol: float = 1e-9, json_columns=()) -> list[str]:
    """Differences between the Spark result and the SQL result, as messages (empty when equal)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if list(cols) != list(spark_df.columns):
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    got = canonical([tuple(r) for r in spark_df.collect()], json_columns)
    want = canonical(expected, json_columns)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} sql={len(want)}")
    for g, w in zip(got, want):
        if not _close(g, w, tol):
            problems.append(f"first differing row: spark={g} sql={w}")
            break
    return problems
