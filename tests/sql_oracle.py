"""Comparison of a Spark report with its reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("daily_weather", "weather_sites", "landing_lines", "landing_files")


def duckdb_result(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_match(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
            if list(x) != list(y):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, data_dir: str, sql: str, ordered: bool = False):
    """Return a list of differences (empty when the report matches the SQL)."""
    cols, expected = duckdb_result(data_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: {got_cols} vs {cols}")
        return problems
    got = [tuple(r) for r in spark_df.collect()]
    expected = [tuple(_fix(v) for v in r) for r in expected]
    got = [tuple(_fix(v) for v in r) for r in got]
    if not ordered:
        got = sorted(got, key=lambda r: _key([_norm(v) for v in r]))
        expected = sorted(expected, key=lambda r: _key([_norm(v) for v in r]))
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    for g, e in zip(got, expected):
        if not rows_match(g, e):
            problems.append(f"row differs: {g} vs {e}")
            if len(problems) > 5:
                break
    return problems


def _fix(v):
    """Bring DuckDB and Spark values to comparable Python types."""
    import datetime
    import decimal

    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v
