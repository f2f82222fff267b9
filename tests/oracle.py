"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = [
    "telemetry", "stream_messages", "clock_events", "anomaly_log", "sensor_catalog", "machines", "employees",
    "employee_skills", "projects", "tasks", "machine_jobs", "maintenance_log",
    "recent_repairs", "staff_records", "part_records",
]


def connect(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        value = float(value)
        if math.isnan(value):
            return "nan"
        return value + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.astimezone()
        return value.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((str(k), norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def _key(row):
    """Sort key: exact values first, floats coarsely, so that rows differing
    only in the last bits of a float still line up."""
    def part(v):
        if isinstance(v, float):
            return (2, None, round(v, 3))
        return (0 if v is None else 1, repr(v), 0.0)
    return tuple(part(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return len(got) == len(expected) and all(_close(g, e) for g, e in zip(got, expected))


def spark_rows(df, ordered: bool = False) -> list[tuple]:
    rows = rows_of(df.collect())
    return rows if ordered else sorted(rows, key=_key)


def sql_rows(con, sql: str, ordered: bool = False) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = rows_of(cur.fetchall())
    return names, (rows if ordered else sorted(rows, key=_key))


def assert_matches(df, con, sql: str, ordered: bool = False, allow_empty: bool = False) -> int:
    names, expected = sql_rows(con, sql, ordered)
    assert df.columns == names, f"columns differ: {df.columns} != {names}"
    got = spark_rows(df, ordered)
    if not allow_empty:
        assert expected, "the oracle returned no rows"
    if not same_rows(got, expected):
        missing = [r for r in expected if not any(_close(r, g) for g in got)][:5]
        extra = [r for r in got if not any(_close(r, e) for e in expected)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
