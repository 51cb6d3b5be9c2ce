"""Comparison of Spark results with DuckDB reference SQL over the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = [
    "grid_cells", "cell_edges", "test_edges", "wind_hourly", "layer_samples",
    "fire_detections", "scenario_runs", "run_ignitions",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), digits) + 0.0
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    """The Spark result equals the SQL result as a multiset, columns by name."""
    columns, expected = duckdb_rows(data_dir, sql)
    got = spark_df.select(*columns).collect()
    left = normalise([tuple(r) for r in got], digits)
    right = normalise(expected, digits)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
