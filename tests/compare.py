"""Helpers that compare Spark results with DuckDB over the same Parquet inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_INPUTS = ("crop_observations", "temperature_csv", "flag_csv", "flag_updates_csv", "series_lines")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 9) -> str:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows; "
        f"only in spark (first 5): {list(only_a.elements())[:5]}; "
        f"only in duckdb (first 5): {list(only_b.elements())[:5]}"
    )
