"""Running reference SQL in DuckDB and comparing its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("readings", "rule_changes", "telemetry_records", "rule_records")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows, cols: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c] if hasattr(r, "asDict") else r[i])
                         for i, c in enumerate(cols)) for r in rows)


def compare(spark_df, sql: str, tables_dir: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as text (empty if equal)."""
    cols, duck = duckdb_rows(sql, tables_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = normalize(spark_df.collect(), spark_df.columns)
    want = normalize(duck, cols)
    extra, missing = got - want, want - got
    if extra or missing:
        problems.append(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                        f"{sum(extra.values())} unexpected, {sum(missing.values())} missing")
        problems += [f"  unexpected {r}" for r in list(extra)[:limit]]
        problems += [f"  missing    {r}" for r in list(missing)[:limit]]
    return problems
