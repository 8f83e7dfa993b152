"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalised_rows(records) -> list[tuple]:
    return sorted((tuple(_normalise(v) for v in rec) for rec in records), key=_sort_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = normalised_rows(tuple(r) for r in spark_df.collect())
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    want = normalised_rows(cur.fetchall())
    if ref_cols != cols:
        return False, f"columns differ: spark {cols} vs reference {ref_cols}"
    if got == want:
        return True, f"{len(got)} rows equal"
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:5]
    extra = [r for r in got if r not in want_set][:5]
    return False, f"spark {len(got)} rows vs reference {len(want)}; missing {missing}; extra {extra}"
