"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = [
    "txn_lines",
    "store_details",
    "product_catalog",
    "institutions",
    "enrollment_stats",
    "directory_responses",
    "company_docs",
    "lookup_requests",
]


def duck(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("n", "nan")
        return ("n", repr(float(v)) if isinstance(v, float) else str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if v is None:
        return ("", "")
    return ("s", str(v))


def _spark_value(v):
    from pyspark.sql import Row

    if isinstance(v, Row):
        return v.asDict(recursive=True)
    return v


def rows_of_spark(df):
    return [tuple(norm(_spark_value(x)) for x in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    names, rows = duck(folder, sql)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = rows_of_spark(df)
    want = [tuple(norm(x) for x in r) for r in rows]
    if not ordered:
        got, want = sorted(got), sorted(want)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; spark only {extra}; duckdb only {missing}")
