"""Compare a Spark result with DuckDB running the query's reference SQL."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, _dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=_dt.timezone.utc)
        return ("t", v.timestamp())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, name=""):
    """Same columns count, same multiset of rows."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows from Spark, {len(want)} from SQL"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"{name}: first difference at sorted row {i}:\n spark {a}\n sql   {b}"
