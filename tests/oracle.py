"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("access_grants", "ar_invoices", "change_log", "risk_register", "raw_exports", "reviewer_responses")


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.quantize(Decimal("0.01"))) if v == v.quantize(Decimal("0.01")) else str(v))
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(df, sql: str, folder: str) -> None:
    cols, rows = duck_rows(sql, folder)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} vs {sum(want.values())} rows; "
                             f"only in Spark: {extra}; only in DuckDB: {missing}")
