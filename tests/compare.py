"""Order-free comparison of query results, with float tolerance."""

import datetime as dt
import math

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
        return ("4ts", ts.isoformat())
    if isinstance(v, dt.date):
        return ("5date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("6bin", bytes(v))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return ("7list", tuple(_norm(x) for x in seq))
    return ("8str", str(v))


def _close(a, b, rel):
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "7list":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def _round_key(t, digits=6):
    if t[0] == "2num" and not math.isinf(t[1]):
        return ("2num", round(t[1], digits))
    return t


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(actual, expected, columns, rel=1e-9):
    """Compare two bags of rows (lists of dicts) regardless of order."""
    a = sorted(rows_of(actual, columns), key=lambda r: tuple(_round_key(x) for x in r))
    e = sorted(rows_of(expected, columns), key=lambda r: tuple(_round_key(x) for x in r))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n  got      {x}\n  expected {y}")


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duckdb_rows(sql, data_dir, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return [dict(zip(columns, row)) for row in cur.fetchall()], columns
