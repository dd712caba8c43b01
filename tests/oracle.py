"""Compare a Spark result with the same question answered by DuckDB."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return "|".join(str(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def normalize(rows, digits=9, ordered=False):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return out if ordered else sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql, data_dir, digits=9, ordered=False):
    cols, expected = duckdb_rows(sql, data_dir)
    actual = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    a = normalize(actual, digits, ordered)
    e = normalize(expected, digits, ordered)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert x == y, (x, y)
