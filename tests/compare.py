"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "sales_raw", "csv_drops", "zip_drops", "customer_master", "product_master",
    "order_master", "order_deletions",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        # Doubles must match exactly: both sides form exact decimal sums and
        # then apply the same double operations.
        if math.isnan(v):
            return "nan"
        return repr(v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def as_multiset(rows, cols=None, idx=None) -> Counter:
    out = Counter()
    for r in rows:
        vals = tuple(r[i] for i in idx) if idx is not None else tuple(r)
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def assert_same(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    cols, drows = duckdb_rows(folder, sql)
    scols = [c for c in spark_df.columns if c not in ignore]
    assert [c for c in cols if c not in ignore] == scols, (cols, scols)
    srows = spark_df.select(*scols).collect()
    didx = [cols.index(c) for c in scols]
    a, b = as_multiset(srows), as_multiset(drows, idx=didx)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
