"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING_TABLES = ["patients_a", "patients_b", "transactions_a", "transactions_b", "claim_lines", "claim_payments",
                  "cpt_codes", "providers", "departments"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        if math.isinf(f):
            return f
        return round(f, 6) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str, con=None):
    con = con or duck(data_dir)
    rel = con.sql(sql)
    want_cols = rel.columns
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    got = canon_rows(tuple(r) for r in spark_df.collect())
    want = canon_rows(rel.fetchall())
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, "
                             f"{sum((got - want).values())} extra\nmissing e.g. {missing}\nextra e.g. {extra}")
