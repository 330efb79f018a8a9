"""Compare a Spark result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd

UNFIXED = {"ingestion_date", "created_date", "updated_date"}


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, str)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, ignore=()) -> list[tuple]:
    cols = [c for c in df.columns if c not in ignore]
    out = [tuple(_norm(v) for v in r) for r in df[cols].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def smallest_with_rows(data_dir: str, sql: str) -> str:
    """The smallest of the test tables on which the reference query returns rows."""
    folders = [os.path.join(data_dir, name) for name in ("sf0.001", "odd", "sf0.01", "sf0.1")]
    return next(f for f in folders if duck(f, f"SELECT 1 FROM ({sql}) LIMIT 1").size)


def assert_same(spark_df, root: str, sql: str, ignore=UNFIXED, ordered_by: str | None = None):
    """Same columns, same multiset of rows (unfixed audit columns ignored)."""
    got = spark_df.toPandas()
    want = duck(root, sql)
    assert len(want), "nothing to compare with"
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, ignore), rows(want, ignore)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    assert g == w, next(((a, b) for a, b in zip(g, w) if a != b), None)
    if ordered_by:
        values = [v for v in got[ordered_by].tolist()]
        assert values == sorted(values, reverse=True), f"not ordered by {ordered_by} descending"
    return got
