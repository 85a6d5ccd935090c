"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from crashframe.schema import TABLE_NAMES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows of a pandas frame as comparable tuples, sorted, nulls normalised."""
    out = [tuple(_value(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_df, sql: str, con) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)
