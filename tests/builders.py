"""Small crash tables built row by row for unit tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from crashframe.schema import COLUMN_TYPES, TABLE_NAMES
from crashframe.sources.tables import CrashTables


def schema_ddl(table: str) -> str:
    types = COLUMN_TYPES[table]
    return ", ".join(f"{c} {t}" for c, t in types.items())


def tables(spark: SparkSession, **rows: list[dict]) -> CrashTables:
    """CrashTables from lists of partial rows; unnamed columns are null."""
    frames = {}
    for name in TABLE_NAMES:
        cols = list(COLUMN_TYPES[name])
        data = [tuple(r.get(c) for c in cols) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema_ddl(name))
    return CrashTables(frames)


def one(df) -> tuple:
    """The single row of ``df`` as a tuple."""
    got = [tuple(r) for r in df.collect()]
    assert len(got) == 1, got
    return got[0]


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
