"""Keeping the newest version of each unit when amended reports repeat it.

Amended unit rows are delivered after the rows they correct.  Each row gets
a delivery sequence number and, per (CRASH_ID, UNIT_NBR), the row with the
highest number wins: an upsert by crash and unit number.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.schema import COLUMN_TYPES, UNIT_KEY

K = list(UNIT_KEY)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the whole row with the largest ``order_col`` (that column dropped).

    It is the row that none follows.  Rows are sorted after they are dealt out by
    key; an aggregate would sort whole files of them in one task's memory first.
    """
    following = F.lead(F.lit(True)).over(Window.partitionBy(*keys).orderBy(order_col))
    return df.withColumn("_followed", following).where(F.col("_followed").isNull()).drop("_followed", order_col)


def newest_units(versions: DataFrame) -> DataFrame:
    """One row per unit of ``versions``, which has all unit columns, RECEIVED_TIME and AMENDMENT_ID.

    The latest amendment wins, ties going to the largest AMENDMENT_ID.  Rows
    of the first extract have neither value and give way to any amendment;
    among themselves the largest TOT_INJRY_CNT wins, then the largest value in
    each other column, null being smallest.
    """
    columns = list(COLUMN_TYPES["units"])
    order = ["AMENDMENT_ID", "TOT_INJRY_CNT", *[c for c in columns if c not in (*K, "TOT_INJRY_CNT")]]
    best = F.max(F.struct(F.col("AMENDMENT_ID").isNotNull().alias("_amended"), "RECEIVED_TIME", *order)).alias("_row")
    picked = versions.groupBy(*K).agg(best)
    return picked.select(*[c if c in K else F.col(f"_row.{c}").alias(c) for c in columns],
                         F.col("_row.RECEIVED_TIME").alias("RECEIVED_TIME"), F.col("_row.AMENDMENT_ID").alias("AMENDMENT_ID"))


def amend_units(stored: DataFrame, amendments: DataFrame) -> DataFrame:
    """The stored newest versions with ``amendments`` applied, in whatever order they arrive.

    An amendment older than the stored version changes nothing, and neither
    does one that was applied before.
    """
    return newest_units(stored.unionByName(amendments.select(*stored.columns)))


def unit_latest_version(units: DataFrame, amendments: DataFrame, store_path: str) -> DataFrame:
    """Newest version of every unit, as stored below ``store_path``.

    The first extract is stored and then amended.  The amended table goes to a
    folder of its own, so a stopped run leaves no half-amended table.
    """
    _first_versions(units, amendments).write.parquet(f"{store_path}/first")
    stored = units.sparkSession.read.parquet(f"{store_path}/first")
    amend_units(stored, amendments).write.parquet(f"{store_path}/amended")
    return units.sparkSession.read.parquet(f"{store_path}/amended").drop("AMENDMENT_ID")


def _first_versions(units: DataFrame, amendments: DataFrame) -> DataFrame:
    """One row per unit of the first extract, in the form that ``newest_units`` takes."""
    return newest_units(units.select(
        *COLUMN_TYPES["units"], F.lit(None).cast(amendments.schema["RECEIVED_TIME"].dataType).alias("RECEIVED_TIME"),
        F.lit(None).cast("bigint").alias("AMENDMENT_ID")))


def unit_history(units: DataFrame, amendments: DataFrame) -> DataFrame:
    """Every version of each unit, with the span of time in which it was the newest known.

    ``valid_from`` is null for a version of the first extract, and ``valid_to``
    for the newest one.  Of amendments received at the same time only the one
    with the largest AMENDMENT_ID counts.
    """
    columns = list(COLUMN_TYPES["units"])
    row = F.struct(*columns)
    amended = (amendments.groupBy(*K, "RECEIVED_TIME").agg(F.max_by(row, "AMENDMENT_ID").alias("_row"))
               .select("_row.*", F.col("RECEIVED_TIME").alias("valid_from")))
    first = _first_versions(units, amendments).select(*columns, F.col("RECEIVED_TIME").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy(*K).orderBy(F.asc_nulls_first("valid_from")))
    return first.unionByName(amended).withColumn("valid_to", following)


def write_history(history: DataFrame, path: str) -> None:
    """Store a history with the newest versions apart, so that reading these skips all older ones."""
    history.withColumn("newest", F.col("valid_to").isNull().cast("int")).write.partitionBy("newest").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("newest")


def units_as_of(spark: SparkSession, path: str, time: datetime | None = None) -> DataFrame:
    """The units as they were known at ``time`` (UTC), or as they are known now, from a stored history."""
    stored = spark.read.parquet(path)
    if time is None:
        known = F.col("newest") == 1
    else:
        at = F.lit(time.isoformat(" ")).cast(stored.schema["valid_from"].dataType)
        known = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return stored.where(known).select(*COLUMN_TYPES["units"])


_UNIT_COLUMNS = list(COLUMN_TYPES["units"])

UNIT_LATEST_VERSION_SQL = f"""
WITH versions AS (
  SELECT {", ".join(_UNIT_COLUMNS)}, RECEIVED_TIME, AMENDMENT_ID FROM unit_amendments
  UNION ALL SELECT {", ".join(_UNIT_COLUMNS)}, NULL, NULL FROM units)
SELECT {", ".join(_UNIT_COLUMNS)}, RECEIVED_TIME FROM versions
QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY RECEIVED_TIME DESC NULLS LAST,
  AMENDMENT_ID DESC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST,
  {", ".join(f"{c} DESC NULLS LAST" for c in _UNIT_COLUMNS)}) = 1
"""

UNIT_HISTORY_SQL = f"""
WITH a AS (SELECT {", ".join(_UNIT_COLUMNS)}, RECEIVED_TIME AS valid_from FROM unit_amendments
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, RECEIVED_TIME ORDER BY AMENDMENT_ID DESC) = 1),
u AS (SELECT {", ".join(_UNIT_COLUMNS)}, CAST(NULL AS TIMESTAMP) AS valid_from FROM units
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY TOT_INJRY_CNT DESC NULLS LAST,
    {", ".join(f"{c} DESC NULLS LAST" for c in _UNIT_COLUMNS)}) = 1)
SELECT *, lead(valid_from) OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY valid_from NULLS FIRST) AS valid_to
FROM (FROM a UNION ALL FROM u)
"""
