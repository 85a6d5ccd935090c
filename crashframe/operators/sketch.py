"""Salted HyperLogLog++ distinct counts.

A group's distinct values are split into ``salts`` disjoint parts by an
independent hash of the value, each part gets its own HyperLogLog++ sketch,
and the part estimates are summed.  The parts' errors are independent, so
the relative standard deviation of the sum is ``rsd / sqrt(salts)`` while
each sketch stays small (a 2% sketch has 4096 registers; a 0.5% one needs
65536, which makes the aggregation buffer very wide).  Salting also spreads
a group holding a large share of the rows over ``salts`` aggregation keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group_cols: Sequence[str], value: Column,
                              rsd: float = 0.02, salts: int = 16,
                              name: str = "approx_distinct") -> DataFrame:
    """Estimated number of distinct non-null ``value`` per group (a bigint)."""
    salted = df.select(*group_cols, value.alias("_v")).where(F.col("_v").isNotNull())
    salted = salted.withColumn("_salt", F.pmod(F.hash("_v"), F.lit(salts)))
    parts = salted.groupBy(*group_cols, "_salt").agg(F.approx_count_distinct("_v", rsd).alias("_n"))
    return parts.groupBy(*group_cols).agg(F.sum("_n").cast("bigint").alias(name))
