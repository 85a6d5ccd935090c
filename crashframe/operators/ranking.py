"""Ranking operators: top-k, rank slices, top value per group.

Ties are always broken by the ranked value itself, ascending with null
first, so every result is deterministic.

Plans: ``orderBy().limit(k)`` becomes ``TakeOrderedAndProject`` (each task
keeps its own k best rows, one small merge), so a top-k never sorts or
shuffles the whole input.  The top value per group is an aggregate of
``min(struct(-count, value))``, which combines map-side like any other
aggregate instead of sorting every group in a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order."""
    return df.orderBy(*order).limit(k)


def top_values(counts: DataFrame, value_cols: Sequence[str], k: int,
               count_col: str = "count") -> DataFrame:
    """The ``k`` rows with the largest count, ties by value ascending, null first."""
    order = [F.col(count_col).desc_nulls_last()] + [_asc(c) for c in value_cols]
    return top_k(counts, order, k)


def top_frequent(df: DataFrame, value_cols: str | Sequence[str], k: int,
                 count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent values (null is a value) with their row counts."""
    cols = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
    return top_values(counts, cols, k, count_col)


def most_frequent(df: DataFrame, value_col: str, count_col: str = "count") -> DataFrame:
    """The single most frequent value and its count; no row for an empty input."""
    return top_frequent(df, value_col, 1, count_col)


def rank_slice(df: DataFrame, order: Sequence[Column], lo: int, hi: int,
               rank_col: str = "row") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` and keep numbers ``lo`` to ``hi``.

    Only the first ``hi`` rows are kept before numbering, so the single
    partition the numbering window needs holds at most ``hi`` rows.
    """
    head = df.orderBy(*order).limit(hi)
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(rank_col) >= lo)


def top_per_group(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                  count_col: str = "count", keep_count: str | None = None) -> DataFrame:
    """For each group, the value with the largest count, ties to the smallest value.

    ``counts`` holds one row per (group, value) with its count.  The result
    has the group columns, the winning value and, if ``keep_count`` names a
    column, the winning count.
    """
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(value_col).alias("v")))
    out = counts.groupBy(*group_cols).agg(best.alias("_best"))
    cols = [F.col(c) for c in group_cols] + [F.col("_best.v").alias(value_col)]
    if keep_count:
        cols.append((-F.col("_best.neg")).alias(keep_count))
    return out.select(*cols)
