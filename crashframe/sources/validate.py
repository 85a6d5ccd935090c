"""Checking that the delivered tables carry every column the analyses read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.schema import REQUIRED_COLUMNS
from crashframe.sources.tables import CrashTables, MissingColumnsError


def missing_columns(t: CrashTables,
                    required: Mapping[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> dict[str, list[str]]:
    """Required columns absent from each table (only the schemas are read)."""
    out = {}
    for table, cols in required.items():
        have = set(t.raw(table).columns)
        gone = [c for c in cols if c not in have]
        if gone:
            out[table] = gone
    return out


def check_required_columns(t: CrashTables,
                           required: Mapping[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> None:
    """Raise ``MissingColumnsError`` naming every missing required column."""
    gone = missing_columns(t, required)
    if gone:
        detail = "; ".join(f"{table}: {', '.join(cols)}" for table, cols in gone.items())
        raise MissingColumnsError(f"required column(s) missing - {detail}")


def validate_crash_inputs(t: CrashTables,
                          required: Mapping[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: whether it is present and how many rows are null.

    Rows are counted as delivered, in one scan per table; a text that is no
    number is not null, also in a numeric column.
    """
    parts = []
    for table, cols in required.items():
        df = t.delivered(table)
        present = [c for c in cols if c in df.columns]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                          for i, c in enumerate(cols) if c in present] or [F.lit(0).alias("_none")])
        items = []
        for i, c in enumerate(cols):
            nulls = F.col(f"_n{i}") if c in present else F.lit(None).cast("bigint")
            items.append(F.struct(F.lit(c).alias("column_name"),
                                  F.lit(c in present).alias("present"),
                                  nulls.alias("null_rows")))
        parts.append(counts.select(F.explode(F.array(*items)).alias("_c"))
                     .select(F.lit(table).alias("table_name"), "_c.column_name", "_c.present",
                             "_c.null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALIDATE_CRASH_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, true AS present, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_rows FROM {table}"
    for table, cols in REQUIRED_COLUMNS.items() for c in cols)
