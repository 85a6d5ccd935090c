"""Newest unit versions kept current while amended reports arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.plans.versions import latest_per_key
from crashframe.schema import UNIT_KEY
from crashframe.streaming.common import append_stream, appended_rows, file_stream

K = list(UNIT_KEY)
ORDER = "_delivery_order"
# Later files win, and within a file later rows.
ORDERED_BY = {"_file_time": "file_modification_time", "_file": "file_path", "_row": "row_index"}


def stream_unit_latest_version(spark: SparkSession, source: str, store: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None):
    """Store arriving unit rows with their delivery order; read the newest per unit.

    A row's order is the time and name of its file, then its place in the file,
    whatever batch brings it.  A micro-batch costs in proportion to its rows; the
    newest version per unit is chosen when the table is read (``latest_units``).
    """
    units = file_stream(spark, source, "units", max_files_per_trigger=max_files_per_trigger, file_columns=ORDERED_BY)
    ordered = units.withColumn(ORDER, F.struct(*ORDERED_BY)).drop(*ORDERED_BY)
    return append_stream(ordered, store, checkpoint, "unit_latest_version", available_now)


def latest_units(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest stored row of every unit, all unit columns (None before any batch)."""
    rows = appended_rows(spark, store)
    return None if rows is None else latest_per_key(rows, K, ORDER)
