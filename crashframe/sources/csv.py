"""Reading crash extracts delivered as header CSV files.

Columns are bound by the header names, never by position, and no pass over
the data guesses types: every field is read as text and the known numeric
columns are converted by name afterwards.  Surrounding spaces, leading zeros
and the text NA are kept; an empty field is null; quoted fields may hold
commas and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.schema import COLUMN_TYPES
from crashframe.sources.tables import bind_by_name, require_columns

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_crash_csv(spark: SparkSession, path: str, table: str = "units",
                   multi_line: bool = False) -> DataFrame:
    """Read one crash table from header CSV file(s) at ``path``.

    Every known column of ``table`` must appear in the header; a missing one
    raises ``MissingColumnsError`` naming it.  Known columns come first in
    their usual order with their usual types; extra columns follow as text.
    ``multi_line`` allows quoted line breaks, at the cost of reading each file
    in one task.
    """
    raw = (spark.read.options(**CSV_READ_OPTIONS)
           .option("multiLine", "true" if multi_line else "false").csv(path))
    known = list(COLUMN_TYPES[table])
    require_columns(raw, table, known)
    extra = [c for c in raw.columns if c not in COLUMN_TYPES[table]]
    return bind_by_name(raw.select(*[F.col(c) for c in known + extra]), table)
