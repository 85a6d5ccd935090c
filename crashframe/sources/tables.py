"""Loading the six crash tables and sharing their deduplicated rows.

A delivery holds exact repeated rows, so most analyses work on the distinct
rows of a table.  ``CrashTables`` hands each analysis either the table as
delivered (``raw``) when repeats cannot change its answer, or its distinct
rows (``distinct``).  Filters written after ``distinct`` are pushed below the
de-duplicating aggregate by Catalyst, so only the qualifying rows are
shuffled.  A batch run de-duplicates each table once, writes the result to
the shared checkpoint folder and hands every analysis those stored tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashframe.operators.keyed import distinct_of_few_repeats, row_hashes
from crashframe.schema import COLUMN_TYPES, TABLE_NAMES
from crashframe.session import path_signature


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs; the message names them."""


def table_paths(data_dir: str, names: Iterable[str] = TABLE_NAMES,
                fmt: str = "parquet") -> dict[str, str]:
    """Conventional location of each table below ``data_dir``."""
    return {name: f"{data_dir.rstrip('/')}/{name}.{fmt}" for name in names}


def bind_by_name(df: DataFrame, table: str) -> DataFrame:
    """Give the known columns of ``table`` their types, matching by name.

    Columns keep the order of the delivery and unknown columns are kept as
    they are.  Text in a numeric column that is not a number becomes null
    instead of failing the job.  Times given as text are UTC wall-clock times
    (``timestamp_ntz``); a column that already holds instants is kept.
    """
    types = COLUMN_TYPES.get(table, {})
    out = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        want = types.get(field.name)
        have = field.dataType.simpleString()
        timestamps = {"timestamp", "timestamp_ntz"}
        if want is None or have == want or (want in timestamps and have in timestamps):
            out.append(column)
        elif have == "string":
            out.append(column.try_cast(want).alias(field.name))
        else:
            out.append(column.cast(want).alias(field.name))
    return df.select(*out)


# Schemas already discovered, by (format, path, modification time, bytes).
_SCHEMAS: dict[tuple[str, str, int, int], StructType] = {}


def _discovered_schema(spark: SparkSession, path: str, fmt: str) -> StructType:
    """The file schema at ``path``, discovered once per version of its files.

    Discovering a Parquet schema runs a small Spark job; the files' own
    schema is kept (unknown columns included) and reused until the files'
    modification time or size changes.
    """
    try:
        key = (fmt, path, *path_signature(spark, path))
    except Py4JJavaError:
        # a glob or otherwise unlisted path: discover the schema every time
        return spark.read.format(fmt).load(path).schema
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.format(fmt).load(path).schema
    return _SCHEMAS[key]


def read_delivered(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read a table in any file format with the types of its files.

    CSV extracts are read by their header line with every field as text (no
    pass over the data to guess types).  ``multi_line`` allows line breaks in
    quoted fields, at the cost of one task a file.
    """
    if fmt == "csv":
        from crashframe.sources.csv import CSV_READ_OPTIONS

        return spark.read.options(**CSV_READ_OPTIONS, multiLine=str(multi_line).lower()).csv(path)
    return spark.read.format(fmt).schema(_discovered_schema(spark, path, fmt)).load(path)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               multi_line: bool = False) -> DataFrame:
    """Read one crash table and bind its known columns by name.

    Known numeric columns given as text are converted; the text NA stays text.
    """
    return bind_by_name(read_delivered(spark, path, fmt, multi_line), table)


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` naming every required column that is absent."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"table {table} lacks column(s): {', '.join(missing)}")


class CrashTables:
    """The crash tables of one run, read lazily and shared by the analyses.

    ``deduplicated`` says whether the frames already hold distinct rows, as
    after ``store_distinct``; then ``distinct`` adds no second shuffle.
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, *,
                 spark: SparkSession | None = None, paths: Mapping[str, str] | None = None,
                 fmt: str = "parquet", deduplicated: bool = False):
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._spark = spark
        self._paths = dict(paths or {})
        self._fmt = fmt
        self.deduplicated = deduplicated

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys([*self._frames, *self._paths]))

    def raw(self, name: str) -> DataFrame:
        """The table as delivered (or as stored, when already deduplicated)."""
        if name not in self._frames:
            if name not in self._paths or self._spark is None:
                raise KeyError(f"no table named {name}")
            self._frames[name] = read_table(self._spark, self._paths[name], name, self._fmt)
        return self._frames[name]

    def delivered(self, name: str) -> DataFrame:
        """The table with the types of its files, before texts are converted to numbers."""
        if name in self._paths and self._spark is not None:
            return read_delivered(self._spark, self._paths[name], self._fmt)
        return self.raw(name)

    def distinct(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Each distinct row of the table once; nulls compare equal.

        Spark plans this as a partial aggregate inside each scan task, a
        shuffle hashed on all columns, and a final aggregate.  The partial
        step matters: if a single row were repeated in a third of the table,
        each task would collapse its copies before the shuffle instead of
        sending them all to one task.  Filters written after ``distinct``
        still reach the scan.

        ``columns`` names those that a job needs.  The others are then not sent
        along, only two hashes that tell the rows apart.
        """
        df = self.raw(name)
        if columns is None:
            return df if self.deduplicated else df.distinct()
        return df.select(*columns) if self.deduplicated else df.select(*columns, *row_hashes(df)).distinct().select(*columns)


def load_crash_tables(spark: SparkSession, data_dir: str | None = None, *,
                      paths: Mapping[str, str] | None = None,
                      fmt: str = "parquet") -> CrashTables:
    """Bind the crash tables found in ``data_dir`` (or at explicit ``paths``).

    Nothing is read until a job uses a table; then only the columns and row
    groups that job needs are scanned.
    """
    if paths is None:
        if data_dir is None:
            raise ValueError("give data_dir or paths")
        paths = table_paths(data_dir, fmt=fmt)
    return CrashTables(spark=spark, paths=paths, fmt=fmt)


#: Tables with more columns are wide: whole rows are sent only where some may be repeated.
NARROW_COLUMNS = 8


def store_distinct(tables: CrashTables, out_dir: str,
                   names: Iterable[str] = TABLE_NAMES, workers: int = 4) -> CrashTables:
    """De-duplicate each table once, store it as Parquet and read it back.

    The stored copy cuts the lineage (a lost executor re-reads files instead
    of repeating the shuffle) and lets every later analysis prune columns and
    push filters into the scan.  The tables are written as concurrent jobs.
    """
    from crashframe.sources.concurrency import run_concurrently

    names = list(names)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in names}

    def write(name: str):
        def run() -> DataFrame:
            wide = not tables.deduplicated and len(tables.raw(name).columns) > NARROW_COLUMNS
            df = distinct_of_few_repeats(tables.raw(name)) if wide else tables.distinct(name)
            df.write.mode("overwrite").parquet(paths[name])
            return df.sparkSession.read.parquet(paths[name])
        return run

    stored = run_concurrently([write(n) for n in names], workers)
    return CrashTables(dict(zip(names, stored)), deduplicated=True)
