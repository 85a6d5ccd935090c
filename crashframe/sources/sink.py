"""Writing results in the supported file formats and reading them back.

Every write replaces earlier output at its path.  CSV output carries a header
line, keeps surrounding spaces, quotes fields holding commas, quotes or line
breaks, and writes null as ``\\N`` so that null stays apart from empty text; text
that itself begins with a backslash gets a second one in front.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashframe.schema import OUTPUT_FORMATS

CSV_NULL = "\\N"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READBACK_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def check_format(fmt: str) -> str:
    """Return the lower-case format name, or raise for an unsupported one."""
    name = (fmt or "").lower()
    if name not in OUTPUT_FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; use one of {', '.join(OUTPUT_FORMATS)}")
    return name


def _marked(field: StructField) -> Column:
    """Text that begins with a backslash gets a second one, so that none reads as null."""
    column = F.col(f"`{field.name}`")
    if field.dataType != StringType():
        return column
    return F.when(column.startswith("\\"), F.concat(F.lit("\\"), column)).otherwise(column).alias(field.name)


def _unmarked(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if field.dataType != StringType():
        return column.cast(field.dataType).alias(field.name)
    return F.when(column.startswith("\\"), F.substr(column, F.lit(2))).otherwise(column).alias(field.name)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` in ``fmt``, replacing what is there."""
    name = check_format(fmt)
    writer = df.write.mode("overwrite").format(name)
    if name == "csv":
        writer = df.select(*[_marked(f) for f in df.schema.fields]).write.mode("overwrite").format(name)
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if name == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(path)


def read_back(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read output written by ``write_table`` with the given column names and types."""
    name = check_format(fmt)
    if name == "csv":
        text = spark.read.options(**CSV_READBACK_OPTIONS).csv(path)
        return text.select(*[_unmarked(f) for f in schema.fields])
    if name == "json":
        return spark.read.schema(schema).json(path)
    df = spark.read.format(name).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def same_bag(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows with the same multiplicities.

    Both differences are distributed ``EXCEPT ALL`` plans; only whether they
    are empty reaches the Spark driver.
    """
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def round_trip_report(df: DataFrame, out_root: str,
                      formats: Iterable[str] = OUTPUT_FORMATS) -> DataFrame:
    """Write ``df`` in each format below ``out_root``, read it back and compare.

    Returns one row per format: format, rows_written, rows_read, same_rows.
    """
    spark = df.sparkSession
    written = df.count()
    results = []
    for fmt in formats:
        path = f"{out_root.rstrip('/')}/{fmt}"
        write_table(df, path, fmt)
        back = read_back(spark, path, fmt, df.schema)
        results.append((fmt, written, back.count(), same_bag(df, back)))
    return spark.createDataFrame(
        results, "format string, rows_written bigint, rows_read bigint, same_rows boolean")
