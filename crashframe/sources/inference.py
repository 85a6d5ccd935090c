"""Reading CSV files of unknown layout: with or without a header line, types found from the values.

Types are found from every field of the files in one aggregation; only the
resulting type per column reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.sources.csv import CSV_READ_OPTIONS

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# Types from narrow to wide; each has one bit in the mask of a value it cannot hold.
TYPES = ("int", "bigint", "double", "timestamp")


def _unfit(value: Column) -> Column:
    """Bits of the types that a text cannot be read as; most texts are told by their first character or length."""
    digits = F.when(value.rlike(INTEGER), F.regexp_replace(value, r"^([+-]?)0+(?=[0-9])", "$1"))
    number = F.when(F.length(digits) <= 20, digits).cast("decimal(20,0)")
    return (F.when(~F.substring(value, 1, 1).between("+", "9"), F.lit(0b1111))
            .when((F.length(value) < 10) & value.rlike(INTEGER), F.lit(0b1000))
            .when(number.between(-(2**31), 2**31 - 1), F.lit(0b1000))
            .when(number.between(-(2**63), 2**63 - 1), F.lit(0b1001))
            .when(value.rlike(DECIMAL), F.lit(0b1011))
            .when(value.rlike(MOMENT) & value.try_cast("timestamp_ntz").isNotNull(), F.lit(0b0111))
            .when(value.isNotNull(), F.lit(0b1111)))


def column_types(text: DataFrame) -> DataFrame:
    """Position, name, type and empty fields of every column of a frame of texts.

    The type is the first of int, bigint, double and timestamp that fits all
    filled fields, else string; a column without values is string.
    """
    measures, described = [], []
    for i, name in enumerate(text.columns):
        column = F.col(f"`{name.replace('`', '``')}`")
        value = F.when(column != "", column)
        measures += [F.bit_or(_unfit(value)).alias(f"_unfit{i}"), F.count_if(value.isNull()).alias(f"_empty{i}")]
        found = F.when(F.col(f"_unfit{i}").isNull(), F.lit("string"))
        for bit, kind in enumerate(TYPES):
            found = found.when(F.col(f"_unfit{i}").bitwiseAND(1 << bit) == 0, F.lit(kind))
        described.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                                  found.otherwise(F.lit("string")).alias("column_type"), F.col(f"_empty{i}").alias("null_rows")))
    return text.agg(*measures).select(F.inline(F.array(*described)))


def read_csv(spark: SparkSession, path: str, header: bool = True, infer_types: bool = True,
             multi_line: bool = False) -> DataFrame:
    """Read CSV files; without a header line columns are named ``_c0``, ``_c1`` and so on.

    With ``infer_types`` off every column is text.  Times are wall-clock times.
    ``multi_line`` allows quoted line breaks, at the cost of one task a file.
    """
    options = {**CSV_READ_OPTIONS, "header": str(header).lower(), "multiLine": str(multi_line).lower()}
    text = spark.read.options(**options).csv(path)
    if not infer_types:
        return text
    columns = []
    for found in column_types(text).orderBy("position").collect():
        column = F.col(f"`{found.column_name.replace('`', '``')}`")
        kind = "timestamp_ntz" if found.column_type == "timestamp" else found.column_type
        columns.append(column if kind == "string" else F.when(column != "", column).cast(kind).alias(found.column_name))
    return text.select(*columns)
