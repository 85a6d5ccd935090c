"""Binding delivered columns to the known crash schema by name."""

from __future__ import annotations

import datetime

from crashframe.sources.tables import bind_by_name


def test_text_columns_are_converted_by_name(spark):
    # columns out of order, one unknown column, placeholders in numeric columns
    df = spark.createDataFrame(
        [("NA", "7", "x", "2", "2025-06-24 20:08:00"), ("3", " 8 ", None, "oops", None)],
        "DEATH_CNT string, CRASH_ID string, EXTRA string, UNIT_NBR string, PRSN_DEATH_TIME string")
    bound = bind_by_name(df, "persons")
    assert bound.columns == ["DEATH_CNT", "CRASH_ID", "EXTRA", "UNIT_NBR", "PRSN_DEATH_TIME"]
    types = dict(bound.dtypes)
    assert (types["DEATH_CNT"], types["CRASH_ID"], types["UNIT_NBR"]) == ("int", "bigint", "int")
    assert types["PRSN_DEATH_TIME"] == "timestamp_ntz" and types["EXTRA"] == "string"
    got = [tuple(r) for r in bound.orderBy("CRASH_ID").collect()]
    assert got == [(None, 7, "x", 2, datetime.datetime(2025, 6, 24, 20, 8)),
                   (3, 8, None, None, None)]


def test_typed_columns_pass_through(spark, sf0001):
    units = spark.read.parquet(f"{sf0001}/units.parquet")
    bound = bind_by_name(units, "units")
    assert bound.dtypes == units.dtypes
    persons = spark.read.parquet(f"{sf0001}/persons.parquet")
    assert dict(bind_by_name(persons, "persons").dtypes)["PRSN_DEATH_TIME"] == "timestamp_ntz"


def test_schema_is_rediscovered_when_files_change(spark, tmp_path):
    from crashframe.sources.tables import read_table

    path = str(tmp_path / "damages")
    spark.createDataFrame([(1, "NONE")], "CRASH_ID bigint, DAMAGED_PROPERTY string").write.parquet(path)
    assert read_table(spark, path, "damages").columns == ["CRASH_ID", "DAMAGED_PROPERTY"]
    (spark.createDataFrame([(2, "FENCE", "x")], "CRASH_ID bigint, DAMAGED_PROPERTY string, NOTE string")
     .write.mode("overwrite").parquet(path))
    again = read_table(spark, path, "damages")
    assert again.columns == ["CRASH_ID", "DAMAGED_PROPERTY", "NOTE"]
    assert [tuple(r) for r in again.collect()] == [(2, "FENCE", "x")]


def test_glob_paths_are_read(spark, sf0001):
    from crashframe.sources.tables import read_table

    df = read_table(spark, f"{sf0001}/units.parq*", "units")
    assert df.count() == spark.read.parquet(f"{sf0001}/units.parquet").count()
