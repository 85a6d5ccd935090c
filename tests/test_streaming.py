"""The streaming jobs, stopped and restarted, against the same questions over complete tables."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from crashframe.plans.analyses import STANDARD_ANALYSES
from crashframe.sources.sink import same_bag
from crashframe.sources.tables import load_crash_tables
from crashframe.streaming import persons as sp
from crashframe.streaming import versions as sv
from tests.builders import schema_ddl


@pytest.fixture
def arrivals(spark, sf0001, tmp_path):
    """Function of a table: its folder of arriving files, and a list of calls that each deliver some."""
    def cut(table: str, files: int = 4, first: int = 1):
        staged, source = str(tmp_path / f"staged-{table}"), str(tmp_path / f"source-{table}")
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(files, F.rand(3)).write.parquet(staged)
        names = sorted(glob.glob(f"{staged}/part-*.parquet"))
        os.makedirs(source)
        return source, [lambda part=part: [shutil.copy(f, source) for f in part] for part in (names[:first], names[first:], [])]
    return cut


def test_deaths_stream_counts_late_rows_after_restarts(spark, sf0001, arrivals, tmp_path):
    source, deliveries = arrivals("persons")
    for deliver in deliveries:
        deliver()
        sp.stream_deaths_per_day(spark, source, str(tmp_path / "store"), str(tmp_path / "ck"))
    persons = spark.read.parquet(f"{sf0001}/persons.parquet").where("PRSN_DEATH_TIME IS NOT NULL")
    firsts = persons.groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR").agg(F.min("PRSN_DEATH_TIME").alias("t"))
    want = firsts.groupBy(F.to_date("t").alias("day")).agg(F.count(F.lit(1)).alias("deaths"))
    assert same_bag(sp.deaths_per_day(spark, str(tmp_path / "store")), want)


def test_newest_versions_follow_files_and_rows(spark, tmp_path):
    source, store = tmp_path / "source", str(tmp_path / "store")
    source.mkdir()

    def deliver(number: int, versions: int) -> None:
        """A file with ``versions`` rows for unit 1 and one for a unit of its own; the last row is the newest."""
        ids = F.when(F.col("id") == versions, number + 10).otherwise(1)
        rows = spark.range(versions + 1, numPartitions=1).select(
            ids.cast("long").alias("CRASH_ID"), F.lit(1).alias("UNIT_NBR"), F.concat(F.lit(f"{number}-"), "id").alias("VIN"))
        empty = spark.createDataFrame([], schema_ddl("units"))
        empty.unionByName(rows, allowMissingColumns=True).coalesce(1).write.parquet(str(tmp_path / f"d{number}"))
        [name] = [f for f in glob.glob(f"{tmp_path}/d{number}/part-*.parquet") if os.path.getsize(f)]
        target = source / f"{9 - number}.parquet"  # names run against the order of time
        shutil.copy(name, target)
        os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))

    def newest() -> dict:
        return {r.CRASH_ID: r.VIN for r in sv.latest_units(spark, store).collect()}

    deliver(1, 3)
    deliver(2, 5000)  # read first, as larger files are, but newer
    sv.stream_unit_latest_version(spark, str(source), store, str(tmp_path / "ck"))
    assert newest() == {1: "2-4999", 11: "1-3", 12: "2-5000"}
    deliver(3, 2)
    sv.stream_unit_latest_version(spark, str(source), store, str(tmp_path / "ck"))
    want = {1: "3-1", 11: "1-3", 12: "2-5000", 13: "3-2"}
    assert newest() == want
    sv.stream_unit_latest_version(spark, str(source), store, str(tmp_path / "ck2"), max_files_per_trigger=1)
    assert newest() == want
