"""Amended units, repeat offenders and county trends against their SQL."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crashframe import queries
from crashframe.plans import histories, map_store, survival, versions
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("name, sql", [
    ("unit_latest_version", versions.UNIT_LATEST_VERSION_SQL),
    ("unit_history", versions.UNIT_HISTORY_SQL),
    ("survival_after_crash", survival.SURVIVAL_AFTER_CRASH_SQL),
    ("crash_map_windows", map_store.CRASH_MAP_WINDOWS_SQL),
    ("driver_repeat_offenders", histories.DRIVER_REPEAT_OFFENDERS_SQL),
    ("county_crash_trend", histories.COUNTY_CRASH_TREND_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    for table in ("unit_amendments", "driver_ids", "crashes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    assert_same_rows(getattr(queries, name)(spark, data_dir), sql, con)


def test_no_crashes(spark, odd):
    assert histories.county_crash_trend(spark.read.parquet(f"{odd}/crashes.parquet").limit(0)).count() == 0


def test_stored_units_are_amended_in_any_order(spark, odd, tmp_path):
    units, amendments = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("units", "unit_amendments"))
    versions.unit_latest_version(units, amendments, str(tmp_path / "all"))
    stored = spark.read.parquet(str(tmp_path / "all" / "amended"))
    late, early = amendments.where("AMENDMENT_ID % 2 = 0"), amendments.where("AMENDMENT_ID % 2 = 1")
    versions.unit_latest_version(units, late, str(tmp_path / "late"))
    again = versions.amend_units(versions.amend_units(spark.read.parquet(str(tmp_path / "late" / "amended")), early), late)
    assert stored.count() == again.count() and stored.exceptAll(again).isEmpty()
    assert stored.where("AMENDMENT_ID IS NOT NULL").count() == amendments.select("CRASH_ID", "UNIT_NBR").distinct().count()


def test_history_gives_back_any_past_state(spark, odd, tmp_path):
    units, amendments = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("units", "unit_amendments"))
    versions.write_history(versions.unit_history(units, amendments), str(tmp_path / "history"))
    for time in (datetime(2023, 1, 1), datetime(2025, 1, 15, 12), None):
        received = amendments if time is None else amendments.where(F.col("RECEIVED_TIME") <= F.lit(time.isoformat(" ")).cast("timestamp_ntz"))
        want = versions.unit_latest_version(units, received, str(tmp_path / f"as-of-{time and time.year}")).drop("RECEIVED_TIME")
        got = versions.units_as_of(spark, str(tmp_path / "history"), time)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_map_window_reads_few_files(spark, sf001, tmp_path):
    crashes = spark.read.parquet(f"{sf001}/crashes.parquet")
    map_store.write_map_store(crashes, str(tmp_path / "map"), rows_per_file=400)
    window = map_store.county_windows(crashes).limit(1).cache()
    files = len(list((tmp_path / "map" / "crashes").glob("file=*")))
    low_x, high_x, low_y, high_y = window.select("low_x", "high_x", "low_y", "high_y").first()
    want = map_store.located(crashes).where(F.col("X_M").between(low_x, high_x) & F.col("Y_M").between(low_y, high_y))
    assert map_store.read_windows(spark, str(tmp_path / "map"), window).count() == want.count() > 0
    assert files > 20 and 1 <= len(map_store.files_of_windows(spark, str(tmp_path / "map"), window)) <= 5
