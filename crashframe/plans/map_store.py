"""Crashes stored for maps: what lies close together lies in the same file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTY = ["STATE_ID", "CNTY_ID"]
ROWS_PER_FILE = 1_000_000
#: Side of the tiles by which files are found.
TILE_M = 5000


def _spread(bits: Column) -> Column:
    """The lowest 32 bits of a number, moved to every other place."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
                        (1, 0x5555555555555555)):
        bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
    return bits


def curve_place(x: Column, y: Column) -> Column:
    """Place on the Z-order curve, which visits neighbouring points mostly one after another."""
    right, up = (_spread(F.shiftright(c.cast("long") + 2**31, 1)) for c in (x, y))
    return right.bitwiseOR(F.shiftleft(up, 1))


def _tiles(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / TILE_M), F.floor(high / TILE_M)))


def located(crashes: DataFrame) -> DataFrame:
    """Crashes with a place on the map; zero for both coordinates is a placeholder."""
    return crashes.where(F.col("X_M").isNotNull() & F.col("Y_M").isNotNull() & ((F.col("X_M") != 0) | (F.col("Y_M") != 0)))


def write_map_store(crashes: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store all located crashes in files along the curve, with an index from map tiles to files.

    A busy site whose crashes would fill several files is divided by CRASH_ID.
    """
    rows = located(crashes)
    files = max(1, -(-rows.count() // rows_per_file))
    ranges = rows.withColumn("_place", curve_place(F.col("X_M"), F.col("Y_M"))).repartitionByRange(files, "_place", "CRASH_ID")
    ranges.withColumn("file", F.spark_partition_id()).drop("_place").write.partitionBy("file").parquet(f"{path}/crashes")
    stored = rows.sparkSession.read.parquet(f"{path}/crashes")
    (stored.select("file", F.floor(F.col("X_M") / TILE_M).alias("tile_x"), F.floor(F.col("Y_M") / TILE_M).alias("tile_y")).distinct()
     .write.parquet(f"{path}/index"))


def _tiled(windows: DataFrame) -> DataFrame:
    return (windows.withColumn("tile_x", _tiles(F.col("low_x"), F.col("high_x")))
            .withColumn("tile_y", _tiles(F.col("low_y"), F.col("high_y"))))


def files_of_windows(spark: SparkSession, path: str, windows: DataFrame) -> list[int]:
    """Numbers of the stored files that have crashes in the tiles of any window, as the index tells."""
    touched = _tiled(windows).join(spark.read.parquet(f"{path}/index"), ["tile_x", "tile_y"]).select("file").distinct()
    return sorted(row["file"] for row in touched.toLocalIterator())


def read_windows(spark: SparkSession, path: str, windows: DataFrame) -> DataFrame:
    """The stored crashes inside each window (``window_id``, ``low_x``, ``high_x``, ``low_y``, ``high_y``, edges included).

    Only the files that the windows touch are read.
    """
    stored = spark.read.parquet(f"{path}/crashes").where(F.col("file").isin(files_of_windows(spark, path, windows)))
    tile = [F.floor(F.col("X_M") / TILE_M).alias("tile_x"), F.floor(F.col("Y_M") / TILE_M).alias("tile_y")]
    return stored.select("*", *tile).join(_tiled(windows), ["tile_x", "tile_y"]).where(
        F.col("X_M").between(F.col("low_x"), F.col("high_x")) & F.col("Y_M").between(F.col("low_y"), F.col("high_y"))).drop("tile_x", "tile_y", "file")


def county_windows(crashes: DataFrame, reach_m: int = 2500) -> DataFrame:
    """One window per county: a square around its crash with the smallest CRASH_ID."""
    centre = located(crashes).groupBy(*COUNTY).agg(F.min(F.struct("CRASH_ID", "X_M", "Y_M")).alias("c"))
    edges = [(F.col(f"c.{c}_M").cast("long") + side * reach_m).alias(f"{name}_{c.lower()}") for c in "XY" for name, side in (("low", -1), ("high", 1))]
    return centre.select(F.col("c.CRASH_ID").alias("window_id"), *edges)


def crash_map_windows(crashes: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Store the crashes for a map at ``path`` and fetch one window per county."""
    write_map_store(crashes, path, rows_per_file)
    found = read_windows(crashes.sparkSession, path, county_windows(crashes))
    return found.select("window_id", "CRASH_ID", "X_M", "Y_M", "CRASH_TIME", "CRASH_SEV_ID")


CRASH_MAP_WINDOWS_SQL = """
WITH l AS (SELECT * FROM crashes WHERE X_M IS NOT NULL AND Y_M IS NOT NULL AND NOT (X_M = 0 AND Y_M = 0)),
w AS (SELECT CRASH_ID AS window_id, X_M AS x, Y_M AS y FROM l QUALIFY row_number() OVER (PARTITION BY STATE_ID, CNTY_ID ORDER BY CRASH_ID) = 1)
SELECT window_id, CRASH_ID, X_M, Y_M, CRASH_TIME, CRASH_SEV_ID FROM l, w WHERE abs(X_M - x) <= 2500 AND abs(Y_M - y) <= 2500
"""
