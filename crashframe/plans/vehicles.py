"""Jobs about vehicles across crashes: mistyped identification numbers, and counts for any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.functions.predicates import is_valid_vin, utc_date

COUNTY = ["STATE_ID", "CNTY_ID"]
#: Numbers that may be a vehicle's with a character too few or too many.
VIN_SHAPE = r"^[A-Z0-9]{16,18}\z"
#: Base-two logarithm of a sketch's size: estimates are off by 0.8% in the usual case.
SKETCH_SIZE = 14


def _one_slip(a: Column, b: Column) -> Column:
    """Whether one replaced, inserted, removed or exchanged pair of characters turns ``a`` into ``b``."""
    exchanged = F.exists(F.sequence(F.lit(1), F.char_length(a) - 1), lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.char_length(a))))
    edits = F.levenshtein(a, b)
    return (edits == 1) | ((edits == 2) & (F.char_length(a) == F.char_length(b)) & exchanged)


def mistyped_vins(units: DataFrame) -> DataFrame:
    """Pairs of vehicle identification numbers that differ by a single typing error.

    ``units`` has CRASH_ID and VIN, tidied.  An index lists every number under
    itself and under what is left of it without any one of its characters.  Two
    numbers one slip apart always meet in it, and an entry is shared by no more
    numbers than there are characters to insert, however large the table is.
    """
    vins = (units.where(F.col("VIN").rlike(VIN_SHAPE)).select("VIN", "CRASH_ID").distinct()
            .groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes")))
    shortened = F.transform(F.sequence(F.lit(1), F.char_length("VIN")), lambda i: F.concat(
        F.substring("VIN", F.lit(1), i - 1), F.substring("VIN", i + 1, F.char_length("VIN"))))
    entries = F.array_distinct(F.concat(F.array("VIN"), shortened))
    # Hashes of the entries are shorter, and numbers that meet by chance are no slip apart.
    index = (vins.select("VIN", "crashes", F.explode(F.transform(entries, lambda e: F.xxhash64(e))).alias("entry"))
             .repartition("entry").groupBy("entry")
             .agg(F.collect_list(F.struct("VIN", "crashes")).alias("vins")).where(F.size("vins") > 1))
    return (index.select("vins", F.explode("vins").alias("one"))
            .select("one", F.explode(F.filter("vins", lambda o: (o["VIN"] > F.col("one.VIN")) & _one_slip(F.col("one.VIN"), o["VIN"]))).alias("other"))
            .select(F.col("one.VIN").alias("VIN"), F.col("other.VIN").alias("similar_vin"), F.col("one.crashes").alias("crashes"),
                    F.col("other.crashes").alias("similar_crashes")).distinct())


def monthly_vehicle_sketches(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """One small summary per county and month of the vehicles that crashed there."""
    month = F.trunc(utc_date(crashes.schema["CRASH_TIME"].dataType.simpleString(), "CRASH_TIME"), "month")
    vins = units.where(is_valid_vin()).select("CRASH_ID", "VIN").distinct()
    return (vins.join(crashes.where(F.col("CRASH_TIME").isNotNull()).select("CRASH_ID", *COUNTY, month.alias("month")), "CRASH_ID")
            .groupBy(*COUNTY, "month").agg(F.hll_sketch_agg("VIN", SKETCH_SIZE).alias("vehicles")))


def vehicle_counts_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated number of distinct vehicles for every county and span of months, from stored summaries alone."""
    stored = spark.read.parquet(path)
    ends = stored.select(*[F.col(c).alias(f"_{c}") for c in COUNTY], F.col("month").alias("last_month"), "vehicles")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COUNTY]
    spans = stored.select(*COUNTY, F.col("month").alias("first_month")).join(ends, [*same, F.col("first_month") <= F.col("last_month")])
    so_far = Window.partitionBy(*COUNTY, "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    together = F.hll_union_agg("vehicles").over(so_far)
    return spans.select(*COUNTY, "first_month", "last_month", F.hll_sketch_estimate(together).cast("double").alias("vin_estimate"))
