"""Jobs that follow drivers and counties through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.predicates import charge_category, utc_date

PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
COUNTY = ["STATE_ID", "CNTY_ID"]


def driver_repeat_offenders(driver_ids: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Drivers charged in two or more crashes, with their charges, licence state and ZIP code.

    Charges and persons are first reduced to one row per person, so a driver
    with many rows is never multiplied.  State and ZIP code are the smallest
    that any of the driver's person rows names.
    """
    drivers = driver_ids.where(F.col("DRIVER_ID").isNotNull()).select("DRIVER_ID", *PERSON).distinct()
    charged = (charges.distinct().where(charge_category("CHARGE") != "NONE")
               .groupBy(*PERSON).agg(F.count(F.lit(1)).alias("_charges")))
    licences = persons.groupBy(*PERSON).agg(*[F.min(c).alias(c) for c in ("DRVR_LIC_STATE_ID", "DRVR_ZIP")])
    return (drivers.join(charged, PERSON, "left").join(licences, PERSON, "left").groupBy("DRIVER_ID")
            .agg(F.min("DRVR_LIC_STATE_ID").alias("DRVR_LIC_STATE_ID"), F.min("DRVR_ZIP").alias("DRVR_ZIP"),
                 F.count_distinct(F.when(F.col("_charges") > 0, F.col("CRASH_ID"))).alias("charged_crashes"),
                 F.sum("_charges").alias("charges"))
            .where(F.col("charged_crashes") >= 2))


DRIVER_REPEAT_OFFENDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM driver_ids WHERE DRIVER_ID IS NOT NULL),
c AS (SELECT DISTINCT * FROM charges WHERE upper(trim(CHARGE, E' \\t\\n\\r')) NOT IN ('', 'NA', 'NO CHARGES')),
n AS (SELECT DRIVER_ID, count(DISTINCT CRASH_ID) AS charged_crashes, count(*) AS charges
      FROM d JOIN c USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2),
p AS (SELECT DRIVER_ID, min(DRVR_LIC_STATE_ID) AS DRVR_LIC_STATE_ID, min(DRVR_ZIP) AS DRVR_ZIP
      FROM d JOIN persons USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY 1)
SELECT DRIVER_ID, DRVR_LIC_STATE_ID, DRVR_ZIP, charged_crashes, charges FROM n LEFT JOIN p USING (DRIVER_ID)
"""


def county_crash_trend(crashes: DataFrame) -> DataFrame:
    """Crashes and fatal crashes of every county in every month, and the change from a year earlier.

    Months without a crash are added as zeros before counting, for all months
    between the first and last crash of the table; only these two dates reach
    the Spark driver.
    """
    day = utc_date(crashes.schema["CRASH_TIME"].dataType.simpleString(), "CRASH_TIME")
    timed = crashes.where(F.col("CRASH_TIME").isNotNull()).select(
        *COUNTY, F.trunc(day, "month").alias("month"), (F.col("CRASH_SEV_ID") == "FATAL").alias("_fatal"))
    counted = timed.groupBy(*COUNTY, "month").agg(F.count(F.lit(1)).alias("crashes"), F.count_if("_fatal").alias("fatal_crashes"))
    first, last = timed.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    quiet = counted.select(*COUNTY).distinct().select(
        *COUNTY, F.explode(months).alias("month"), F.lit(0).cast("long").alias("crashes"), F.lit(0).cast("long").alias("fatal_crashes"))
    year_before = F.lag("crashes", 12).over(Window.partitionBy(*COUNTY).orderBy("month"))
    return (counted.unionByName(quiet).groupBy(*COUNTY, "month")
            .agg(F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes"))
            .withColumn("crashes_change", F.col("crashes") - year_before))


COUNTY_CRASH_TREND_SQL = """
WITH t AS (SELECT STATE_ID, CNTY_ID, CAST(date_trunc('month', CRASH_TIME) AS DATE) AS month, CRASH_SEV_ID
           FROM crashes WHERE CRASH_TIME IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM t),
g AS (SELECT * FROM (SELECT DISTINCT STATE_ID, CNTY_ID FROM t), m),
n AS (SELECT g.STATE_ID, g.CNTY_ID, g.month, count(t.month) AS crashes,
             count(CASE WHEN CRASH_SEV_ID = 'FATAL' THEN 1 END) AS fatal_crashes
      FROM g LEFT JOIN t ON g.STATE_ID IS NOT DISTINCT FROM t.STATE_ID AND g.CNTY_ID IS NOT DISTINCT FROM t.CNTY_ID
        AND g.month = t.month GROUP BY ALL)
SELECT a.*, a.crashes - b.crashes AS crashes_change FROM n a
LEFT JOIN n b ON a.STATE_ID IS NOT DISTINCT FROM b.STATE_ID AND a.CNTY_ID IS NOT DISTINCT FROM b.CNTY_ID
  AND a.month = b.month + INTERVAL 1 YEAR
"""
