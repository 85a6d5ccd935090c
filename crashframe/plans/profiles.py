"""Per-crash, per-make and per-state profiles.

Counting "units with some property" is done in two aggregate steps: first
one row per (group, unit) carrying boolean flags, then counts per group.
That replaces several distinct-count aggregates (which Spark would expand
into one copy of every row per distinct expression) with two ordinary
partial-then-final aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions import charge_category, is_no_damage, is_severe_damage, mentions_alcohol
from crashframe.operators import flag_any
from crashframe.schema import CONTRIB_FACTOR_COLUMNS, PERSON_KEY, UNIT_KEY
from crashframe.sources.tables import CrashTables

K = list(UNIT_KEY)
PK = list(PERSON_KEY)


def _null_safe_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two per-group results on ``key`` where null is a group of its own."""
    r = right.withColumnRenamed(key, "_rkey")
    return left.join(r, left[key].eqNullSafe(r["_rkey"]), "inner").drop("_rkey")


def crash_summary(t: CrashTables) -> DataFrame:
    """One row per crash in units: sizes, deaths and hit-and-run/alcohol/damage flags.

    Each source table is reduced to one row per crash, so the three results
    are all partitioned by CRASH_ID and join without another shuffle.
    """
    units = (t.distinct("units").groupBy("CRASH_ID")
             .agg(F.count_distinct("UNIT_NBR").alias("unit_count"),
                  F.sum("DEATH_CNT").cast("bigint").alias("unit_deaths"),
                  flag_any(F.col("VEH_HNR_FL") == "Y").alias("hit_and_run"),
                  flag_any(mentions_alcohol()).alias("alcohol")))
    persons = (t.raw("persons").groupBy(*PK)
               .agg(flag_any(F.col("DEATH_CNT") == 1).alias("_killed"))
               .groupBy("CRASH_ID")
               .agg(F.count(F.lit(1)).alias("person_count"),
                    F.count_if(F.col("_killed")).alias("persons_killed")))
    damage = (t.raw("damages").groupBy("CRASH_ID")
              .agg(flag_any(~is_no_damage()).alias("property_damage")))
    out = units.join(persons, "CRASH_ID", "left").join(damage, "CRASH_ID", "left")
    return out.select(
        "CRASH_ID", "unit_count",
        F.coalesce("person_count", F.lit(0)).cast("bigint").alias("person_count"),
        F.coalesce("persons_killed", F.lit(0)).cast("bigint").alias("persons_killed"),
        "unit_deaths", "hit_and_run", "alcohol",
        F.coalesce("property_damage", F.lit(False)).alias("property_damage"))


CRASH_SUMMARY_SQL = """
WITH u AS (
  SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS unit_count, sum(DEATH_CNT) AS unit_deaths,
         coalesce(bool_or(VEH_HNR_FL = 'Y'), false) AS hit_and_run,
         coalesce(bool_or(coalesce(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)
                       OR coalesce(contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'), false)
                       OR coalesce(contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL'), false)), false) AS alcohol
  FROM (SELECT DISTINCT * FROM units) GROUP BY 1),
pp AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or(coalesce(DEATH_CNT = 1, false)) AS killed
       FROM persons GROUP BY 1, 2, 3),
p AS (SELECT CRASH_ID, count(*) AS person_count, count(CASE WHEN killed THEN 1 END) AS persons_killed
      FROM pp GROUP BY 1),
d AS (SELECT CRASH_ID, bool_or(DAMAGED_PROPERTY IS NOT NULL AND DAMAGED_PROPERTY <> 'NONE') AS property_damage
      FROM damages GROUP BY 1)
SELECT u.CRASH_ID, CAST(u.unit_count AS BIGINT) AS unit_count,
       CAST(coalesce(p.person_count, 0) AS BIGINT) AS person_count,
       CAST(coalesce(p.persons_killed, 0) AS BIGINT) AS persons_killed,
       CAST(u.unit_deaths AS BIGINT) AS unit_deaths, u.hit_and_run, u.alcohol,
       coalesce(d.property_damage, false) AS property_damage
FROM u LEFT JOIN p ON u.CRASH_ID = p.CRASH_ID LEFT JOIN d ON u.CRASH_ID = d.CRASH_ID
"""


def make_safety_profile(t: CrashTables) -> DataFrame:
    """Per make: units, distinct vehicles, deaths, injuries, hit-and-run and alcohol units."""
    per_unit = (t.distinct("units").groupBy("VEH_MAKE_ID", *K)
                .agg(F.sum("DEATH_CNT").alias("_d"), F.sum("TOT_INJRY_CNT").alias("_i"),
                     flag_any(F.col("VEH_HNR_FL") == "Y").alias("_h"),
                     flag_any(mentions_alcohol()).alias("_a")))
    per_make = (per_unit.groupBy("VEH_MAKE_ID")
                .agg(F.count(F.lit(1)).alias("units"), F.sum("_d").alias("deaths"),
                     F.sum("_i").alias("injuries"), F.count_if("_h").alias("hit_and_run_units"),
                     F.count_if("_a").alias("alcohol_units")))
    vehicles = t.raw("units").groupBy("VEH_MAKE_ID").agg(F.count_distinct("VIN").alias("vehicles"))
    return _null_safe_join(per_make, vehicles, "VEH_MAKE_ID").select(
        "VEH_MAKE_ID", "units", "vehicles", "deaths", "injuries", "hit_and_run_units",
        "alcohol_units")


_DUCK_ALCOHOL = ("(coalesce(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)"
                 " OR coalesce(contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'), false)"
                 " OR coalesce(contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL'), false))")

MAKE_SAFETY_PROFILE_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_MAKE_ID,
       CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS units,
       CAST(count(DISTINCT VIN) AS BIGINT) AS vehicles,
       CAST(sum(DEATH_CNT) AS BIGINT) AS deaths,
       CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries,
       CAST(count(DISTINCT CASE WHEN VEH_HNR_FL = 'Y' THEN (CRASH_ID, UNIT_NBR) END) AS BIGINT) AS hit_and_run_units,
       CAST(count(DISTINCT CASE WHEN """ + _DUCK_ALCOHOL + """ THEN (CRASH_ID, UNIT_NBR) END) AS BIGINT) AS alcohol_units
FROM u GROUP BY 1
"""


def state_crash_profile(t: CrashTables) -> DataFrame:
    """Per state: crashes, units, deaths and the share of units flagged hit and run."""
    per_unit = (t.distinct("units").groupBy("VEH_LIC_STATE_ID", *K)
                .agg(F.sum("DEATH_CNT").alias("_d"),
                     flag_any(F.col("VEH_HNR_FL") == "Y").alias("_h")))
    return (per_unit.groupBy("VEH_LIC_STATE_ID")
            .agg(F.count_distinct("CRASH_ID").alias("crashes"),
                 F.count(F.lit(1)).alias("units"),
                 F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("deaths"),
                 (F.count_if("_h") / F.count(F.lit(1))).alias("hit_and_run_share")))


STATE_CRASH_PROFILE_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_LIC_STATE_ID,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes,
       CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS units,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       count(DISTINCT CASE WHEN VEH_HNR_FL = 'Y' THEN (CRASH_ID, UNIT_NBR) END)
         / count(DISTINCT (CRASH_ID, UNIT_NBR)) AS hit_and_run_share
FROM u GROUP BY 1
"""


def hit_and_run_rate_by_make(t: CrashTables) -> DataFrame:
    """Per make: units, units flagged hit and run, and their share."""
    per_unit = (t.raw("units").groupBy("VEH_MAKE_ID", *K)
                .agg(flag_any(F.col("VEH_HNR_FL") == "Y").alias("_h")))
    return (per_unit.groupBy("VEH_MAKE_ID")
            .agg(F.count(F.lit(1)).alias("units"), F.count_if("_h").alias("hnr_units"))
            .withColumn("hnr_rate", F.col("hnr_units") / F.col("units")))


HIT_AND_RUN_RATE_BY_MAKE_SQL = """
WITH pu AS (SELECT VEH_MAKE_ID, CRASH_ID, UNIT_NBR, bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS h
            FROM units GROUP BY 1, 2, 3)
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(count(CASE WHEN h THEN 1 END) AS BIGINT) AS hnr_units,
       count(CASE WHEN h THEN 1 END) / count(*) AS hnr_rate
FROM pu GROUP BY 1
"""


def alcohol_crash_share_by_state(t: CrashTables) -> DataFrame:
    """Per state: crashes, alcohol-related crashes and their share.

    A crash belongs to every state among its unit rows.  It is alcohol
    related when a unit row names alcohol as a factor or a person row has a
    POSITIVE alcohol result.
    """
    alcohol = (t.raw("units").where(mentions_alcohol()).select("CRASH_ID")
               .union(t.raw("persons").where(F.col("PRSN_ALC_RSLT_ID") == "POSITIVE")
                      .select("CRASH_ID"))
               .distinct().withColumn("_alc", F.lit(True)))
    crash_states = t.raw("units").select("VEH_LIC_STATE_ID", "CRASH_ID").distinct()
    return (crash_states.join(alcohol, "CRASH_ID", "left").groupBy("VEH_LIC_STATE_ID")
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.count_if(F.coalesce("_alc", F.lit(False))).alias("alcohol_crashes"))
            .withColumn("alcohol_share", F.col("alcohol_crashes") / F.col("crashes")))


ALCOHOL_CRASH_SHARE_BY_STATE_SQL = """
WITH a AS (SELECT CRASH_ID FROM units WHERE """ + _DUCK_ALCOHOL + """
           UNION SELECT CRASH_ID FROM persons WHERE PRSN_ALC_RSLT_ID = 'POSITIVE'),
s AS (SELECT DISTINCT VEH_LIC_STATE_ID, CRASH_ID FROM units)
SELECT VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(a.CRASH_ID) AS BIGINT) AS alcohol_crashes,
       count(a.CRASH_ID) / count(*) AS alcohol_share
FROM s LEFT JOIN a ON s.CRASH_ID = a.CRASH_ID GROUP BY 1
"""


def uninsured_severe_damage_by_make(t: CrashTables) -> DataFrame:
    """Per make with severe damage: severe units, and those also without insurance."""
    uninsured = ~F.coalesce(F.col("FIN_RESP_TYPE_ID").contains("INSURANCE"), F.lit(False))
    per_unit = (t.raw("units").where(is_severe_damage()).groupBy("VEH_MAKE_ID", *K)
                .agg(flag_any(uninsured).alias("_u")))
    return (per_unit.groupBy("VEH_MAKE_ID")
            .agg(F.count(F.lit(1)).alias("severe_units"), F.count_if("_u").alias("uninsured_units")))


UNINSURED_SEVERE_DAMAGE_BY_MAKE_SQL = """
WITH s AS (SELECT * FROM units
           WHERE VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
              OR VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
SELECT VEH_MAKE_ID, CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS severe_units,
       CAST(count(DISTINCT CASE WHEN NOT coalesce(contains(FIN_RESP_TYPE_ID, 'INSURANCE'), false)
                           THEN (CRASH_ID, UNIT_NBR) END) AS BIGINT) AS uninsured_units
FROM s GROUP BY 1
"""


def fatal_crashes_by_size(t: CrashTables) -> DataFrame:
    """Fatal crashes and their deaths by number of distinct units in the crash."""
    per_crash = (t.distinct("units").groupBy("CRASH_ID")
                 .agg(F.count_distinct("UNIT_NBR").alias("unit_count"),
                      flag_any(F.col("DEATH_CNT") >= 1).alias("_fatal"),
                      F.sum("DEATH_CNT").alias("_deaths")))
    return (per_crash.where("_fatal").groupBy("unit_count")
            .agg(F.count(F.lit(1)).alias("fatal_crashes"),
                 F.sum("_deaths").cast("bigint").alias("deaths")))


FATAL_CRASHES_BY_SIZE_SQL = """
WITH c AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS unit_count,
                  bool_or(coalesce(DEATH_CNT >= 1, false)) AS fatal, sum(DEATH_CNT) AS deaths
           FROM (SELECT DISTINCT * FROM units) GROUP BY 1)
SELECT CAST(unit_count AS BIGINT) AS unit_count, CAST(count(*) AS BIGINT) AS fatal_crashes,
       CAST(sum(deaths) AS BIGINT) AS deaths
FROM c WHERE fatal GROUP BY 1
"""


def licence_state_mismatch(t: CrashTables) -> DataFrame:
    """Drivers per (vehicle registration state, driver licence state) that differ."""
    drivers = (t.raw("persons")
               .where(F.col("PRSN_TYPE_ID").contains("DRIVER") & F.col("DRVR_LIC_STATE_ID").isNotNull())
               .select(*PK, "DRVR_LIC_STATE_ID").distinct())
    units = (t.raw("units").where(F.col("VEH_LIC_STATE_ID").isNotNull())
             .select(*K, "VEH_LIC_STATE_ID").distinct())
    pairs = (drivers.join(units, K)
             .where(F.col("VEH_LIC_STATE_ID") != F.col("DRVR_LIC_STATE_ID"))
             .select("VEH_LIC_STATE_ID", "DRVR_LIC_STATE_ID", *PK).distinct())
    return pairs.groupBy("VEH_LIC_STATE_ID", "DRVR_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("drivers"))


LICENCE_STATE_MISMATCH_SQL = """
SELECT u.VEH_LIC_STATE_ID, p.DRVR_LIC_STATE_ID,
       CAST(count(DISTINCT (p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR)) AS BIGINT) AS drivers
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE contains(p.PRSN_TYPE_ID, 'DRIVER') AND p.DRVR_LIC_STATE_ID IS NOT NULL
  AND u.VEH_LIC_STATE_ID IS NOT NULL AND p.DRVR_LIC_STATE_ID <> u.VEH_LIC_STATE_ID
GROUP BY 1, 2
"""


def charge_category_counts(t: CrashTables) -> DataFrame:
    """Distinct charge rows and charged units per broad offence category."""
    return (t.distinct("charges").withColumn("category", charge_category("CHARGE"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.count_distinct("CRASH_ID", "UNIT_NBR").alias("units")))


CHARGE_CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT *, upper(trim(CHARGE, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS t
           FROM (SELECT DISTINCT * FROM charges)),
k AS (SELECT *, CASE
        WHEN t IS NULL OR t IN ('', 'NA', 'NO CHARGES') THEN 'NONE'
        WHEN contains(t, 'SPEED') THEN 'SPEED'
        WHEN contains(t, 'INTOXICATED') OR t = 'DWI' THEN 'ALCOHOL'
        WHEN contains(t, 'FINANCIAL RESPONSIBILITY') OR contains(t, 'INSURANCE') THEN 'INSURANCE'
        WHEN contains(t, 'LICENSE') THEN 'LICENSE'
        ELSE 'OTHER' END AS category FROM c)
SELECT category, CAST(count(*) AS BIGINT) AS charges,
       CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS units
FROM k GROUP BY 1
"""


def contributing_factor_fatality(t: CrashTables) -> DataFrame:
    """Per contributing factor: units naming it, those with deaths, and that rate.

    The three factor columns are unpivoted into one (unit, factor) stream;
    null and the NA placeholder are not factors.  A unit counts once per
    factor however many of its rows or columns name it, and is fatal for
    that factor when such a row has DEATH_CNT of 1 or more.
    """
    units = t.raw("units")
    pairs = units.select(*K, "DEATH_CNT", F.explode(F.array(*[F.col(c) for c in CONTRIB_FACTOR_COLUMNS]))
                         .alias("factor"))
    per_unit = (pairs.where(F.col("factor").isNotNull() & (F.col("factor") != "NA"))
                .groupBy("factor", *K).agg(flag_any(F.col("DEATH_CNT") >= 1).alias("_fatal")))
    return (per_unit.groupBy("factor")
            .agg(F.count(F.lit(1)).alias("units"), F.count_if("_fatal").alias("fatal_units"))
            .withColumn("fatality_rate", F.col("fatal_units") / F.col("units")))


CONTRIBUTING_FACTOR_FATALITY_SQL = """
WITH f AS (
  SELECT CRASH_ID, UNIT_NBR, DEATH_CNT, CONTRIB_FACTR_1_ID AS factor FROM units
  UNION ALL SELECT CRASH_ID, UNIT_NBR, DEATH_CNT, CONTRIB_FACTR_2_ID FROM units
  UNION ALL SELECT CRASH_ID, UNIT_NBR, DEATH_CNT, CONTRIB_FACTR_P1_ID FROM units),
u AS (SELECT factor, CRASH_ID, UNIT_NBR, bool_or(coalesce(DEATH_CNT >= 1, false)) AS fatal
      FROM f WHERE factor IS NOT NULL AND factor <> 'NA' GROUP BY 1, 2, 3)
SELECT factor, CAST(count(*) AS BIGINT) AS units,
       CAST(count(CASE WHEN fatal THEN 1 END) AS BIGINT) AS fatal_units,
       count(CASE WHEN fatal THEN 1 END) / count(*) AS fatality_rate
FROM u GROUP BY 1
"""
