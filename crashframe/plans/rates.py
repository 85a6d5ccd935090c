"""Death rates and charge rates of persons, drivers and units.

A person is a distinct (CRASH_ID, UNIT_NBR, PRSN_NBR).  Each job first
reduces the rows to one per person (or unit) with aggregate flags and the
smallest attribute value, null first, then counts per attribute value.
Joins between tables are replaced by a union of tagged rows grouped once by
the key where that saves a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions import utc_date
from crashframe.operators import flag_any
from crashframe.schema import COMMERCIAL_LICENCE_TYPE, PERSON_KEY, TWO_WHEELER_STYLES, UNIT_KEY
from crashframe.sources.tables import CrashTables

K = list(UNIT_KEY)
PK = list(PERSON_KEY)


def _smallest(c: str) -> F.Column:
    """Aggregate: smallest value of ``c`` with null first, as a plain value."""
    return F.min(F.struct(F.col(c).alias("v")))["v"]


def _rate_by(persons: DataFrame, value_col: str, count_name: str) -> DataFrame:
    """Per person: smallest value and killed flag; then counts and rate per value."""
    per_person = (persons.groupBy(*PK)
                  .agg(_smallest(value_col).alias(value_col),
                       flag_any(F.col("DEATH_CNT") == 1).alias("_killed")))
    return (per_person.groupBy(value_col)
            .agg(F.count(F.lit(1)).alias(count_name), F.count_if("_killed").alias("killed"))
            .withColumn("death_rate", F.col("killed") / F.col(count_name)))


def helmet_use_motorcycle_deaths(t: CrashTables) -> DataFrame:
    """Motorcycle riders, deaths and death rate by helmet use."""
    bikes = (t.raw("units").where(F.col("VEH_BODY_STYL_ID").isin(list(TWO_WHEELER_STYLES)))
             .select(*K).distinct())
    persons = t.raw("persons").select(*PK, "PRSN_HELMET_ID", "DEATH_CNT").distinct()
    riders = persons.join(bikes, K, "left_semi")
    return _rate_by(riders, "PRSN_HELMET_ID", "riders")


_DUCK_PERSON_RATE = """
WITH pp AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or(coalesce(DEATH_CNT = 1, false)) AS killed,
         first({col} ORDER BY {col} ASC NULLS FIRST) AS v
  FROM {src} GROUP BY 1, 2, 3)
SELECT v AS {col}, CAST(count(*) AS BIGINT) AS {name},
       CAST(count(CASE WHEN killed THEN 1 END) AS BIGINT) AS killed,
       count(CASE WHEN killed THEN 1 END) / count(*) AS death_rate
FROM pp GROUP BY 1
"""

HELMET_USE_MOTORCYCLE_DEATHS_SQL = _DUCK_PERSON_RATE.format(
    col="PRSN_HELMET_ID", name="riders",
    src="(SELECT * FROM persons p WHERE EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID"
        " AND u.UNIT_NBR = p.UNIT_NBR AND u.VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')))")


def restraint_fatality_rates(t: CrashTables) -> DataFrame:
    """Persons, deaths and death rate by restraint use."""
    return _rate_by(t.raw("persons"), "PRSN_REST_ID", "persons")


RESTRAINT_FATALITY_RATES_SQL = _DUCK_PERSON_RATE.format(
    col="PRSN_REST_ID", name="persons", src="persons")


def age_band_fatality_rates(t: CrashTables, width: int = 10) -> DataFrame:
    """Persons, deaths and death rate by age band (age rounded down to ``width``)."""
    per_person = (t.raw("persons").groupBy(*PK)
                  .agg(F.min("PRSN_AGE").alias("_age"),
                       flag_any(F.col("DEATH_CNT") == 1).alias("_killed")))
    band = (F.floor(F.col("_age") / F.lit(width)) * F.lit(width)).cast("int")
    return (per_person.withColumn("age_band", band).groupBy("age_band")
            .agg(F.count(F.lit(1)).alias("persons"), F.count_if("_killed").alias("killed"))
            .withColumn("death_rate", F.col("killed") / F.col("persons")))


AGE_BAND_FATALITY_RATES_SQL = """
WITH pp AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min(PRSN_AGE) AS age,
                   bool_or(coalesce(DEATH_CNT = 1, false)) AS killed
            FROM persons GROUP BY 1, 2, 3)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(CASE WHEN killed THEN 1 END) AS BIGINT) AS killed,
       count(CASE WHEN killed THEN 1 END) / count(*) AS death_rate
FROM pp GROUP BY 1
"""


def deaths_by_month(t: CrashTables) -> DataFrame:
    """Persons with a recorded death time per UTC calendar month of their earliest one."""
    persons = t.raw("persons").where(F.col("PRSN_DEATH_TIME").isNotNull())
    ts_type = persons.schema["PRSN_DEATH_TIME"].dataType.simpleString()
    per_person = (persons.groupBy(*PK)
                  .agg(F.min("PRSN_DEATH_TIME").alias("_first"),
                       flag_any(F.col("DEATH_CNT") == 1).alias("_killed")))
    month = F.trunc(utc_date(ts_type, "_first"), "month")
    return (per_person.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("deaths"), F.count_if("_killed").alias("flagged_killed")))


DEATHS_BY_MONTH_SQL = """
WITH pp AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min(PRSN_DEATH_TIME) AS first_death,
                   bool_or(coalesce(DEATH_CNT = 1, false)) AS killed
            FROM persons WHERE PRSN_DEATH_TIME IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(date_trunc('month', first_death) AS DATE) AS month, CAST(count(*) AS BIGINT) AS deaths,
       CAST(count(CASE WHEN killed THEN 1 END) AS BIGINT) AS flagged_killed
FROM pp GROUP BY 1
"""


def licensed_driver_charges(t: CrashTables) -> DataFrame:
    """Per driver licence type: drivers, drivers charged, and the charged share.

    Persons and charges are tagged, unioned and grouped once by the person
    key, which needs one shuffle instead of two plus a join.
    """
    persons = t.raw("persons").select(
        *PK, F.col("PRSN_TYPE_ID").contains("DRIVER").alias("_drv"),
        F.struct(F.col("DRVR_LIC_TYPE_ID").alias("v")).alias("_lic"), F.lit(False).alias("_chg"))
    charges = t.raw("charges").where(F.col("CHARGE").isNotNull()).select(
        *PK, F.lit(None).cast("boolean").alias("_drv"),
        F.lit(None).cast("struct<v:string>").alias("_lic"), F.lit(True).alias("_chg"))
    per_person = (persons.unionByName(charges).groupBy(*PK)
                  .agg(flag_any(F.col("_drv")).alias("_drv"),
                       F.min("_lic").alias("_lic"),
                       flag_any(F.col("_chg")).alias("_chg"))
                  .where("_drv"))
    return (per_person.groupBy(F.col("_lic.v").alias("DRVR_LIC_TYPE_ID"))
            .agg(F.count(F.lit(1)).alias("drivers"), F.count_if("_chg").alias("charged_drivers"))
            .withColumn("charged_share", F.col("charged_drivers") / F.col("drivers")))


LICENSED_DRIVER_CHARGES_SQL = """
WITH d AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
                  first(DRVR_LIC_TYPE_ID ORDER BY DRVR_LIC_TYPE_ID ASC NULLS FIRST) AS lic
           FROM persons GROUP BY 1, 2, 3
           HAVING bool_or(coalesce(contains(PRSN_TYPE_ID, 'DRIVER'), false))),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges WHERE CHARGE IS NOT NULL)
SELECT d.lic AS DRVR_LIC_TYPE_ID, CAST(count(*) AS BIGINT) AS drivers,
       CAST(count(c.CRASH_ID) AS BIGINT) AS charged_drivers,
       count(c.CRASH_ID) / count(*) AS charged_share
FROM d LEFT JOIN c ON d.CRASH_ID = c.CRASH_ID AND d.UNIT_NBR = c.UNIT_NBR AND d.PRSN_NBR = c.PRSN_NBR
GROUP BY 1
"""


def restriction_charge_rates(t: CrashTables) -> DataFrame:
    """Per licence restriction: units, units with any charge, and that share."""
    restricted = t.raw("restrictions").select("DRVR_LIC_RESTRIC_ID", *K).distinct()
    charged = t.raw("charges").select(*K).distinct().withColumn("_chg", F.lit(True))
    return (restricted.join(charged, K, "left").groupBy("DRVR_LIC_RESTRIC_ID")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count_if(F.coalesce("_chg", F.lit(False))).alias("charged_units"))
            .withColumn("charged_share", F.col("charged_units") / F.col("units")))


RESTRICTION_CHARGE_RATES_SQL = """
WITH r AS (SELECT DISTINCT DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM restrictions),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges)
SELECT r.DRVR_LIC_RESTRIC_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(count(c.CRASH_ID) AS BIGINT) AS charged_units, count(c.CRASH_ID) / count(*) AS charged_share
FROM r LEFT JOIN c ON r.CRASH_ID = c.CRASH_ID AND r.UNIT_NBR = c.UNIT_NBR GROUP BY 1
"""


def commercial_endorsement_outcomes(t: CrashTables) -> DataFrame:
    """Per endorsement on commercially licensed units: units and their deaths.

    A unit's deaths is the largest DEATH_CNT among its unit rows, 0 when it
    has none.
    """
    commercial = (t.raw("persons").where(F.col("DRVR_LIC_TYPE_ID") == COMMERCIAL_LICENCE_TYPE)
                  .select(*K).distinct())
    deaths = t.raw("units").groupBy(*K).agg(F.max("DEATH_CNT").alias("_deaths"))
    endorsed = (t.raw("endorsements").select("DRVR_LIC_ENDORS_ID", *K).distinct()
                .join(commercial, K, "left_semi"))
    return (endorsed.join(deaths, K, "left").groupBy("DRVR_LIC_ENDORS_ID")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.sum(F.coalesce("_deaths", F.lit(0))).cast("bigint").alias("deaths")))


COMMERCIAL_ENDORSEMENT_OUTCOMES_SQL = """
WITH c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM persons WHERE DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.'),
d AS (SELECT CRASH_ID, UNIT_NBR, max(DEATH_CNT) AS deaths FROM units GROUP BY 1, 2),
e AS (SELECT DISTINCT DRVR_LIC_ENDORS_ID, CRASH_ID, UNIT_NBR FROM endorsements)
SELECT e.DRVR_LIC_ENDORS_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(sum(coalesce(d.deaths, 0)) AS BIGINT) AS deaths
FROM e JOIN c ON e.CRASH_ID = c.CRASH_ID AND e.UNIT_NBR = c.UNIT_NBR
LEFT JOIN d ON e.CRASH_ID = d.CRASH_ID AND e.UNIT_NBR = d.UNIT_NBR
GROUP BY 1
"""
