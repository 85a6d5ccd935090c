"""Row-level joins and filters between the crash tables.

Joins are equi-joins on (CRASH_ID, UNIT_NBR) or CRASH_ID without hints:
Spark broadcasts a side only when its measured size is under the broadcast
threshold, otherwise it shuffles both sides on the key, and adaptive
execution splits skewed key partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions import count_matching, is_no_damage, mentions_alcohol
from crashframe.operators import flag_any
from crashframe.schema import CONTRIB_FACTOR_COLUMNS, UNIT_KEY
from crashframe.sources.tables import CrashTables

K = list(UNIT_KEY)


def crashes_without_property_damage(t: CrashTables) -> DataFrame:
    """Crashes in units with no damages row, or with a null or exactly NONE one."""
    all_real = (t.raw("damages").groupBy("CRASH_ID")
                .agg(flag_any(is_no_damage()).alias("_none"))
                .where(~F.col("_none")).select("CRASH_ID"))
    crashes = t.raw("units").select("CRASH_ID").distinct()
    return crashes.join(all_real, "CRASH_ID", "left_anti")


CRASHES_WITHOUT_PROPERTY_DAMAGE_SQL = """
SELECT DISTINCT u.CRASH_ID FROM units u
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
   OR EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID
              AND (d.DAMAGED_PROPERTY IS NULL OR d.DAMAGED_PROPERTY = 'NONE'))
"""


def person_unit_pairs(t: CrashTables) -> DataFrame:
    """Every (distinct person row, distinct unit row) pair on crash and unit."""
    persons = t.distinct("persons").select(
        *K, "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_GNDR_ID", F.col("DEATH_CNT").alias("PRSN_DEATH_CNT"))
    units = t.distinct("units").select(
        *K, "VEH_MAKE_ID", "VEH_BODY_STYL_ID", F.col("DEATH_CNT").alias("UNIT_DEATH_CNT"))
    return persons.join(units, K).select(
        *K, "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID",
        "PRSN_DEATH_CNT", "UNIT_DEATH_CNT")


PERSON_UNIT_PAIRS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_TYPE_ID, p.PRSN_GNDR_ID, u.VEH_MAKE_ID,
       u.VEH_BODY_STYL_ID, p.DEATH_CNT AS PRSN_DEATH_CNT, u.DEATH_CNT AS UNIT_DEATH_CNT
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM units) u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def units_with_damage_rows(t: CrashTables) -> DataFrame:
    """Each distinct unit row with every damages row of its crash, or one null."""
    units = t.distinct("units").select(*K, "VIN")
    damages = t.distinct("damages").select("CRASH_ID", "DAMAGED_PROPERTY")
    return units.join(damages, "CRASH_ID", "left").select(*K, "VIN", "DAMAGED_PROPERTY")


UNITS_WITH_DAMAGE_ROWS_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VIN, d.DAMAGED_PROPERTY
FROM (SELECT DISTINCT * FROM units) u
LEFT JOIN (SELECT DISTINCT * FROM damages) d ON u.CRASH_ID = d.CRASH_ID
"""


def speeding_charge_rows(t: CrashTables) -> DataFrame:
    """Speeding charges with the persons rows and units rows of the charged unit.

    The charge's PRSN_NBR is not matched: every person of the unit pairs with
    every speeding charge of the unit and every units row.
    """
    charges = t.distinct("charges").where(F.col("CHARGE").contains("SPEED")).select(*K, "CHARGE")
    persons = t.distinct("persons").select(*K, "PRSN_NBR", "DRVR_LIC_TYPE_ID")
    units = t.distinct("units").select(*K, "VEH_MAKE_ID", "VEH_LIC_STATE_ID")
    return (charges.join(persons, K).join(units, K)
            .select(*K, "CHARGE", "PRSN_NBR", "DRVR_LIC_TYPE_ID", "VEH_MAKE_ID", "VEH_LIC_STATE_ID"))


SPEEDING_CHARGE_ROWS_SQL = """
SELECT c.CRASH_ID, c.UNIT_NBR, c.CHARGE, p.PRSN_NBR, p.DRVR_LIC_TYPE_ID, u.VEH_MAKE_ID, u.VEH_LIC_STATE_ID
FROM (SELECT DISTINCT * FROM charges) c
JOIN (SELECT DISTINCT * FROM persons) p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR
JOIN (SELECT DISTINCT * FROM units) u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE contains(c.CHARGE, 'SPEED')
"""


def alcohol_factor_units(t: CrashTables) -> DataFrame:
    """Distinct unit rows with ALCOHOL in a contributing factor, and how many match."""
    return (t.distinct("units").where(mentions_alcohol())
            .select(*K, count_matching(CONTRIB_FACTOR_COLUMNS, "ALCOHOL").alias("factor_count")))


ALCOHOL_FACTOR_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR,
       CAST(coalesce(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL'), false) AS INTEGER)
     + CAST(coalesce(contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'), false) AS INTEGER)
     + CAST(coalesce(contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL'), false) AS INTEGER) AS factor_count
FROM (SELECT DISTINCT * FROM units)
WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
   OR contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL')
"""
