"""The ten standard crash analyses.

Each function takes ``CrashTables`` and returns a lazy DataFrame holding the
answer.  Where repeated rows cannot change an answer (distinct counts,
existence tests, per-crash choices) the tables are read as delivered, so no
full-row de-duplication shuffle is planned; where they can (row counts and
sums) the analysis reads distinct rows and its filters sit below the
de-duplicating aggregate.

Choices the original questions leave open are fixed so results are
deterministic: ranking ties go to the smaller value, null first, and where a
crash or unit must be represented by one row, the smallest qualifying row is
used.  Each ``*_SQL`` constant states the same answer in plain SQL over the
raw tables (DuckDB dialect) and serves as the test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions import any_contains, is_integer_literal, is_no_damage, is_severe_damage
from crashframe.operators import flag_any, rank_slice, smallest_per_key, top_per_group, top_values
from crashframe.schema import (
    CONTRIB_FACTOR_COLUMNS,
    LICENSED_DRIVER_TYPES,
    PLACEHOLDER_BODY_STYLES,
    PLACEHOLDER_ETHNICITIES,
    TWO_WHEELER_STYLES,
    UNIT_KEY,
)
from crashframe.sources.tables import CrashTables

K = list(UNIT_KEY)


def multi_male_fatality_crashes(t: CrashTables, min_males: int = 3) -> DataFrame:
    """Number of crashes in which at least ``min_males`` (default: more than two)
    male persons were killed.

    A person row counts when PRSN_GNDR_ID is exactly MALE and its own
    DEATH_CNT is exactly 1.  Repeated rows count once.
    """
    killed = t.distinct("persons").where(
        (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") == 1))
    crashes = killed.groupBy("CRASH_ID").count().where(F.col("count") >= min_males)
    return crashes.agg(F.count(F.lit(1)).alias("NO_OF_CRASHES_OF_MALE_DEATH_GT_2"))


MULTI_MALE_FATALITY_CRASHES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS NO_OF_CRASHES_OF_MALE_DEATH_GT_2
FROM (SELECT CRASH_ID FROM (SELECT DISTINCT * FROM persons) p
      WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1
      GROUP BY CRASH_ID HAVING count(*) > 2) t
"""


def two_wheeler_count(t: CrashTables) -> DataFrame:
    """Distinct VINs of units whose body style is exactly a two-wheeler style.

    Only the body style is tested (charges are not consulted); a null VIN
    does not count and a vehicle in several crashes counts once.
    """
    bikes = t.raw("units").where(F.col("VEH_BODY_STYL_ID").isin(list(TWO_WHEELER_STYLES)))
    return bikes.agg(F.count_distinct("VIN").alias("NO_OF_DISTINCT_TWO_WHEELERS"))


TWO_WHEELER_COUNT_SQL = """
SELECT CAST(count(DISTINCT VIN) AS BIGINT) AS NO_OF_DISTINCT_TWO_WHEELERS
FROM units WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""


def top_makes_driver_death_no_airbag(t: CrashTables, k: int = 5) -> DataFrame:
    """Top makes by distinct VINs among cars whose driver died with no airbag.

    A unit qualifies when its body style contains CAR and it has a person
    whose type contains DRIVER, whose airbag is exactly NOT DEPLOYED and whose
    own DEATH_CNT is 1.  The person side only decides existence, so it is a
    semi-join and never multiplies unit rows.
    """
    drivers = t.raw("persons").where(
        F.col("PRSN_TYPE_ID").contains("DRIVER")
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
        & (F.col("DEATH_CNT") == 1)).select(*K).distinct()
    cars = (t.raw("units").where(F.col("VEH_BODY_STYL_ID").contains("CAR"))
            .select(*K, "VEH_MAKE_ID", "VIN").distinct())
    per_make = (cars.join(drivers, K, "left_semi").groupBy("VEH_MAKE_ID")
                .agg(F.count_distinct("VIN").alias("COUNT_OF_VEHICLES_PER_VEH_MAKE")))
    return top_values(per_make, ["VEH_MAKE_ID"], k, "COUNT_OF_VEHICLES_PER_VEH_MAKE")


TOP_MAKES_DRIVER_DEATH_NO_AIRBAG_SQL = """
SELECT u.VEH_MAKE_ID, CAST(count(DISTINCT u.VIN) AS BIGINT) AS COUNT_OF_VEHICLES_PER_VEH_MAKE
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE contains(p.PRSN_TYPE_ID, 'DRIVER') AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
  AND p.DEATH_CNT = 1 AND contains(u.VEH_BODY_STYL_ID, 'CAR')
GROUP BY u.VEH_MAKE_ID
ORDER BY 2 DESC, 1 ASC NULLS FIRST
LIMIT 5
"""


def licensed_hit_and_run_count(t: CrashTables) -> DataFrame:
    """Distinct VINs of hit-and-run units whose driver holds a licence class.

    The unit's VEH_HNR_FL must be exactly Y and some person of the unit must
    have a type containing DRIVER and a licence class containing CLASS.
    """
    licensed = t.raw("persons").where(
        F.col("PRSN_TYPE_ID").contains("DRIVER")
        & F.col("DRVR_LIC_CLS_ID").contains("CLASS")).select(*K).distinct()
    hnr = t.raw("units").where(F.col("VEH_HNR_FL") == "Y").select(*K, "VIN").distinct()
    return (hnr.join(licensed, K, "left_semi")
            .agg(F.count_distinct("VIN").alias("NO_OF_VEHICLES")))


LICENSED_HIT_AND_RUN_COUNT_SQL = """
SELECT CAST(count(DISTINCT u.VIN) AS BIGINT) AS NO_OF_VEHICLES
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE u.VEH_HNR_FL = 'Y' AND contains(p.PRSN_TYPE_ID, 'DRIVER')
  AND contains(p.DRVR_LIC_CLS_ID, 'CLASS')
"""


def crashes_without_female(t: CrashTables) -> DataFrame:
    """Crashes that have person rows, none with PRSN_GNDR_ID exactly FEMALE."""
    persons = t.raw("persons")
    return (persons.groupBy("CRASH_ID")
            .agg(flag_any(F.col("PRSN_GNDR_ID") == "FEMALE").alias("_female"))
            .where(~F.col("_female")).select("CRASH_ID"))


CRASHES_WITHOUT_FEMALE_SQL = """
SELECT CRASH_ID FROM persons GROUP BY CRASH_ID
HAVING count(CASE WHEN PRSN_GNDR_ID = 'FEMALE' THEN 1 END) = 0
"""


def top_state_without_females(t: CrashTables) -> DataFrame:
    """Registration state credited with the most crashes without a female person.

    A crash needs at least one person row (a crash without person rows does
    not qualify).  Each qualifying crash is credited to the state of its
    lowest-numbered unit, the smallest state (null first) if that unit has
    several rows.  The registration state stands in for where the crash was.

    Unit rows and person rows are tagged, unioned and grouped once by
    CRASH_ID, so one shuffle answers "has persons", "has a female" and "first
    unit's state" together.
    """
    unit_type = "struct<UNIT_NBR:int,VEH_LIC_STATE_ID:string>"
    units = t.raw("units").select(
        "CRASH_ID", F.struct("UNIT_NBR", "VEH_LIC_STATE_ID").alias("_unit"),
        F.lit(False).alias("_person"), F.lit(False).alias("_female"))
    persons = t.raw("persons").select(
        "CRASH_ID", F.lit(None).cast(unit_type).alias("_unit"), F.lit(True).alias("_person"),
        F.coalesce(F.col("PRSN_GNDR_ID") == "FEMALE", F.lit(False)).alias("_female"))
    per_crash = (units.unionByName(persons).groupBy("CRASH_ID")
                 .agg(F.min("_unit").alias("_unit"), F.bool_or("_person").alias("_person"),
                      F.bool_or("_female").alias("_female")))
    credited = (per_crash.where(F.col("_person") & ~F.col("_female") & F.col("_unit").isNotNull())
                .select(F.col("_unit.VEH_LIC_STATE_ID").alias("VEH_LIC_STATE_ID")))
    return top_values(credited.groupBy("VEH_LIC_STATE_ID").count(), ["VEH_LIC_STATE_ID"], 1)


TOP_STATE_WITHOUT_FEMALES_SQL = """
WITH q AS (
  SELECT CRASH_ID FROM persons GROUP BY CRASH_ID
  HAVING count(CASE WHEN PRSN_GNDR_ID = 'FEMALE' THEN 1 END) = 0),
c AS (
  SELECT VEH_LIC_STATE_ID FROM (
    SELECT VEH_LIC_STATE_ID, row_number() OVER (
      PARTITION BY CRASH_ID ORDER BY UNIT_NBR, VEH_LIC_STATE_ID NULLS FIRST) AS rn
    FROM units WHERE CRASH_ID IN (SELECT CRASH_ID FROM q)) WHERE rn = 1)
SELECT VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS "count" FROM c
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 1
"""


def makes_ranked_by_casualties(t: CrashTables, lo: int = 3, hi: int = 5) -> DataFrame:
    """Makes numbered ``lo`` to ``hi`` by injuries plus deaths summed over units.

    A row adds TOT_INJRY_CNT + DEATH_CNT, which is null (adds nothing) when
    either is null.  Null totals rank last; ties go to the smaller make.
    """
    casualties = F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")
    per_make = (t.distinct("units").groupBy("VEH_MAKE_ID")
                .agg(F.sum(casualties).alias("TOTAL_INJURIES_VEH_MAKEID")))
    order = [F.col("TOTAL_INJURIES_VEH_MAKEID").desc_nulls_last(),
             F.col("VEH_MAKE_ID").asc_nulls_first()]
    return rank_slice(per_make, order, lo, hi, "row")


MAKES_RANKED_BY_CASUALTIES_SQL = """
WITH m AS (
  SELECT VEH_MAKE_ID,
         CAST(sum(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS TOTAL_INJURIES_VEH_MAKEID
  FROM (SELECT DISTINCT * FROM units) GROUP BY 1),
r AS (
  SELECT *, CAST(row_number() OVER (
    ORDER BY TOTAL_INJURIES_VEH_MAKEID DESC NULLS LAST, VEH_MAKE_ID ASC NULLS FIRST) AS INTEGER) AS "row"
  FROM m)
SELECT * FROM r WHERE "row" BETWEEN 3 AND 5 ORDER BY "row"
"""


def top_ethnicity_by_body_style(t: CrashTables, keep_count: bool = False) -> DataFrame:
    """Most frequent ethnicity among persons of each body style's units.

    Every (person row, unit row) pair on equal crash and unit counts.  Each
    side is first reduced to counts per (unit, value), and the pair count is
    the product of the two; a unit with very many rows therefore never fans
    out into all its pairs.
    """
    persons = (t.distinct("persons")
               .where(F.col("PRSN_ETHNICITY_ID").isNotNull()
                      & ~F.col("PRSN_ETHNICITY_ID").isin(list(PLACEHOLDER_ETHNICITIES)))
               .groupBy(*K, "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("_np")))
    units = (t.distinct("units")
             .where(F.col("VEH_BODY_STYL_ID").isNotNull()
                    & ~F.col("VEH_BODY_STYL_ID").isin(list(PLACEHOLDER_BODY_STYLES)))
             .groupBy(*K, "VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("_nu")))
    counts = (persons.join(units, K).groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
              .agg(F.sum(F.col("_np") * F.col("_nu")).alias("count")))
    return top_per_group(counts, ["VEH_BODY_STYL_ID"], "PRSN_ETHNICITY_ID",
                         keep_count="count" if keep_count else None)


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
WITH pu AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
  FROM (SELECT DISTINCT * FROM persons) p
  JOIN (SELECT DISTINCT * FROM units) u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')),
c AS (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS n FROM pu GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, row_number() OVER (
    PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID) AS rn FROM c)
WHERE rn = 1
"""


def top_alcohol_zip_codes(t: CrashTables, k: int = 5, keep_count: bool = False) -> DataFrame:
    """Top driver ZIP codes by crashes of cars with alcohol as a factor.

    A (unit, person) pair qualifies when the person's DRVR_ZIP is not null,
    the unit's body style contains CAR and a contributing factor contains
    ALCOHOL.  Each crash is credited once, to the ZIP of its qualifying pair
    with the lowest unit number, then the smallest ZIP.
    """
    units = (t.raw("units")
             .where(F.col("VEH_BODY_STYL_ID").contains("CAR")
                    & any_contains(CONTRIB_FACTOR_COLUMNS, "ALCOHOL"))
             .select(*K).distinct())
    persons = t.raw("persons").where(F.col("DRVR_ZIP").isNotNull()).select(*K, "DRVR_ZIP").distinct()
    pairs = persons.join(units, K, "left_semi")
    credited = smallest_per_key(pairs, ["CRASH_ID"], ["UNIT_NBR", "DRVR_ZIP"])
    top = top_values(credited.groupBy("DRVR_ZIP").count(), ["DRVR_ZIP"], k)
    return top if keep_count else top.select("DRVR_ZIP")


TOP_ALCOHOL_ZIP_CODES_SQL = """
WITH pr AS (
  SELECT p.CRASH_ID, p.UNIT_NBR, p.DRVR_ZIP
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.DRVR_ZIP IS NOT NULL AND contains(u.VEH_BODY_STYL_ID, 'CAR')
    AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL')
         OR contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL'))),
c AS (
  SELECT DRVR_ZIP FROM (
    SELECT DRVR_ZIP, row_number() OVER (PARTITION BY CRASH_ID ORDER BY UNIT_NBR, DRVR_ZIP) AS rn
    FROM pr) WHERE rn = 1)
SELECT DRVR_ZIP FROM c GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5
"""


def severe_insured_no_property_damage(t: CrashTables) -> DataFrame:
    """Crashes with a badly damaged insured car and no recorded property damage.

    A unit qualifies when a damage scale is level 5, 6 or 7, its financial
    responsibility contains INSURANCE and its body style contains CAR.  Its
    crash counts unless every one of the crash's damages rows names real
    damage: a crash with no damages row, or with at least one null or exactly
    NONE row, counts.  Written as an anti-join against the crashes whose rows
    are all real damage.
    """
    cars = (t.raw("units")
            .where(is_severe_damage() & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
                   & F.col("VEH_BODY_STYL_ID").contains("CAR"))
            .select("CRASH_ID").distinct())
    all_real = (t.raw("damages").groupBy("CRASH_ID")
                .agg(flag_any(is_no_damage()).alias("_none"))
                .where(~F.col("_none")).select("CRASH_ID"))
    return (cars.join(all_real, "CRASH_ID", "left_anti")
            .agg(F.count_distinct("CRASH_ID").alias("COUNT_OF_DISTINCT_CRASH_IDS")))


SEVERE_INSURED_NO_PROPERTY_DAMAGE_SQL = """
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS COUNT_OF_DISTINCT_CRASH_IDS
FROM units u
WHERE (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
       OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND contains(u.FIN_RESP_TYPE_ID, 'INSURANCE') AND contains(u.VEH_BODY_STYL_ID, 'CAR')
  AND (NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
       OR EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID
                  AND (d.DAMAGED_PROPERTY IS NULL OR d.DAMAGED_PROPERTY = 'NONE')))
"""


def _charge_flags(t: CrashTables) -> DataFrame:
    """One row per charged unit, flagging whether any charge mentions SPEED."""
    return (t.raw("charges").groupBy(*K)
            .agg(flag_any(F.col("CHARGE").contains("SPEED")).alias("_speeding")))


def state_and_color_counts(t: CrashTables) -> DataFrame:
    """Units per registration state and per colour: ``kind`` (state or color), ``value``, ``count``.

    States are counted over units with a charges row, without those written as
    integer literals (null and NA stay); colours over all units, without null
    and NA.  A unit counts for its smallest state, null first, and its smallest
    colour.  One aggregate of the units gives both.
    """
    state = F.when(~is_integer_literal("VEH_LIC_STATE_ID"),
                   F.struct(F.lit("state").alias("kind"), F.col("VEH_LIC_STATE_ID").alias("value")))
    color = F.when(F.col("VEH_COLOR_ID") != "NA",
                   F.struct(F.lit("color").alias("kind"), F.col("VEH_COLOR_ID").alias("value")))
    units = (t.raw("units").groupBy(*K).agg(F.min(state).alias("_state"), F.min(color).alias("_color"))
             .join(_charge_flags(t), K, "left"))
    chosen = F.array(F.when(F.col("_speeding").isNotNull(), F.col("_state")), F.col("_color"))
    return units.select(F.explode(F.array_compact(chosen)).alias("_c")).groupBy("_c.kind", "_c.value").count()


def top_speeding_makes(t: CrashTables, k: int = 5, n_states: int = 25, n_colors: int = 10,
                       keep_count: bool = False) -> DataFrame:
    """Top makes of speeding-charged units with licensed drivers.

    A unit qualifies when one of its rows has a state among the ``n_states``
    states with most charged units and a colour among the ``n_colors``
    commonest colours, one of its charges contains SPEED, and one of its
    persons has a licence type of DRIVER LICENSE or COMMERCIAL DRIVER LIC.
    Qualifying units are counted per make (the smallest make of the unit's
    qualifying rows).  The two top lists stay DataFrames: they are joined
    back as broadcast semi-joins, whose size is bounded by ``n_states`` and
    ``n_colors`` rows, and nothing is collected to the Spark driver.
    """
    counts = state_and_color_counts(t)
    states, colors = [F.broadcast(top_values(counts.where(F.col("kind") == kind), ["value"], k).select(F.col("value").alias(column)))
                      for kind, column, k in (("state", "VEH_LIC_STATE_ID", n_states), ("color", "VEH_COLOR_ID", n_colors))]
    speeding = _charge_flags(t).where("_speeding").select(*K)
    licensed = (t.raw("persons")
                .where(F.col("DRVR_LIC_TYPE_ID").isin(list(LICENSED_DRIVER_TYPES))).select(*K).distinct())
    units = (t.raw("units").select(*K, "VEH_MAKE_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID").distinct()
             .join(states, "VEH_LIC_STATE_ID", "left_semi")
             .join(colors, "VEH_COLOR_ID", "left_semi")
             .join(speeding, K, "left_semi")
             .join(licensed, K, "left_semi"))
    per_unit = smallest_per_key(units, K, ["VEH_MAKE_ID"])
    top = top_values(per_unit.groupBy("VEH_MAKE_ID").count(), ["VEH_MAKE_ID"], k)
    return top if keep_count else top.select("VEH_MAKE_ID")


# Integer-literal test in DuckDB matching Spark's lenient int cast.
_DUCK_INT_LITERAL = (
    "(regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') AND "
    "TRY_CAST(regexp_replace({c}, '\\s', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)")

TOP_SPEEDING_MAKES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
st AS (
  SELECT VEH_LIC_STATE_ID FROM (
    SELECT VEH_LIC_STATE_ID, row_number() OVER (
      PARTITION BY CRASH_ID, UNIT_NBR ORDER BY VEH_LIC_STATE_ID NULLS FIRST) AS rn
    FROM u
    WHERE EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
      AND NOT coalesce(""" + _DUCK_INT_LITERAL.format(c="VEH_LIC_STATE_ID") + """, false))
  WHERE rn = 1),
top_states AS (SELECT VEH_LIC_STATE_ID FROM st GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS FIRST LIMIT 25),
co AS (SELECT CRASH_ID, UNIT_NBR, min(VEH_COLOR_ID) AS VEH_COLOR_ID FROM u
       WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1, 2),
top_colors AS (SELECT VEH_COLOR_ID FROM co GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
q AS (
  SELECT VEH_MAKE_ID, row_number() OVER (
    PARTITION BY CRASH_ID, UNIT_NBR ORDER BY VEH_MAKE_ID NULLS FIRST) AS rn
  FROM u
  WHERE VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM top_states)
    AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM top_colors)
    AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
                AND contains(c.CHARGE, 'SPEED'))
    AND EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')))
SELECT VEH_MAKE_ID FROM q WHERE rn = 1 GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS FIRST LIMIT 5
"""

# The ten standard analyses in their customary order.
STANDARD_ANALYSES = {
    "multi_male_fatality_crashes": multi_male_fatality_crashes,
    "two_wheeler_count": two_wheeler_count,
    "top_makes_driver_death_no_airbag": top_makes_driver_death_no_airbag,
    "licensed_hit_and_run_count": licensed_hit_and_run_count,
    "top_state_without_females": top_state_without_females,
    "makes_ranked_by_casualties": makes_ranked_by_casualties,
    "top_ethnicity_by_body_style": top_ethnicity_by_body_style,
    "top_alcohol_zip_codes": top_alcohol_zip_codes,
    "severe_insured_no_property_damage": severe_insured_no_property_damage,
    "top_speeding_makes": top_speeding_makes,
}

# The tables each standard analysis reads.
ANALYSIS_INPUTS = {
    "multi_male_fatality_crashes": ("persons",),
    "two_wheeler_count": ("units",),
    "top_makes_driver_death_no_airbag": ("persons", "units"),
    "licensed_hit_and_run_count": ("persons", "units"),
    "top_state_without_females": ("persons", "units"),
    "makes_ranked_by_casualties": ("units",),
    "top_ethnicity_by_body_style": ("persons", "units"),
    "top_alcohol_zip_codes": ("persons", "units"),
    "severe_insured_no_property_damage": ("damages", "units"),
    "top_speeding_makes": ("charges", "persons", "units"),
}
