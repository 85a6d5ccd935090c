"""Counts, sums and rankings over single crash tables.

All groupings run as partial (map-side) plus final aggregates, so a make or
state that holds a large share of the rows is summed inside each task before
the shuffle.  Distinct counts are planned by Spark as an aggregate on
(group, value) followed by one on group, which spreads a hot group over
many tasks by its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions import is_integer_literal
from crashframe.operators import most_frequent, rank_slice, smallest_per_key, top_per_group, top_values
from crashframe.schema import UNIT_KEY
from crashframe.sources.tables import CrashTables

K = list(UNIT_KEY)


def distinct_units(t: CrashTables) -> DataFrame:
    """Each distinct units row once, all columns unchanged (null equals null)."""
    return t.distinct("units")


DISTINCT_UNITS_SQL = "SELECT DISTINCT * FROM units"


def one_row_per_unit(t: CrashTables) -> DataFrame:
    """One row per (CRASH_ID, UNIT_NBR): make, colour, state and injuries of one row.

    The four values come together from the smallest of the unit's rows (by
    make, colour, state, injuries, null first), so amended and original rows
    are never mixed.
    """
    cols = ["VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "TOT_INJRY_CNT"]
    return smallest_per_key(t.raw("units").select(*K, *cols), K, cols)


def units_by_make_and_style(t: CrashTables) -> DataFrame:
    """Distinct unit rows per (make, body style); null is a value of its own."""
    return t.distinct("units").groupBy("VEH_MAKE_ID", "VEH_BODY_STYL_ID").count()


UNITS_BY_MAKE_AND_STYLE_SQL = """
SELECT VEH_MAKE_ID, VEH_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS "count"
FROM (SELECT DISTINCT * FROM units) GROUP BY 1, 2
"""


def injuries_by_state(t: CrashTables) -> DataFrame:
    """Sums of injuries and deaths over distinct unit rows per registration state."""
    return (t.distinct("units", ["VEH_LIC_STATE_ID", "TOT_INJRY_CNT", "DEATH_CNT"]).groupBy("VEH_LIC_STATE_ID")
            .agg(F.sum("TOT_INJRY_CNT").alias("total_injuries"),
                 F.sum("DEATH_CNT").alias("total_deaths")))


INJURIES_BY_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS total_injuries,
       CAST(sum(DEATH_CNT) AS BIGINT) AS total_deaths
FROM (SELECT DISTINCT * FROM units) GROUP BY 1
"""


def females_per_crash(t: CrashTables) -> DataFrame:
    """Female person rows and all person rows of each crash with persons."""
    return (t.distinct("persons").groupBy("CRASH_ID")
            .agg(F.count_if(F.col("PRSN_GNDR_ID") == "FEMALE").alias("female_rows"),
                 F.count(F.lit(1)).alias("person_rows")))


FEMALES_PER_CRASH_SQL = """
SELECT CRASH_ID, CAST(count(CASE WHEN PRSN_GNDR_ID = 'FEMALE' THEN 1 END) AS BIGINT) AS female_rows,
       CAST(count(*) AS BIGINT) AS person_rows
FROM (SELECT DISTINCT * FROM persons) GROUP BY 1
"""


def crashes_with_many_units(t: CrashTables, min_units: int = 5) -> DataFrame:
    """Crashes with at least ``min_units`` distinct unit numbers."""
    return (t.raw("units").groupBy("CRASH_ID")
            .agg(F.count_distinct("UNIT_NBR").alias("unit_count"))
            .where(F.col("unit_count") >= min_units))


CRASHES_WITH_MANY_UNITS_SQL = """
SELECT CRASH_ID, CAST(count(DISTINCT UNIT_NBR) AS BIGINT) AS unit_count
FROM units GROUP BY 1 HAVING count(DISTINCT UNIT_NBR) >= 5
"""


def distinct_vin_count(t: CrashTables) -> DataFrame:
    """Distinct non-null VIN texts over all units, compared exactly."""
    return t.raw("units").agg(F.count_distinct("VIN").alias("vin_count"))


DISTINCT_VIN_COUNT_SQL = "SELECT CAST(count(DISTINCT VIN) AS BIGINT) AS vin_count FROM units"


def distinct_vins_per_make(t: CrashTables) -> DataFrame:
    """Distinct non-null VINs per make; null is a make."""
    return t.raw("units").groupBy("VEH_MAKE_ID").agg(F.count_distinct("VIN").alias("vin_count"))


DISTINCT_VINS_PER_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(count(DISTINCT VIN) AS BIGINT) AS vin_count FROM units GROUP BY 1
"""


def state_death_rank_slice(t: CrashTables, lo: int = 1, hi: int = 10) -> DataFrame:
    """States numbered by total unit deaths (null totals last), numbers lo..hi."""
    per_state = (t.distinct("units", ["VEH_LIC_STATE_ID", "DEATH_CNT"]).groupBy("VEH_LIC_STATE_ID")
                 .agg(F.sum("DEATH_CNT").alias("total_deaths")))
    order = [F.col("total_deaths").desc_nulls_last(), F.col("VEH_LIC_STATE_ID").asc_nulls_first()]
    return rank_slice(per_state, order, lo, hi, "rank_nbr")


STATE_DEATH_RANK_SLICE_SQL = """
WITH s AS (SELECT VEH_LIC_STATE_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS total_deaths
           FROM (SELECT DISTINCT * FROM units) GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (
        ORDER BY total_deaths DESC NULLS LAST, VEH_LIC_STATE_ID ASC NULLS FIRST) AS INTEGER) AS rank_nbr
      FROM s)
SELECT * FROM r WHERE rank_nbr BETWEEN 1 AND 10 ORDER BY rank_nbr
"""


def top_make_per_state(t: CrashTables) -> DataFrame:
    """Most frequent make within each state, ties to the smaller make (null first)."""
    counts = t.distinct("units").groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID").count()
    return top_per_group(counts, ["VEH_LIC_STATE_ID"], "VEH_MAKE_ID", keep_count="unit_count")


TOP_MAKE_PER_STATE_SQL = """
WITH c AS (SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS n
           FROM (SELECT DISTINCT * FROM units) GROUP BY 1, 2)
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, CAST(n AS BIGINT) AS unit_count FROM (
  SELECT *, row_number() OVER (
    PARTITION BY VEH_LIC_STATE_ID ORDER BY n DESC, VEH_MAKE_ID ASC NULLS FIRST) AS rn FROM c)
WHERE rn = 1
"""


def top_charge_texts(t: CrashTables, k: int = 25) -> DataFrame:
    """The ``k`` most frequent exact charge texts over distinct charge rows."""
    counts = t.distinct("charges").groupBy("CHARGE").count()
    return top_values(counts, ["CHARGE"], k)


TOP_CHARGE_TEXTS_SQL = """
SELECT CHARGE, CAST(count(*) AS BIGINT) AS "count" FROM (SELECT DISTINCT * FROM charges)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 25
"""


def most_common_color(t: CrashTables) -> DataFrame:
    """The most frequent colour code over distinct unit rows; null and NA may win."""
    return most_frequent(t.distinct("units"), "VEH_COLOR_ID")


MOST_COMMON_COLOR_SQL = """
SELECT VEH_COLOR_ID, CAST(count(*) AS BIGINT) AS "count" FROM (SELECT DISTINCT * FROM units)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 1
"""


def top_colors_by_units(t: CrashTables, k: int = 10) -> DataFrame:
    """The ``k`` colours (null and NA left out) with most distinct units.

    A unit with rows of two colours counts under both.
    """
    units = (t.raw("units").where(F.col("VEH_COLOR_ID").isNotNull() & (F.col("VEH_COLOR_ID") != "NA"))
             .select(*K, "VEH_COLOR_ID").distinct())
    return top_values(units.groupBy("VEH_COLOR_ID").count(), ["VEH_COLOR_ID"], k)


def units_in_top_colors(t: CrashTables, k: int = 10) -> DataFrame:
    """Distinct unit rows whose colour is among the ``k`` colours with most units.

    The colour list is found from the data and joined back as a broadcast
    semi-join; it never holds more than ``k`` rows.
    """
    top = F.broadcast(top_colors_by_units(t, k).select("VEH_COLOR_ID"))
    return (t.distinct("units").join(top, "VEH_COLOR_ID", "left_semi")
            .select(*K, "VEH_COLOR_ID", "VEH_MAKE_ID"))


UNITS_IN_TOP_COLORS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
c AS (SELECT VEH_COLOR_ID, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS n FROM u
      WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1 ORDER BY n DESC, VEH_COLOR_ID LIMIT 10)
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID, VEH_MAKE_ID FROM u
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM c)
"""


def non_numeric_state_counts(t: CrashTables) -> DataFrame:
    """Distinct units per state, leaving out states written as 32-bit integers."""
    units = (t.raw("units").where(~is_integer_literal("VEH_LIC_STATE_ID"))
             .select("VEH_LIC_STATE_ID", *K).distinct())
    return units.groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("unit_count"))


NON_NUMERIC_STATE_COUNTS_SQL = """
SELECT VEH_LIC_STATE_ID, CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS unit_count
FROM units
WHERE NOT coalesce(regexp_matches(VEH_LIC_STATE_ID, '^\\s*[+-]?[0-9]+\\s*$')
      AND TRY_CAST(regexp_replace(VEH_LIC_STATE_ID, '\\s', '', 'g') AS HUGEINT)
          BETWEEN -2147483648 AND 2147483647, false)
GROUP BY 1
"""
