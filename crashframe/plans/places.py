"""Jobs that compare where and when crashes happened.

Both jobs find neighbours by joining on cells of a grid, never by comparing
all crashes, and both are built so that a busy place does not multiply the
work: hot spots work on distinct points, of which a cell of whole metres holds
a bounded number, and secondary crashes look back only as far as the latest
crash already known to be near.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.predicates import utc_micros
from crashframe.operators.graph import connected_components
from crashframe.session import ensure_checkpoint_dir

CELL = ["_cx", "_cy"]
MINUTE_US = 60_000_000


def _placed(crashes: DataFrame) -> DataFrame:
    """Crashes with a known place; 0, 0 is a placeholder."""
    return crashes.where(F.col("X_M").isNotNull() & F.col("Y_M").isNotNull() & ((F.col("X_M") != 0) | (F.col("Y_M") != 0)))


def _cell(column: str | Column, side: float) -> Column:
    return F.floor((F.col(column) if isinstance(column, str) else column) / F.lit(float(side)))


def _reached(column: str, within_m: float) -> Column:
    """Both cells, ``2 * within_m`` wide, in which values within ``within_m`` can lie: one row each."""
    return F.explode(F.sequence(_cell(F.col(column) - within_m, 2 * within_m), _cell(F.col(column) + within_m, 2 * within_m)))


def _square(a: str, b: str) -> Column:
    difference = F.col(a).cast("double") - F.col(b)
    return difference * difference


def _shifted(df: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Every row once per step, its cell moved by that step."""
    step = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps]))
    return df.withColumn("_step", step).withColumns(
        {"_cx": F.col("_cx") + F.col("_step.x"), "_cy": F.col("_cy") + F.col("_step.y")}).drop("_step")


def _links(dense: DataFrame, along: str, across: str, steps: list[tuple[int, int]], radius_m: float) -> DataFrame:
    """Pairs of cells, the second further on ``along``, with points near each other.

    In each line of a cell only the point closest to the other cell can decide
    this, so a cell takes part with one point a line.
    """
    lines = dense.groupBy(*CELL, "_node", across).agg(F.min(along).alias("_first"), F.max(along).alias("_last"))
    before = _shifted(lines.select(*CELL, F.col("_node").alias("u"), F.col(across).alias("_a"), "_last"), steps)
    after = lines.select(*CELL, F.col("_node").alias("v"), F.col(across).alias("_b"), "_first")
    return (before.join(after, CELL)
            .where(_square("_a", "_b") + _square("_first", "_last") <= radius_m * radius_m)
            .select("u", "v").distinct())


def crash_hotspots(crashes: DataFrame, radius_m: float = 50, min_crashes: int = 10) -> DataFrame:
    """Connected dense areas, with their crashes, fatal crashes and centre.

    A crash is dense when ``min_crashes`` crashes, itself included, lie within
    ``radius_m``.  Any two points of a cell are that near, so a cell with enough
    crashes is dense as a whole, the dense points of a cell are always connected,
    and only links between neighbouring cells remain to be followed.  The points
    of other cells are compared with their surroundings in four wider cells.
    """
    ensure_checkpoint_dir(crashes.sparkSession)
    side = radius_m / math.sqrt(2)
    in_cell = Window.partitionBy(*CELL)
    points = (_placed(crashes).groupBy("X_M", "Y_M")
              .agg(F.min("CRASH_ID").alias("_id"), F.count(F.lit(1)).alias("_crashes"),
                   F.count_if(F.col("CRASH_SEV_ID") == "FATAL").alias("_fatal"))
              .withColumns({"_cx": _cell("X_M", side), "_cy": _cell("Y_M", side)})
              .withColumn("_in_cell", F.sum("_crashes").over(in_cell)).checkpoint())
    reach = [(x, y) for x in range(-2, 3) for y in range(-2, 3) if abs(x) + abs(y) < 4]

    others = points.select(_cell("X_M", 2 * radius_m).alias("_cx"), _cell("Y_M", 2 * radius_m).alias("_cy"),
                           F.col("X_M").alias("_x"), F.col("Y_M").alias("_y"), F.col("_crashes").alias("_n"))
    own = ["X_M", "Y_M", "_id", "_crashes", "_fatal"]
    thin = (points.where(F.col("_in_cell") < min_crashes).select(*own)
            .withColumn("_cx", _reached("X_M", radius_m)).withColumn("_cy", _reached("Y_M", radius_m)).join(others, CELL)
            .where(_square("X_M", "_x") + _square("Y_M", "_y") <= radius_m * radius_m)
            .groupBy(*own).agg(F.sum("_n").alias("_near")).where(F.col("_near") >= min_crashes)
            .select(*own, _cell("X_M", side).alias("_cx"), _cell("Y_M", side).alias("_cy")))
    dense = (points.where(F.col("_in_cell") >= min_crashes).select(*own, *CELL).unionByName(thin)
             .withColumn("_node", F.min("_id").over(in_cell)).checkpoint())

    links = (_links(dense, "Y_M", "X_M", [s for s in reach if s[1] > 0], radius_m)
             .union(_links(dense, "X_M", "Y_M", [(1, 0), (2, 0)], radius_m)))
    areas = connected_components(links).withColumnRenamed("node", "_node")
    center = {axis: F.sum(F.col(axis).cast("double") * F.col("_crashes")) / F.sum("_crashes") for axis in ("X_M", "Y_M")}
    return (dense.join(areas, "_node", "left")
            .groupBy(F.coalesce("component", "_node").alias("hotspot_id"))
            .agg(F.sum("_crashes").alias("crashes"), F.sum("_fatal").alias("fatal_crashes"),
                 center["X_M"].alias("center_x"), center["Y_M"].alias("center_y")))


CRASH_HOTSPOTS_SQL = """
WITH RECURSIVE p AS (SELECT *, CAST(X_M AS DOUBLE) AS x, CAST(Y_M AS DOUBLE) AS y FROM crashes
  WHERE X_M IS NOT NULL AND Y_M IS NOT NULL AND NOT (X_M = 0 AND Y_M = 0)),
near AS (SELECT a.CRASH_ID AS a, b.CRASH_ID AS b FROM p a JOIN p b
  ON b.x BETWEEN a.x - 50 AND a.x + 50 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 2500),
dense AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 10),
link AS (SELECT a, b FROM near WHERE a IN (SELECT id FROM dense) AND b IN (SELECT id FROM dense)),
walk AS (SELECT id, id AS root FROM dense
  UNION SELECT link.b, walk.root FROM walk JOIN link ON link.a = walk.id WHERE link.b > walk.root),
area AS (SELECT id, min(root) AS hotspot_id FROM walk GROUP BY id)
SELECT hotspot_id, count(*) AS crashes, count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS fatal_crashes,
       avg(x) AS center_x, avg(y) AS center_y
FROM area JOIN p ON p.CRASH_ID = area.id GROUP BY hotspot_id
"""


def secondary_crashes(crashes: DataFrame, within_m: float = 1500, within_minutes: int = 120) -> DataFrame:
    """Crashes shortly after and close to an earlier one, with the latest such crash.

    The latest earlier crash in the same small cell is near enough for certain,
    so nothing before it can be the answer.  The time left to search decides how
    long the time slots are that a crash is compared with: a crash at a busy
    place meets the last minutes of its surroundings, one at a quiet place the
    whole two hours.
    """
    limit = within_minutes * MINUTE_US
    time_type = crashes.schema["CRASH_TIME"].dataType.simpleString()
    timed = (_placed(crashes).where(F.col("CRASH_TIME").isNotNull())
             .select("CRASH_ID", "X_M", "Y_M", utc_micros(time_type, "CRASH_TIME").alias("_t")))
    small = within_m / math.sqrt(2)
    before = (Window.partitionBy(_cell("X_M", small), _cell("Y_M", small), _cell("_t", limit))
              .orderBy("_t").rangeBetween(Window.unboundedPreceding, -1))
    length = F.expr(f"shiftleft({MINUTE_US}L, _level)")
    later = (timed.withColumn("_back", F.coalesce(F.col("_t") - F.max("_t").over(before), F.lit(limit)))
             .withColumn("_level", F.greatest(F.ceil(F.log2(F.col("_back") / MINUTE_US)), F.lit(0)).cast("int"))
             .withColumn("_slot", F.explode(F.sequence(F.floor((F.col("_t") - F.col("_back")) / length),
                                                       F.floor((F.col("_t") - 1) / length))))
             .withColumn("_cx", _reached("X_M", within_m)).withColumn("_cy", _reached("Y_M", within_m)))
    levels = F.sequence(F.lit(0), F.lit(math.ceil(math.log2(within_minutes))))
    earlier = (timed.groupBy(F.col("X_M").alias("_x"), F.col("Y_M").alias("_y"), F.col("_t").alias("_then"))
               .agg(F.min("CRASH_ID").alias("_first"))
               .withColumn("_level", F.explode(levels)).withColumn("_slot", F.floor(F.col("_then") / length))
               .withColumns({"_cx": _cell("_x", 2 * within_m), "_cy": _cell("_y", 2 * within_m)}))
    distance = _square("X_M", "_x") + _square("Y_M", "_y")
    found = (later.join(earlier, ["_level", "_slot", *CELL])
             .where((F.col("_then") < F.col("_t")) & (F.col("_then") >= F.col("_t") - F.col("_back"))
                    & (distance <= within_m * within_m))
             .groupBy("CRASH_ID")
             .agg(F.min(F.struct((F.col("_t") - F.col("_then")).alias("us"), distance.alias("d"), "_first")).alias("_best")))
    return found.select("CRASH_ID", F.col("_best._first").alias("primary_crash_id"),
                        (F.col("_best.us") / 1e6).alias("seconds_after"), F.sqrt("_best.d").alias("distance_m"))


SECONDARY_CRASHES_SQL = """
WITH p AS (SELECT CRASH_ID, CRASH_TIME, CAST(X_M AS DOUBLE) AS x, CAST(Y_M AS DOUBLE) AS y FROM crashes
  WHERE CRASH_TIME IS NOT NULL AND X_M IS NOT NULL AND Y_M IS NOT NULL AND NOT (X_M = 0 AND Y_M = 0)),
j AS (SELECT b.CRASH_ID, a.CRASH_ID AS primary_crash_id, epoch_us(b.CRASH_TIME) - epoch_us(a.CRASH_TIME) AS us,
             (a.x - b.x) ** 2 + (a.y - b.y) ** 2 AS d
      FROM p a JOIN p b ON a.CRASH_TIME < b.CRASH_TIME AND a.CRASH_TIME >= b.CRASH_TIME - INTERVAL 120 MINUTE)
SELECT CRASH_ID, primary_crash_id, us / 1e6 AS seconds_after, sqrt(d) AS distance_m FROM j WHERE d <= 2250000
QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY us, d, primary_crash_id) = 1
"""
