"""The network of drivers who crashed together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.session import ensure_checkpoint_dir

DAMPING = 0.85
#: Largest error of a score, relative to the score.
TOLERANCE = 0.001


def driver_crash_network(driver_ids: DataFrame) -> DataFrame:
    """How central each driver is among drivers who crashed together: linked drivers, shared crashes and a score.

    A driver passes on 85% of its score, shared among its links by their
    number of common crashes.  Scores travel from drivers to their crashes and
    back, so a crash with many drivers costs no more than its rows, never all
    of its pairs.  Drivers with a single crash all score the same there, which
    follows from the others' scores.  So only drivers with several crashes are
    solved for, and of these only such as meet another one send their scores.
    """
    ensure_checkpoint_dir(driver_ids.sparkSession)
    one = F.count(F.lit(1))
    present = driver_ids.where(F.col("DRIVER_ID").isNotNull() & F.col("CRASH_ID").isNotNull()).select("DRIVER_ID", "CRASH_ID").distinct()
    shared = present.groupBy("CRASH_ID").agg(one.alias("drivers")).where(F.col("drivers") > 1)
    links = present.join(shared, "CRASH_ID")
    drivers = links.groupBy("DRIVER_ID").agg(one.alias("shared_crashes"), F.sum(F.col("drivers") - 1).alias("weight"))
    links = links.join(drivers, "DRIVER_ID").checkpoint()

    often = links.where(F.col("shared_crashes") > 1)
    often = often.join(often.groupBy("CRASH_ID").agg(one.alias("repeaters")), "CRASH_ID").checkpoint()
    met = often.where(F.col("repeaters") > 1).select("CRASH_ID", "DRIVER_ID")
    again = (met.join(met.select("CRASH_ID", F.col("DRIVER_ID").alias("other")), "CRASH_ID")
             .where(F.col("DRIVER_ID") != F.col("other")).groupBy("DRIVER_ID", "other").agg(one.alias("n"))
             .where(F.col("n") > 1).groupBy("DRIVER_ID").agg(F.sum(F.col("n") - 1).alias("counted_again")))

    solved = _solved(often)
    repeaters = (often.select("DRIVER_ID", "weight", "shared_crashes").distinct().join(solved, "DRIVER_ID").join(again, "DRIVER_ID", "left")
                 .select("DRIVER_ID", (F.col("weight") - F.coalesce("counted_again", F.lit(0))).alias("linked_drivers"), "shared_crashes",
                         (F.col("u") * F.col("weight")).alias("score")))
    crashes = (often.select("CRASH_ID", "DRIVER_ID").join(solved, "DRIVER_ID")
               .groupBy("CRASH_ID").agg(F.sum("u").alias("total"), one.alias("repeaters")))
    singles = F.col("drivers") - F.col("repeaters")
    score = F.col("weight") * (1 - DAMPING + DAMPING * F.col("total")) / (F.col("weight") - DAMPING * (singles - 1))
    return repeaters.union(links.where(F.col("shared_crashes") == 1).join(crashes, "CRASH_ID", "left")
                           .select("DRIVER_ID", "weight", "shared_crashes", F.coalesce(score, F.lit(1.0))))


def _solved(often: DataFrame) -> DataFrame:
    """``u``, the score per weight, of every driver with several crashes, given all links of these drivers.

    The equations are u = (0.15 + 0.85 * sum of the neighbours' u) / weight.  With
    the drivers of a single crash put in terms of the others, they become
    u = (given + 0.85 * sum of the others' u, times the crash's ``gain``) / own.
    Chebyshev's method solves them.  No u is further off, relative to itself, than
    the largest part of ``given`` by which an equation fails, so this ends the steps.
    """
    singles = F.col("drivers") - F.col("repeaters")
    echo = singles / (F.col("drivers") - 1 - DAMPING * (singles - 1))
    links = often.withColumn("echo", echo).withColumn("gain", 1 + DAMPING * F.col("echo"))
    meets = F.col("repeaters") > 1
    now = (links.groupBy("DRIVER_ID", "weight")
           .agg((1 - DAMPING + DAMPING * (1 - DAMPING) * F.sum("echo")).alias("given"), (F.col("weight") - DAMPING * DAMPING * F.sum("echo")).alias("own"),
                F.sum(F.when(meets, F.col("gain")).otherwise(0.0)).alias("gains")).checkpoint())
    alone = now.where(F.col("gains") == 0).select("DRIVER_ID", (F.col("given") / F.col("own")).alias("u"))
    now = now.where(F.col("gains") > 0).select("DRIVER_ID", "given", "own", "gains", (1 / F.col("weight")).alias("u"), F.lit(0.0).alias("before"))
    links = links.where(meets).select("CRASH_ID", "DRIVER_ID", "gain").checkpoint()
    omega, error = 1.0, 1.0
    while error > TOLERANCE:
        crashes = (links.join(now.select("DRIVER_ID", "u"), "DRIVER_ID")
                   .groupBy("CRASH_ID").agg(F.sum(F.col("gain") * F.col("u")).alias("total")))
        passed = links.select("CRASH_ID", "DRIVER_ID").join(crashes, "CRASH_ID").groupBy("DRIVER_ID").agg(F.sum("total").alias("total"))
        following = (F.col("given") + DAMPING * (F.col("total") - F.col("gains") * F.col("u"))) / F.col("own")
        now = now.join(passed, "DRIVER_ID").select(
            "DRIVER_ID", "given", "own", "gains", (omega * (following - F.col("before")) + F.col("before")).alias("u"), F.col("u").alias("before"),
            (F.abs(following - F.col("u")) * F.col("own") / F.col("given")).alias("error")).checkpoint()
        error = now.agg(F.max("error")).first()[0] or 0.0
        omega = 1 / (1 - DAMPING**2 / 2) if omega == 1 else 1 / (1 - DAMPING**2 * omega / 4)
    return alone.union(now.select("DRIVER_ID", F.col("before").alias("u")))
