"""Who dies after a crash, how soon, and what protects people in the same vehicle."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.predicates import utc_micros
from crashframe.schema import PERSON_KEY, UNIT_KEY
from crashframe.session import ensure_checkpoint_dir

DAY = 86_400_000_000


def survival_after_crash(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Share of persons still alive so many days after the crash, for each person type (product-limit estimate).

    A person counts as observed until death or, for survivors, until the latest
    time in both tables.  Persons who die before their crash are left out, and
    so are those recorded as killed without a time of death.  All sums per type
    and day are small tables, whatever the number of persons.
    """
    crashed = utc_micros(crashes.schema["CRASH_TIME"].dataType.simpleString(), "CRASH_TIME")
    died = utc_micros(persons.schema["PRSN_DEATH_TIME"].dataType.simpleString(), "PRSN_DEATH_TIME")
    times = crashes.where(F.col("CRASH_TIME").isNotNull()).select("CRASH_ID", crashed.alias("crashed"))
    latest = max((t for t in (times.agg(F.max("crashed")).first()[0], persons.agg(F.max(died)).first()[0]) if t is not None), default=0)
    one = persons.groupBy(*PERSON_KEY).agg(F.min("PRSN_TYPE_ID").alias("PRSN_TYPE_ID"), F.min(died).alias("died"),
                                           F.max(F.col("DEATH_CNT") == 1).alias("killed"))
    known = one.join(times, "CRASH_ID").where(F.when(F.col("died").isNull(), ~F.coalesce("killed", F.lit(False))).otherwise(F.col("died") >= F.col("crashed")))
    day = F.floor((F.coalesce("died", F.lit(latest)) - F.col("crashed")) / DAY).cast("int")
    days = known.groupBy("PRSN_TYPE_ID", day.alias("day")).agg(F.count(F.lit(1)).alias("observed"), F.count("died").alias("deaths"))
    onwards = Window.partitionBy("PRSN_TYPE_ID").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("PRSN_TYPE_ID").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("at_risk", F.sum("observed").over(onwards)).where(F.col("deaths") > 0)
            .select("PRSN_TYPE_ID", "day", "at_risk", "deaths", F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far).alias("survival")))


SURVIVAL_AFTER_CRASH_SQL = """
WITH p AS (SELECT CRASH_ID, min(PRSN_TYPE_ID) AS PRSN_TYPE_ID, min(PRSN_DEATH_TIME) AS died, bool_or(DEATH_CNT = 1) AS killed
           FROM persons GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR),
l AS (SELECT greatest((SELECT max(CRASH_TIME) FROM crashes), (SELECT max(PRSN_DEATH_TIME) FROM persons)) AS latest),
d AS (SELECT PRSN_TYPE_ID, died, CAST(floor(epoch_us(coalesce(died, latest) - CRASH_TIME) / 86400000000) AS INT) AS day
      FROM p JOIN crashes USING (CRASH_ID), l WHERE CRASH_TIME IS NOT NULL
        AND CASE WHEN died IS NULL THEN killed IS NOT TRUE ELSE died >= CRASH_TIME END),
g AS (SELECT PRSN_TYPE_ID, day, count(*) AS observed, count(died) AS deaths FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(observed) OVER (PARTITION BY PRSN_TYPE_ID ORDER BY day DESC) AS BIGINT) AS at_risk FROM g)
SELECT PRSN_TYPE_ID, day, at_risk, deaths, product(1 - deaths / at_risk) OVER (PARTITION BY PRSN_TYPE_ID ORDER BY day) AS survival
FROM r WHERE deaths > 0
"""

#: Factor -> column, and the text that states it: all of it, or a part.
PROTECTION_FACTORS = {"unbelted": ("PRSN_REST_ID", "NONE", True), "no_helmet": ("PRSN_HELMET_ID", "NOT WORN", True),
                      "passenger": ("PRSN_TYPE_ID", "PASSENGER", False)}


def _ways(sizes: dict[tuple, int], dead: int) -> dict[tuple, float]:
    """In how many ways ``dead`` of a vehicle's persons can be chosen, as a logarithm, for each sum of their factors.

    ``sizes`` tells how many persons have each combination of factors.
    """
    ways = {(0, (0,) * len(next(iter(sizes)))): 1}
    for factors, persons in sizes.items():
        longer: Counter = Counter()
        for (chosen, sums), n in ways.items():
            for more in range(min(persons, dead - chosen) + 1):
                longer[chosen + more, tuple(s + more * f for s, f in zip(sums, factors))] += n * math.comb(persons, more)
        ways = longer
    return {sums: math.log(n) for (chosen, sums), n in ways.items() if chosen == dead}


def _fit(kinds: DataFrame, factors: int, penalty: float) -> np.ndarray:
    """Coefficients that minimise the summed negative log-likelihoods and the squares' penalty, by Newton's method.

    A row of ``kinds`` stands for ``vehicles`` alike ones.  Each step adds up
    values, slopes and curvatures where the rows are; only these sums come back.
    """
    def sums_at(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + factors + factors**2)
            for frame in frames:
                for sums, ways, observed, vehicles in zip(frame["sums"], frame["ways"], frame["observed"], frame["vehicles"]):
                    sums = np.array(sums).reshape(-1, factors)
                    weight = ways + sums @ coefficients
                    largest = weight.max()
                    share = np.exp(weight - largest)
                    value = largest + math.log(share.sum()) - observed @ coefficients
                    share /= share.sum()
                    mean = share @ sums
                    curve = (sums * share[:, None]).T @ sums - np.outer(mean, mean)
                    total += vehicles * np.concatenate(([value], mean - observed, curve.ravel()))
            yield pd.DataFrame({"place": range(len(total)), "total": total})

        rows = kinds.mapInPandas(add_up, "place int, total double").groupBy("place").agg(F.sum("total")).collect()
        total = np.zeros(1 + factors + factors**2)
        for place, value in rows:
            total[place] = value
        curve = total[1 + factors:].reshape(factors, factors) + 2 * penalty * np.eye(factors)
        return total[0] + penalty * coefficients @ coefficients, total[1:1 + factors] + 2 * penalty * coefficients, curve

    at = np.zeros(factors)
    value, slope, curve = sums_at(at)
    while True:
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-6:
            return at - step
        following = sums_at(at - step)
        while following[0] > value + 1e-9 * abs(value):  # too far
            step /= 2
            following = sums_at(at - step)
        at, (value, slope, curve) = at - step, following


def same_vehicle_protection(persons: DataFrame, penalty: float = 0.05) -> DataFrame:
    """How much each factor raises the odds of death among people in the same vehicle.

    Conditional logistic regression: given how many of a vehicle's persons died,
    how likely is it that just these did?  The severity of the impact thus
    cancels out.  Only vehicles with dead and survivors tell anything.  They are
    first counted by kind (how many persons and dead have which factors), as
    most are alike.  A person whose repeated rows disagree is left out.
    """
    spark = persons.sparkSession
    ensure_checkpoint_dir(spark)
    used = F.struct("DEATH_CNT", *[column for column, _, _ in PROTECTION_FACTORS.values()])
    one = persons.groupBy(*PERSON_KEY).agg(F.min(used).alias("row"), F.max(used).alias("other")).where(
        F.col("row").eqNullSafe(F.col("other")) & F.col("row.DEATH_CNT").isin(0, 1))
    factors = F.array(*[F.coalesce(F.col(f"row.{c}") == text if whole else F.col(f"row.{c}").contains(text), F.lit(False)).cast("int")
                        for c, text, whole in PROTECTION_FACTORS.values()])
    alike = one.groupBy(*UNIT_KEY, factors.alias("factors")).agg(F.count(F.lit(1)).alias("persons"), F.sum("row.DEATH_CNT").alias("dead"))
    vehicles = alike.groupBy(*UNIT_KEY).agg(F.array_sort(F.collect_list(F.struct("factors", "persons", "dead"))).alias("kind"),
                                            F.sum("dead").alias("dead"), F.sum("persons").alias("persons"))
    kinds = (vehicles.where((F.col("dead") > 0) & (F.col("dead") < F.col("persons")) & (F.size("kind") > 1))
             .groupBy("kind", "dead").agg(F.count(F.lit(1)).alias("vehicles")))

    def count_ways(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for kind, dead, vehicles in frame.itertuples(index=False):
                ways = _ways({tuple(k["factors"]): k["persons"] for k in kind}, dead)
                observed = sum(np.array(k["factors"]) * k["dead"] for k in kind)
                varies = np.ptp([k["factors"] for k in kind], axis=0) > 0
                rows.append((np.array(list(ways), float).ravel(), list(ways.values()), observed.astype(float), varies, vehicles))
            yield pd.DataFrame(rows, columns=["sums", "ways", "observed", "varies", "vehicles"])

    counted = kinds.mapInPandas(count_ways, "sums array<double>, ways array<double>, observed array<double>, varies array<boolean>, vehicles long").checkpoint()
    groups = counted.agg(*[F.coalesce(F.sum(F.when(F.col("varies")[i], F.col("vehicles"))), F.lit(0)) for i in range(len(PROTECTION_FACTORS))]).first()
    odds = np.exp(_fit(counted, len(PROTECTION_FACTORS), penalty))
    return spark.createDataFrame([(name, int(n), float(o)) for name, n, o in zip(PROTECTION_FACTORS, groups, odds)],
                                 "factor string, groups bigint, odds_ratio double")
