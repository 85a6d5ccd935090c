"""What goes together with deaths: factor combinations and adjusted odds."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.operators import flag_any
from crashframe.schema import CONTRIB_FACTOR_COLUMNS
from crashframe.session import ensure_checkpoint_dir


def fatal_factor_combinations(units: DataFrame, min_crashes: int = 10, min_share: float = 0.005) -> DataFrame:
    """Factors that occur together in crashes, and how much more often those crashes are fatal.

    FP-growth names the combinations that are frequent enough.  Their crashes
    are then counted over the distinct factor sets of crashes, of which there
    are far fewer than crashes; a set meets only combinations that begin with
    two of its own factors.
    """
    ensure_checkpoint_dir(units.sparkSession)
    named = F.array_remove(F.array_compact(F.array(*CONTRIB_FACTOR_COLUMNS)), "NA")
    crashes = (units.groupBy("CRASH_ID")
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(named)))).alias("factors"),
                    flag_any(F.col("DEATH_CNT") >= 1).alias("_fatal")).checkpoint())
    several = crashes.where(F.size("factors") >= 2)
    total, fatal, baskets = crashes.agg(F.count(F.lit(1)), F.count_if("_fatal"), F.count_if(F.size("factors") >= 2)).first()
    least = max(min_crashes, math.ceil(min_share * total))
    # half a crash below the limit, so that rounding the share never asks for one more
    support = min(1.0, (least - 0.5) / max(baskets, 1))
    frequent = (FPGrowth(itemsCol="factors", minSupport=support).fit(several).freqItemsets
                .where(F.size("items") >= 2).select(F.array_sort("items").alias("factors"))
                .withColumns({"_a": F.col("factors")[0], "_b": F.col("factors")[1]}))
    pairs = F.expr("flatten(transform(_set, (a, i) -> transform(slice(_set, i + 2, size(_set)), b -> struct(a, b))))")
    sets = (several.groupBy(F.col("factors").alias("_set"))
            .agg(F.count(F.lit(1)).alias("_crashes"), F.count_if("_fatal").alias("_deadly"))
            .withColumn("_pair", F.explode(pairs))
            .select("_set", "_crashes", "_deadly", F.col("_pair.a").alias("_a"), F.col("_pair.b").alias("_b")))
    counted = (frequent.join(sets, ["_a", "_b"]).where(F.size(F.array_except("factors", "_set")) == 0)
               .groupBy("factors").agg(F.sum("_crashes").alias("crashes"), F.sum("_deadly").alias("fatal_crashes"))
               .where(F.col("crashes") >= least))
    lift = F.col("fatal_crashes") / F.col("crashes") / F.lit(fatal / total) if fatal else F.lit(None).cast("double")
    return counted.withColumn("lift", lift)


FATAL_FACTOR_COMBINATIONS_SQL = """
WITH RECURSIVE f AS (
  SELECT CRASH_ID, unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS factor FROM units),
c AS (SELECT CRASH_ID, coalesce(bool_or(DEATH_CNT >= 1), false) AS fatal FROM units GROUP BY 1),
l AS (SELECT CRASH_ID, list_sort(list(DISTINCT factor)) AS fs FROM f WHERE factor <> 'NA' GROUP BY 1),
s AS (SELECT fs, count(*) AS n, count(*) FILTER (WHERE fatal) AS dead FROM l JOIN c USING (CRASH_ID) GROUP BY 1),
w AS (SELECT fs, n, dead, CAST([] AS VARCHAR[]) AS combo, CAST(0 AS BIGINT) AS i FROM s
      UNION ALL
      SELECT fs, n, dead, list_append(combo, fs[j]), j
      FROM (SELECT *, unnest(range(i + 1, len(fs) + 1)) AS j FROM w)),
g AS (SELECT combo AS factors, CAST(sum(n) AS BIGINT) AS crashes, CAST(sum(dead) AS BIGINT) AS fatal_crashes
      FROM w WHERE len(combo) >= 2 GROUP BY 1),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE fatal) AS dead FROM c)
SELECT factors, crashes, fatal_crashes, fatal_crashes / crashes / nullif(dead / total, 0) AS lift
FROM g, t WHERE crashes >= 10 AND crashes >= 0.005 * total
"""

# Each circumstance: the column and the exact text that states it.
CIRCUMSTANCES = {
    "unbelted": ("PRSN_REST_ID", "NONE"),
    "no_helmet": ("PRSN_HELMET_ID", "NOT WORN"),
    "alcohol": ("PRSN_ALC_RSLT_ID", "POSITIVE"),
    "pedestrian": ("PRSN_TYPE_ID", "PEDESTRIAN"),
    "no_airbag": ("PRSN_AIRBAG_ID", "NOT DEPLOYED"),
    "male": ("PRSN_GNDR_ID", "MALE"),
}


def adjusted_fatality_odds(persons: DataFrame, penalty: float = 0.0001) -> DataFrame:
    """How each circumstance changes the odds of being killed, the others held equal.

    ``persons`` holds distinct rows.  They are first counted per combination of
    circumstances, age and outcome, at most some 15,000 combinations whatever the
    number of persons, and the logistic regression is fitted on these with
    their counts as weights.  ``penalty`` is twice the weight of the squared
    coefficients.  Without both outcomes there is nothing to compare: no rows.
    """
    spark = persons.sparkSession
    ensure_checkpoint_dir(spark)
    flags = {name: F.coalesce(F.col(column) == text, F.lit(False)).cast("double")
             for name, (column, text) in CIRCUMSTANCES.items()}
    known = persons.where(F.col("DEATH_CNT").isin(0, 1) & F.col("PRSN_AGE").between(0, 120))
    names = [*flags, "age_decades"]
    alike = (known.select(*[value.alias(name) for name, value in flags.items()],
                          (F.col("PRSN_AGE") / 10).alias("age_decades"), F.col("DEATH_CNT").cast("double").alias("label"))
             .groupBy(*names, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint())
    outcomes, *exposed = alike.agg(F.count_distinct("label"),
                                   *[F.sum(F.when(F.col(n) > 0, F.col("weight")).otherwise(0)) for n in names]).first()
    schema = "factor string, exposed bigint, odds_ratio double"
    if outcomes < 2:
        return spark.createDataFrame([], schema)
    regression = LogisticRegression(weightCol="weight", regParam=penalty, standardization=False, maxIter=1000, tol=1e-12)
    model = regression.fit(VectorAssembler(inputCols=names, outputCol="features").transform(alike))
    return spark.createDataFrame([(name, int(rows), math.exp(coefficient))
                                  for name, rows, coefficient in zip(names, exposed, model.coefficients)], schema)
