"""A fatality-risk model: the probability that a person in a crash is killed.

Features are the person's recorded age, gender, type, restraint, airbag,
helmet and alcohol result, and the body style and contributing factors of
the person's unit.  Injury severity, death time and counts are never used:
they record the outcome.  The model is a Spark ML pipeline (hashed categories,
an age spline and a logistic regression), so fitting and scoring run distributed
on the executors, and its size doesn't depend on how many texts a column holds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.operators import smallest_per_key
from crashframe.schema import CONTRIB_FACTOR_COLUMNS, UNIT_KEY
from crashframe.session import new_work_dir
from crashframe.sources.tables import CrashTables

K = list(UNIT_KEY)

PERSON_CATEGORIES = ("PRSN_GNDR_ID", "PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID",
                     "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID")
UNIT_CATEGORIES = ("VEH_BODY_STYL_ID", *CONTRIB_FACTOR_COLUMNS)
CATEGORIES = PERSON_CATEGORIES + UNIT_CATEGORIES

# Knots (years) of the piecewise-linear age terms.
AGE_KNOTS = (10, 20, 30, 45, 60, 75)

# Places for the hashed categories.
HASHED_FEATURES = 1 << 14


def risk_examples(t: CrashTables) -> DataFrame:
    """One example per distinct persons row with DEATH_CNT 0 or 1, with features.

    A unit reported in several rows contributes the smallest of them, so an
    amended unit never duplicates a person.
    """
    persons = (t.distinct("persons").where(F.col("DEATH_CNT").isin(0, 1))
               .select(*K, "PRSN_NBR", "PRSN_AGE", *PERSON_CATEGORIES,
                       F.col("DEATH_CNT").alias("label")))
    units = smallest_per_key(t.raw("units"), K, list(UNIT_CATEGORIES))
    out = persons.join(units, K, "left")
    cats = [F.coalesce(F.col(c), F.lit("(null)")).alias(c) for c in CATEGORIES]
    age = F.col("PRSN_AGE").cast("double")
    spline = [F.coalesce(F.greatest(age - F.lit(float(k)), F.lit(0.0)), F.lit(0.0)).alias(f"_age{k}")
              for k in AGE_KNOTS]
    return out.select(*K, "PRSN_NBR", "label", *cats,
                      F.coalesce(age, F.lit(0.0)).alias("_age"),
                      age.isNull().cast("double").alias("_age_missing"), *spline)


def fit_risk_model(train: DataFrame, reg: float = 0.001):
    """Fit the pipeline on examples from ``risk_examples``."""
    hashed = FeatureHasher(inputCols=list(CATEGORIES), outputCol="categories", numFeatures=HASHED_FEATURES)
    numeric = ["_age", "_age_missing", *[f"_age{k}" for k in AGE_KNOTS]]
    assemble = VectorAssembler(inputCols=[*numeric, "categories"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=30, tol=1e-5)
    data = train.withColumn("label", F.col("label").cast("double")).persist()
    try:
        return Pipeline(stages=[hashed, assemble, lr]).fit(data)
    finally:
        data.unpersist()


def fatality_risk_model(t: CrashTables, model_dir: str | None = None) -> DataFrame:
    """Train on crashes with an even CRASH_ID and score those with an odd one.

    The fitted pipeline is saved to ``model_dir`` (by default a new folder
    below the shared checkpoint folder) and scoring uses the saved copy, so
    the model outlives the session and carries no training summary into the
    scoring tasks.  Returns CRASH_ID, UNIT_NBR, PRSN_NBR, label and p_killed
    for every held-out example.  With nothing to learn from, p_killed is 0.5.
    """
    examples = risk_examples(t)
    train = examples.where(F.col("CRASH_ID") % 2 == 0)
    held_out = examples.where(F.col("CRASH_ID") % 2 != 0)
    label = F.col("label").cast("int").alias("label")
    if train.isEmpty():
        return held_out.select(*K, "PRSN_NBR", label, F.lit(0.5).alias("p_killed"))
    spark = examples.sparkSession
    path = model_dir or new_work_dir(spark, "fatality-risk-model")
    fit_risk_model(train).write().overwrite().save(path)
    model = PipelineModel.load(path)
    scored = model.transform(held_out.withColumn("label", F.col("label").cast("double")))
    return scored.select(*K, "PRSN_NBR", label, vector_to_array("probability")[1].alias("p_killed"))


def roc_auc(scored: DataFrame, score: str = "p_killed", label: str = "label") -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(label, F.col(label).cast("double")))
