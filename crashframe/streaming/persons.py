"""Streaming deaths per day from arriving persons files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.functions import utc_date
from crashframe.schema import PERSON_KEY
from crashframe.streaming.common import append_stream, appended_rows, file_stream


def stream_deaths_per_day(spark: SparkSession, source: str, store: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Collect the recorded death times of persons while rows arrive.

    Only death times are stored, each once, so a late or repeated row, or a
    batch that runs again after a stop, leaves the counts exact.  Read these
    with ``deaths_per_day``.
    """
    persons = file_stream(spark, source, "persons", max_files_per_trigger=max_files_per_trigger)
    deaths = persons.where(F.col("PRSN_DEATH_TIME").isNotNull()).select(*PERSON_KEY, "PRSN_DEATH_TIME")
    return append_stream(deaths.dropDuplicates(), store, checkpoint, "deaths_per_day", available_now)


def deaths_per_day(spark: SparkSession, store: str) -> DataFrame | None:
    """Persons per UTC day of their earliest death time (None before any batch)."""
    deaths = appended_rows(spark, store)
    if deaths is None:
        return None
    day = utc_date(deaths.schema["PRSN_DEATH_TIME"].dataType.simpleString(), "PRSN_DEATH_TIME")
    return (deaths.groupBy(*PERSON_KEY).agg(F.min("PRSN_DEATH_TIME").alias("PRSN_DEATH_TIME"))
            .groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("deaths")))
