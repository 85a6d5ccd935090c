"""A register of fatal crashes kept current from two streams: crashes and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.schema import PERSON_KEY
from crashframe.streaming.common import append_stream, appended_rows, file_stream


def stream_fatal_crashes(spark: SparkSession, crash_source: str, person_source: str, store: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Store every recorded death with its crash while both arrive in any order.

    Spark joins the streams and remembers what still waits for its partner, so
    a death months after the crash finds it.  Only deaths are stored.
    """
    crashes = file_stream(spark, crash_source, "crashes", max_files_per_trigger=max_files_per_trigger)
    persons = file_stream(spark, person_source, "persons", max_files_per_trigger=max_files_per_trigger)
    times = crashes.where(F.col("CRASH_TIME").isNotNull()).select("CRASH_ID", "CRASH_TIME", "CNTY_ID").dropDuplicates()
    deaths = persons.where(F.col("PRSN_DEATH_TIME").isNotNull()).select(*PERSON_KEY, "PRSN_DEATH_TIME").dropDuplicates()
    return append_stream(deaths.join(times, "CRASH_ID"), store, checkpoint, "fatal_crashes", available_now)


def fatal_crash_register(spark: SparkSession, store: str, within_hours: int = 720) -> DataFrame | None:
    """Crashes with at least one death within ``within_hours`` (None before any batch).

    A person dies at the earliest time recorded.
    """
    deaths = appended_rows(spark, store)
    if deaths is None:
        return None
    latest = F.col("CRASH_TIME") + F.expr(f"INTERVAL '{within_hours}' HOUR")
    return (deaths.groupBy(*PERSON_KEY, "CRASH_TIME", "CNTY_ID").agg(F.min("PRSN_DEATH_TIME").alias("death"))
            .where(F.col("death").between(F.col("CRASH_TIME"), latest))
            .groupBy("CRASH_ID", "CRASH_TIME", "CNTY_ID").agg(F.count(F.lit(1)).alias("deaths"), F.max("death").alias("last_death_time")))
