"""Approximate answers from mergeable sketches.

Sketches are built per task and merged, so only one small sketch per group
crosses the shuffle, never the rows: HyperLogLog++ for distinct counts and
Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.operators import top_values
from crashframe.operators.sketch import approx_distinct_per_group
from crashframe.sources.tables import CrashTables


def approx_distinct_vins_by_make(t: CrashTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null VINs per make (HyperLogLog++, ``rsd`` relative s.d.).

    At the default 1% relative standard deviation an estimate is within 5%
    of the exact count with overwhelming probability; repeated rows cannot
    change a HyperLogLog sketch.
    """
    return (t.raw("units").groupBy("VEH_MAKE_ID")
            .agg(F.approx_count_distinct("VIN", rsd).cast("double").alias("vin_estimate")))


def approx_top_makes(t: CrashTables, k: int = 10, rsd: float = 0.02, salts: int = 64) -> DataFrame:
    """The ``k`` makes with most distinct unit rows, with estimated counts.

    Instead of shuffling every row to remove repeats, each make's distinct
    rows are counted with salted HyperLogLog++ sketches over a 64-bit hash
    of the whole row, so only small sketches cross the shuffle.  The
    effective relative error is ``rsd / sqrt(salts)`` = 0.25% by default, so
    even a make holding half of all rows is estimated within 0.5% of the
    table's row count at four standard deviations.
    """
    units = t.raw("units")
    columns = [F.col(f"`{c}`") for c in units.columns]
    # Nulls don't enter the hash by themselves, so a value moving to a neighbouring empty column would go unseen.
    row = F.xxhash64(*columns, F.array(*[c.isNull() for c in columns]))
    counts = approx_distinct_per_group(units, ["VEH_MAKE_ID"], row, rsd, salts, "approx_units")
    return top_values(counts, ["VEH_MAKE_ID"], k, "approx_units")


def approx_age_quantiles(t: CrashTables, accuracy: int = 10_000) -> DataFrame:
    """Per injury severity: persons with an age, and approximate median and 90th percentile.

    ``percentile_approx`` returns ages present in the group whose rank error
    is at most 1/``accuracy`` of the group size (0.01% by default).
    """
    persons = t.distinct("persons").where(F.col("PRSN_AGE").isNotNull())
    q = F.percentile_approx("PRSN_AGE", [0.5, 0.9], accuracy)
    return (persons.groupBy("PRSN_INJRY_SEV_ID")
            .agg(F.count(F.lit(1)).alias("persons"), q.alias("_q"))
            .select("PRSN_INJRY_SEV_ID", "persons",
                    F.col("_q")[0].cast("int").alias("age_p50"),
                    F.col("_q")[1].cast("int").alias("age_p90")))
