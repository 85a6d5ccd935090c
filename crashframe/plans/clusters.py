"""Crash clusters linked by vehicles that appear in more than one crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions import is_valid_vin
from crashframe.operators.graph import connected_components
from crashframe.session import ensure_checkpoint_dir
from crashframe.sources.tables import CrashTables


def _linking_vins(t: CrashTables) -> DataFrame:
    """Valid VINs found in two or more crashes, each with its smallest crash as ``_hub``.

    Stored VINs have no partitioning, so a join with the units shuffles both sides and Spark can split a frequent VIN.
    """
    ensure_checkpoint_dir(t.raw("units").sparkSession)
    return (t.raw("units").where(is_valid_vin("VIN")).groupBy("VIN")
            .agg(F.min("CRASH_ID").alias("_hub"), F.max("CRASH_ID").alias("_last"))
            .where(F.col("_hub") < F.col("_last")).select("VIN", "_hub").checkpoint())


def vehicle_crash_clusters(t: CrashTables, vins: DataFrame | None = None) -> DataFrame:
    """Crashes in clusters of two or more, linked through shared valid VINs.

    Each VIN links its crashes to the VIN's smallest crash (a star), which
    connects them exactly as all pairs would but with one edge per crash;
    a VIN found in a third of all crashes still yields a linear number of
    edges.  cluster_id is the smallest CRASH_ID of the cluster.  ``vins`` are
    the linking VINs, if they are known already.
    """
    hubs = _linking_vins(t) if vins is None else vins
    edges = (t.raw("units").select("VIN", "CRASH_ID").join(hubs, "VIN").where(F.col("CRASH_ID") != F.col("_hub"))
             .select(F.col("CRASH_ID").alias("u"), F.col("_hub").alias("v")))
    return connected_components(edges, sizes=True).select(
        F.col("node").alias("CRASH_ID"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size"))


def crash_cluster_summary(t: CrashTables) -> DataFrame:
    """One row per vehicle-linked crash cluster: its size, units, deaths and linking VINs.

    crashes: the cluster's crashes; units: distinct (CRASH_ID, UNIT_NBR) in
    them; deaths: DEATH_CNT summed over their distinct unit rows (null when
    all are null); linking_vins: valid VINs found in two or more of the
    cluster's crashes.  All crashes of a VIN are in one cluster, so its smallest
    crash stands for it.  Units and VINs are summed per crash before crashes meet
    their single cluster, so the joins never fan out.
    """
    vins = _linking_vins(t)
    members = vehicle_crash_clusters(t, vins)
    per_crash = (t.distinct("units", ["CRASH_ID", "UNIT_NBR", "DEATH_CNT"]).repartition("CRASH_ID")
                 .groupBy("CRASH_ID", "UNIT_NBR").agg(F.sum("DEATH_CNT").alias("_d"))
                 .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_units"), F.sum("_d").alias("_deaths")))
    per_hub = vins.groupBy(F.col("_hub").alias("CRASH_ID")).agg(F.count(F.lit(1)).alias("_vins"))
    return (per_crash.join(members, "CRASH_ID").join(per_hub, "CRASH_ID", "left")
            .groupBy("cluster_id", F.col("cluster_size").alias("crashes"))
            .agg(F.sum("_units").alias("units"), F.sum("_deaths").alias("deaths"), F.sum("_vins").alias("linking_vins")))
