"""Connected components of an undirected graph held as an edge DataFrame.

Uses the randomised contraction of Boegeholz et al., "In-Database Connected
Component Analysis" (ICDE 2020).  In each round every node is merged into the
smallest of its neighbours and itself, and the edges between merged nodes go on
to the next round.  Numbers are scrambled between rounds, so that a graph
shrinks by a constant factor each time whatever its shape, and all rounds
together cost little more than the first.  Choices and edges are stored after
every round, so the lineage stays short, Spark knows their size, and its joins can
split the edges of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.session import ensure_checkpoint_dir, new_work_dir


def _scrambled(node: Column) -> Column:
    """Another number for each long, different for different ones (a step of Marsaglia's xorshift generator)."""
    node = node.bitwiseXOR(F.shiftleft(node, 13))
    node = node.bitwiseXOR(F.shiftrightunsigned(node, 7))
    return node.bitwiseXOR(F.shiftleft(node, 17))


def _merges(edges: DataFrame) -> DataFrame:
    """The node ``into`` which each ``node`` with an edge is merged: the smallest of its neighbours and itself."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.groupBy(F.col("u").alias("node")).agg(F.min(F.least("u", "v")).alias("into"))


def _contracted(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """The distinct edges left between merged nodes, under scrambled numbers."""
    for end in ("u", "v"):
        edges = edges.join(merges.withColumnsRenamed({"node": end, "into": f"{end}_into"}), end).drop(end).withColumnRenamed(f"{end}_into", end)
    u, v = _scrambled(F.col("u")), _scrambled(F.col("v"))
    return edges.where(F.col("u") != F.col("v")).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()


def connected_components(edges: DataFrame, sizes: bool = False) -> DataFrame:
    """Component of every node that has an edge: columns ``node``, ``component``.

    ``edges`` has long columns ``u`` and ``v``; the component id is the
    smallest node id in the component.  ``sizes`` adds the number of its nodes as ``size``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    work = new_work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    current = stored(edges.where(F.col("u") != F.col("v"))
                     .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges-0")
    rounds = [stored(_merges(current), "merges-0")]
    while not (current := stored(_contracted(current, rounds[-1]), f"edges-{len(rounds)}")).isEmpty():
        rounds.append(stored(_merges(current), f"merges-{len(rounds)}"))
    roots = rounds.pop()
    while rounds:
        # A merged node without edges in the next round is a whole component.
        later = roots.select(F.col("node").alias("_next"), F.col("into").alias("_root"))
        earlier = rounds.pop().withColumn("_next", _scrambled(F.col("into")))
        roots = earlier.join(later, "_next", "left").select("node", F.coalesce("_root", "_next").alias("into"))
    roots = stored(roots, "roots")
    found = roots.groupBy("into").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size")).checkpoint()
    return roots.join(found, "into").select("node", "component", *["size"] * sizes)
