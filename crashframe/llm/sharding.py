"""Even shards by consistent hashing with bounded loads.

Every shard owns many points on a ring, and a document belongs to the next
point clockwise from its own hash.  A shard takes documents only up to its
share of all bytes; what finds it full goes on clockwise to the next shard
with room.  Large documents claim their places first, so the last ones to be
placed are small and fill the shards evenly.

The ring is divided into cells.  Spark adds up the bytes of each cell and size
class; that table has a fixed number of rows, whatever the input, and the walk
around the ring runs over it alone.  Where a shard fills up within a cell, the
cell is split at that many bytes of its documents, in hash order.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.session import ensure_checkpoint_dir

CELLS = 4096
POINTS_PER_SHARD = 64


def ring_owners(shards: int, cells: int = CELLS, points: int = POINTS_PER_SHARD) -> list[list[int]]:
    """For each cell, all shards in the order in which a clockwise walk first meets them."""
    marks = sorted((xxhash.xxh64_intdigest(f"{shard}/{point}") % cells, shard)
                   for shard in range(shards) for point in range(points))
    owners, at = [], 0
    for cell in range(cells):
        while at < len(marks) and marks[at][0] < cell:
            at += 1
        clockwise = dict.fromkeys(shard for _, shard in marks[at:] + marks[:at])
        owners.append(list(clockwise))
    return owners


def place_cells(groups: Iterable[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Assign stretches of cells to shards: rows of (size class, cell, first byte, shard).

    ``groups`` has (size class, cell, bytes).  A shard is full at its equal
    share of all bytes, rounded up, so there is always room somewhere.
    """
    groups = sorted(groups, key=lambda g: (-g[0], g[1]))
    room = [-(-sum(g[2] for g in groups) // shards)] * shards
    owners, pieces = ring_owners(shards), []
    for size_class, cell, size in groups:
        start = 0
        for shard in owners[cell]:
            taken = min(room[shard], size - start)
            if taken > 0:
                pieces.append((size_class, cell, start, shard))
                room[shard] -= taken
                start += taken
            if start == size:
                break
    return pieces


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus one (one for a null text), and
    shards differ in their total by little more than one small document.
    ``slot`` numbers the documents of a shard from zero without gaps.  Rows
    that share a ``doc_id`` are placed separately; an empty table has no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    place = F.xxhash64("doc_id", F.lit("ring"))
    keyed = rows.select("*", place.alias("hash"), F.pmod(place, F.lit(CELLS)).cast("int").alias("cell"),
                        F.floor(F.log2("size")).cast("int").alias("size_class"))
    in_order = Window.partitionBy("size_class", "cell").orderBy("hash", "doc_id", "size", "text_crc32")
    earlier = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    ranked = keyed.select("*", earlier.alias("earlier"), F.row_number().over(in_order).alias("number")).checkpoint()

    group = ["size_class", "cell"]
    sums = ranked.groupBy(*group).agg(F.sum("size").alias("bytes")).toPandas()
    pieces = pd.DataFrame(place_cells(sums.itertuples(index=False), shards), columns=[*group, "first", "shard"], dtype="int64")
    pieces["next"] = pieces.groupby(group)["first"].shift(-1, fill_value=2**62)
    pieces["piece"] = range(len(pieces))
    types = "size_class long, cell long, first long, shard int, next long, piece long"
    placed = ranked.join(F.broadcast(spark.createDataFrame(pieces, types)), group).where(
        (F.col("earlier") >= F.col("first")) & (F.col("earlier") < F.col("next")))

    counts = placed.groupBy("shard", "piece").agg(F.min("number").alias("lowest"), F.count(F.lit(1)).alias("n")).toPandas()
    counts = counts.astype("int64").sort_values(["shard", "piece"])
    counts["shift"] = counts.groupby("shard")["n"].cumsum() - counts["n"] - counts["lowest"]
    shifts = spark.createDataFrame(counts[["piece", "shift"]], "piece long, shift long")
    return placed.join(F.broadcast(shifts), "piece").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") + F.col("shift")).alias("slot"))


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``assign_shards`` with the law that the shards obey: equal bytes, so no fixed place for a grown ring."""
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
