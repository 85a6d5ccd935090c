"""Shards against a walk around the ring with one document at a time."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from crashframe.llm import sharding


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    rows = [(i, "é" * int(rng.paretovariate(1.1) * 40) if i % 50 else None) for i in range(4000)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def placed(docs, shards: int) -> dict[int, int]:
    return {r.doc_id: r.shard for r in sharding.assign_shards(docs, shards).collect()}


def test_equals_a_walk_with_each_document(docs):
    """Larger size classes go first; a document that finds a shard full goes on to the next one with room."""
    shards, cells = 8, sharding.CELLS
    points = [(xxhash.xxh64_intdigest(f"{shard}/{point}") % cells, shard)
              for shard in range(shards) for point in range(sharding.POINTS_PER_SHARD)]
    rows = docs.select("doc_id", F.xxhash64("doc_id", F.lit("ring")).alias("hash"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")).collect()
    room = [-(-sum(r["size"] for r in rows) // shards)] * shards
    wanted = {}
    for r in sorted(rows, key=lambda r: (-r["size"].bit_length(), r["hash"] % cells, r["hash"])):
        left = r["size"]
        for _, shard in sorted(((at - r["hash"]) % cells, shard) for at, shard in points):
            taken = min(room[shard], left)
            if taken:
                wanted.setdefault(r["doc_id"], shard)
                room[shard] -= taken
                left -= taken
    assert placed(docs, shards) == wanted


def test_one_more_shard_moves_few_documents(docs):
    """A ninth of the documents has to move; placing them by remainder would move eight ninths."""
    before, after = placed(docs, 8), placed(docs, 9)
    moved = sum(before[doc] != after[doc] for doc in before)
    assert Counter(after.values())[8] <= moved < 0.35 * len(before)
