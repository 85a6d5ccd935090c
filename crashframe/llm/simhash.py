"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints within a few bits of each other are found with a hierarchical
index over their Gray order.  Two fingerprints that differ in at most d bits
agree in two or more of d + 2 blocks of bits, so every fingerprint is dealt
out once per pair of blocks, under the bits of that pair.  Those that meet
under the same bits are sorted by Gray rank, which puts similar ones side by
side, and summed up in nodes that hold the bits all their members share.  The
search goes down pairs of nodes and drops a pair as soon as the shared bits
alone differ too often, and also when all members are known to be connected.
Each group yields at most one link per member, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.batches import map_rows
from crashframe.operators.graph import connected_components
from crashframe.operators.keyed import with_group_value
from crashframe.session import ensure_checkpoint_dir

SEED = 42
FANOUT = 16
#: Pairs of leaves compared at once, which bounds a task's working memory.
LEAF_PAIRS = 2048


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text: the majority of each bit over its shingles' XXH64 values.

    ``A``-``Z`` are lower-cased and words are divided at ASCII white space.  A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(found) - width + 1].tolist(), ends[width - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        piece = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every whole text."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), convert,
                    "doc_id long, fingerprint long")


def block_keys(bits: Column, max_bits: int) -> Column:
    """One key for every pair of ``max_bits`` + 2 blocks: the pair and its bits."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(a | b)))
                     for i, (a, b) in enumerate(combinations(signed, 2))])


def gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after connecting members ``a`` with members ``b``."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(la, lb), np.minimum(la, lb))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]


def group_labels(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Component of each of the fingerprints ``values`` (in Gray order) as its first member's index."""
    n = len(values)
    labels = np.arange(n)
    if n <= FANOUT:
        i, j = np.triu_indices(n, 1)
        near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
        return _merge(labels, i[near], j[near])
    levels = [(values, values)]  # of each node, the bits that all and that any members have
    while len(levels[-1][0]) > 1:
        every, some = levels[-1]
        at = np.arange(0, len(every), FANOUT)
        levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)))
    pairs = [(len(levels) - 1, np.array([0]), np.array([0]))]
    while pairs:
        level, a, b = pairs.pop()
        if len(a) > LEAF_PAIRS:
            half = len(a) // 2
            pairs += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        size = FANOUT ** level
        first = labels[a * size]
        joined = np.minimum.reduceat(labels, np.arange(0, n, size)), np.maximum.reduceat(labels, np.arange(0, n, size))
        known = (joined[0][a] == joined[1][a]) & (joined[0][b] == joined[1][b]) & (joined[0][b] == first) & (size > 1)
        a, b = a[~known], b[~known]
        count = len(levels[level - 1][0])
        steps = np.arange(FANOUT)
        x = np.repeat((a[:, None] * FANOUT + steps)[:, :, None], FANOUT, 2).ravel()
        y = np.repeat((b[:, None] * FANOUT + steps)[:, None, :], FANOUT, 1).ravel()
        inside = (x <= y) & (y < count)
        x, y = x[inside], y[inside]
        every, some = levels[level - 1]
        shared = ~(every[x] ^ some[x]) & ~(every[y] ^ some[y])
        near = np.bitwise_count((every[x] ^ every[y]) & shared) <= max_bits
        x, y = x[near], y[near]
        if level == 1:
            labels = _merge(labels, x, y)
        elif len(x):
            inner = np.argsort(y - x, kind="stable")  # a node with itself first: its members soon count as connected
            pairs.append((level - 1, x[inner], y[inner]))
    return labels


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints within ``max_bits`` of each other."""
    value = F.col("fingerprint")
    dealt = (distinct.select(value, F.explode(block_keys(value, max_bits)).alias("key"))
             .repartition("key").sortWithinPartitions("key", gray_rank(value)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in (1, 0)])
            rest = np.concatenate([rest, rows], axis=1)
            begins = np.flatnonzero(np.diff(rest[0])) + 1
            if len(begins):
                yield found(rest[:, :begins[-1]])
                rest = rest[:, begins[-1]:]
        yield found(rest)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        keys, values = rows[0], rows[1].view(np.uint64)
        begins = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1)) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.append(begins, len(keys)))
        two = begins[sizes == 2]
        two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits]
        us, vs = [values[two + 1]], [values[two]]
        for start, size in zip(begins[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            group = values[start:start + size]
            labels = group_labels(group, max_bits)
            linked = labels != np.arange(size)
            us.append(group[linked])
            vs.append(group[labels[linked]])
        ends = [pa.array(np.concatenate(x).view(np.int64)) for x in (us, vs)]
        return pa.RecordBatch.from_arrays(ends, ["u", "v"])

    return dealt.mapInArrow(search, "u long, v long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document with its ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` that links
    lead to.  Texts without words (null and empty ones too) all have
    fingerprint zero and are linked like any others.  Rows without a
    ``doc_id`` take part, but cannot name a component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.select("fingerprint").distinct()
    roots = connected_components(links(distinct, max_bits)).withColumnsRenamed(
        {"node": "fingerprint", "component": "root"})
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n"))
    grouped = (lowest.join(roots, "fingerprint", "left")
               .where((F.col("n") > 1) | F.col("root").isNotNull())
               .withColumn("root", F.coalesce("root", "fingerprint")))
    components = with_group_value(grouped, ["root"], F.col("lowest"), "component_id", ["fingerprint"])
    return (prints.join(components.select("fingerprint", "component_id"), "fingerprint", "left")
            .select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_report(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``near_duplicates`` with fingerprints as 16 lower-case hexadecimal digits."""
    return near_duplicates(docs, words, max_bits).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
