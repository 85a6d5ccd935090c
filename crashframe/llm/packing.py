"""Packing of documents into training sequences of one length, with little left empty.

Best fit puts each piece, longest first, into the fullest sequence with room for
it.  That depends on lengths alone, so it is planned over their histogram: one
step of the plan puts a whole stretch of equally long pieces into equally full
sequences.  The plan's size is bounded by the sequence length, whatever the
number of documents.  Pieces then take the planned places by joining on their
length and their rank within it.

Ranks need no sorting and no shuffle of texts: a task counts its own pieces of
each length, and adding up these counts gives the first rank of every task.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.llm import bpe
from crashframe.llm.batches import ROWS_AT_ONCE, per_worker
from crashframe.llm.tables import stored

SEQUENCE_TOKENS = 2048
#: Counts of pieces per length and task that are sent to all executors, some 30 MB; more are joined by shuffling.
MAX_BROADCAST_COUNTS = 300_000
#: Token that ends every document.
END = np.zeros(1, np.uint32)

PIECES = "doc_id long, piece int, start long, length long, tokens array<int>, task int, number long"


def plan_places(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit for ``counts`` pieces of each length: the stretches of pieces that are placed alike.

    A stretch has the pieces' length, the first rank and the one after the
    last, the first sequence, how many pieces each sequence takes, and the place
    of the first one there.
    """
    stretches = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, number of sequences)
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        fitting = sorted((free for free in room if free >= length), reverse=True)
        while left:
            while fitting and not room[fitting[-1]]:
                fitting.pop()
            free = fitting[-1] if fitting else size
            each = free // length
            if fitting:
                first, among = room[free].pop()
            else:
                first, among = sequences, max(1, left // each)
                sequences += among
            filled = min(among, left // each)
            if not filled:  # the last few pieces
                filled, each = 1, left
            stretches.append((length, rank, rank + filled * each, first, each, size - free))
            room[free - each * length].append((first, filled))
            if among > filled:
                room[free].append((first + filled, among - filled))
            rank, left = rank + filled * each, left - filled * each
    return stretches


def cut_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokens of every whole text and an end token, cut into pieces of ``size`` where they are longer.

    Only a document's first piece may be shorter.  Has ``doc_id``, ``piece``,
    ``start`` (tokens before it), ``length``, ``tokens``, and ``task`` and
    ``number``, which count the pieces of one length.
    """
    shared = per_worker(docs.sparkSession, bpe.Tokenizer, bpe.read_definition(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, seen = shared.value.get(), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = batch.slice(at, ROWS_AT_ONCE).columns
                rows, pieces, starts, lengths, numbers, tokens = [], [], [], [], [], []
                for row, text in enumerate(texts.to_pylist()):
                    found = tokenizer.encode(text or "")
                    total = len(found) + 1
                    tokens += [found, END]
                    ends = range((total - 1) % size + 1, total + 1, size)
                    for piece, end in enumerate(ends):
                        start = ends[piece - 1] if piece else 0
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        numbers.append(seen[end - start])
                        seen[end - start] += 1
                values = pa.array(np.concatenate([*tokens, END[:0]]).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths], dtype=np.int32)), values)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), lists, pa.array([task] * len(rows), pa.int32()), pa.array(numbers, pa.int64())],
                    ["doc_id", "piece", "start", "length", "tokens", "task", "number"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``length``, ``task`` and ``number``, and drops the last two."""
    pieces = stored(pieces, "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = stored(counts.select("length", "task", "pieces", F.coalesce(before, F.lit(0)).alias("before")), "piece-counts")
    histogram = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = pd.DataFrame(plan_places(histogram, size), columns=["length", "first", "next", "sequence", "each", "place"])
    plan = pieces.sparkSession.createDataFrame(plan, "length long, first long, next long, sequence long, each long, place long")
    few = counts.count() <= MAX_BROADCAST_COUNTS  # their compressed files would look small enough for much longer
    ranked = pieces.join(counts.drop("pieces").hint("broadcast" if few else "merge"), ["length", "task"]).withColumn("rank", F.col("before") + F.col("number"))
    placed = ranked.join(F.broadcast(plan), "length").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("next")))
    within = F.col("rank") - F.col("first")
    return placed.select(*[c for c in pieces.columns if c not in ("task", "number")],
                         (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
                         (F.col("place") + within % F.col("each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``size`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``,
    ``sequence_id`` and ``offset``.  Null and empty texts are a single end
    token.  Rows that share a ``doc_id`` are packed separately, other columns
    are ignored, and an empty table has no pieces.
    """
    return pack_pieces(cut_documents(docs, tokenizer_path, size), size)


def packing_report(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """As ``pack_documents``, with a checksum in place of the tokens, which then aren't stored."""
    @F.pandas_udf("long")
    def checksum(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: zlib.crc32(np.asarray(t, "<u4").tobytes()))

    pieces = cut_documents(docs, tokenizer_path, size).withColumn("ids_crc32", checksum("tokens")).drop("tokens")
    return pack_pieces(pieces, size).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
