"""Packed pieces hold every document's tokens, without gaps or overlaps, in few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import tokenizers

from crashframe.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit(lengths: list[int], size: int) -> int:
    """Sequences needed if each piece, longest first, goes where it fits best."""
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [f for f in free if f >= length]
        if fitting:
            free.remove(min(fitting))
            free.append(min(fitting) - length)
        else:
            free.append(size - length)
    return len(free)


def test_plan_equals_best_fit_piece_by_piece():
    pick = random.Random(2)
    for _ in range(60):
        size = pick.choice((10, 64, 100))
        lengths = [pick.randint(1, pick.choice((size, size // 2, 5))) for _ in range(pick.choice((1, 7, 300)))]
        used, ranks = defaultdict(list), defaultdict(list)
        for length, first, after, sequence, each, place in packing.plan_places(Counter(lengths), size):
            ranks[length] += range(first, after)
            for i in range(after - first):
                start = place + i % each * length
                used[sequence + i // each].append((start, start + length))
        assert {n: len(r) for n, r in ranks.items()} == Counter(lengths)
        assert all(sorted(r) == list(range(len(r))) for r in ranks.values())
        for spans in used.values():
            spans.sort()
            assert spans[0][0] == 0 and spans[-1][1] <= size and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert len(used) == best_fit(lengths, size)


def check(df, pieces, size):
    whole = tokenizers.Tokenizer.from_file(PATH)
    want = Counter((r.doc_id, tuple(whole.encode(r.text or "", add_special_tokens=False).ids) + (0,)) for r in df.collect())
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.tokens) == p.length <= size and (p.piece == 0 or p.length == size)
        sequences[p.sequence_id].append((p.offset, p.offset + p.length))
        documents[p.doc_id].append(p)
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= size and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    for doc_id, parts in documents.items():
        parts.sort(key=lambda p: p.piece)
        for p in parts:
            copies = [ids for d, ids in want if d == doc_id]
            assert any(tuple(p.tokens) == ids[p.start:p.start + p.length] for ids in copies)
    assert sum(len(ids) * n for (_, ids), n in want.items()) == sum(p.length for p in pieces)
    assert len(sequences) == best_fit([p.length for p in pieces], size)


def test_documents_fill_sequences(spark, sf0001):
    rows = [(1, None, 1), (2, "", 1), (3, "short text", 1), (3, "short text", 1), (4, "long text of words " * 3000, 1),
            (5, "one <|endoftext|> two", 1), (None, "no number", 1)] + [(10 + i, "equal text", 1) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    check(df, packing.pack_documents(df, PATH, 64).collect(), 64)
    df = spark.read.parquet(f"{sf0001}/documents.parquet")
    check(df, packing.pack_documents(df, PATH).collect(), 2048)


def test_report_has_checksums_of_the_pieces(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = {(r.doc_id, r.piece): zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in packing.pack_documents(df, PATH).collect()}
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in packing.packing_report(df, PATH).collect()} == want


def test_many_counts_are_joined_by_shuffling(spark, monkeypatch):
    df = spark.createDataFrame([(i, "word " * (i % 90)) for i in range(400)], "doc_id long, text string").repartition(3)
    monkeypatch.setattr(packing, "MAX_BROADCAST_COUNTS", 0)
    packed = packing.pack_documents(df, PATH, 64)
    assert "SortMergeJoin" in packed._jdf.queryExecution().toString()
    check(df, packed.collect(), 64)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
