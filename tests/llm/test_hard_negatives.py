"""The search with spanning trees finds what a comparison of all pairs finds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from crashframe.llm import hard_negatives as hn

SCHEMA = "id long, label string, vector array<double>, anchor string, best string"


def by_all_pairs(rows: list, anchors: set) -> list:
    known = {}
    for row in rows:
        if None not in row[:3] and None not in row[2] and np.isfinite(row[2]).all():
            known[row[0]] = min(known.get(row[0], row[1:3]), row[1:3])
    whole = {i: (label, np.floor(256 * np.array(v))) for i, (label, v) in known.items()}

    def score(a, b):
        size = min(len(whole[a][1]), len(whole[b][1]))
        return int(whole[a][1][:size] @ whole[b][1][:size])

    out = []
    for a in sorted(anchors & set(whole)):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for below, positive in [x for x in ranked if whole[x[1]][0] == whole[a][0]][:5]:
            fit = [x for x in ranked if whole[x[1]][0] != whole[a][0] and -50 * below <= -100 * x[0] <= -95 * below][:3]
            out += [(a, positive, n, b, -below, -s) for n, (s, b) in enumerate(fit, 1)]
    return out


def test_finds_what_all_pairs_give(spark, monkeypatch):
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(i, "abc"[int(random.integers(3))], (centres[i % 6] + random.normal(size=8) * 0.4).round(3).tolist(), "x", None)
            for i in range(600)]
    rows += [(1000 + i, "b", rows[3][2], None, None) for i in range(200)]  # one very common vector
    rows += rows[:20] + [(20, "a", rows[5][2], None, "y"), (2000, None, [1.0], None, None), (2010, "a", None, None, None),
                         (None, "a", [1.0], None, None), (2020, "a", [1.0, None], None, None), (2030, "a", [], None, None),
                         (2040, "a", [1.0, float("nan")], None, None), (2050, "c", [1.0, 2.0], None, None)]
    monkeypatch.setattr(hn, "TREE_SIZE", 16)
    monkeypatch.setattr(hn, "SLICE_VALUES", 300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.mine_negatives(df, F.col("id") % 10 == 0)
    want = by_all_pairs(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert len(want) > 300
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_rows_give_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.mine_negatives(empty, F.lit(True)).count() == 0


def test_tree_is_minimal_and_starts_at_its_root():
    vectors = np.random.default_rng(1).normal(size=(40, 3))
    order, parent, edge = hn.spanning_tree(vectors)
    away = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    joined, total = {0}, 0.0
    while len(joined) < len(vectors):  # the shortest edge out of the joined nodes, again and again
        length, node = min((away[a, b], b) for a in joined for b in range(len(vectors)) if b not in joined)
        joined.add(node)
        total += length
    assert np.isclose(edge.sum(), total)
    place = {node: at for at, node in enumerate(order.tolist())}
    assert all(parent[n] < 0 if place[n] == 0 else place[parent[n]] < place[n] for n in range(len(vectors)))
