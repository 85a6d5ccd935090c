"""Hard negatives for contrastive training, searched with spanning trees of anchors.

A hard negative scores nearly as high with an anchor as the anchor's positives
do, yet has another label.  Anchors that lie close together have nearly the
same scores: by the Cauchy-Schwarz inequality a candidate's score with a child
anchor differs from its score with the parent by no more than the length of
the edge times the candidate's norm.  So anchors are linked into minimum
spanning trees, and a candidate is scored again only where these bounds reach
a window in which the anchor still looks for rows.  The bounds never exclude a
row that belongs to the result.

Trees go to the tasks in slices of a fixed size, each of which is compared with
all rows, read in place.  A task keeps the best few rows of every window, so
only those are shuffled.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm.tables import stored
from crashframe.session import new_work_dir

#: Anchors per tree, about, and numbers in the vectors of the trees that tasks hold at once (32 MB).
TREE_SIZE = 1024
SLICE_VALUES = 4_000_000
#: Rows whose bounds are kept together.
ROWS_AT_ONCE = 2048
#: Scores are whole numbers; beyond 2**53 they are rounded, and they end here.
LARGEST = 2.0**62
FOUND = "anchor long, window int, score long, id long"


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree: the nodes from the root outwards, and each one's parent and distance to it."""
    count = len(vectors)
    order, parent, edge = np.zeros(count, np.int64), np.full(count, -1), np.zeros(count)
    nearest, distance = np.zeros(count, np.int64), np.full(count, np.inf)
    left = np.ones(count, bool)
    node = 0
    for step in range(count):
        order[step], left[node] = node, False
        away = np.sqrt(((vectors - vectors[node]) ** 2).sum(axis=1))
        closer = left & (away < distance)
        distance[closer], nearest[closer] = away[closer], node
        if step + 1 < count:
            node = int(np.where(left, distance, np.inf).argmin())
            parent[node], edge[node] = nearest[node], distance[node]
    return order, parent, edge


class Search:
    """The best rows of each window of a tree's anchors, among the rows seen so far.

    ``low`` and ``high`` (anchors x windows) are the scores that a window
    admits.  It keeps the ``keep`` highest, ties going to the smaller id.
    """

    def __init__(self, tree: dict, low: np.ndarray, high: np.ndarray, keep: int, same_label: bool):
        self.tree, self.keep, self.same_label = tree, keep, same_label
        self.low, self.high = low, high
        self.best: list[list[tuple[np.ndarray, np.ndarray]]] = [
            [(np.empty(0), np.empty(0, np.int64))] * low.shape[1] for _ in low]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree = self.tree
        norms = np.sqrt((vectors**2).sum(axis=1))
        pooled = {label: (labels == label) == self.same_label for label in set(tree["label"].tolist())}
        known = np.empty((len(tree["id"]), len(ids)))  # score with the anchor, or the nearest one scored on the way to it
        reach = np.zeros_like(known)  # length of the way from there
        for at in tree["order"]:
            up = tree["parent"][at]
            if up < 0:
                known[at] = vectors @ tree["vector"][at]
                rows = np.flatnonzero(pooled[tree["label"][at]])
            else:
                known[at], reach[at] = known[up], reach[up] + tree["edge"][at]
                slack = reach[at] * norms * (1 + 1e-9) + 0.5
                rows = np.flatnonzero(pooled[tree["label"][at]] & (known[at] + slack >= self.low[at].min())
                                      & (known[at] - slack <= self.high[at].max()))
                known[at, rows], reach[at, rows] = vectors[rows] @ tree["vector"][at], 0
            if len(rows):
                self._offer(at, known[at, rows], ids[rows])

    def _offer(self, at: int, scores: np.ndarray, ids: np.ndarray) -> None:
        other = ids != self.tree["id"][at]
        scores, ids = scores[other].clip(-LARGEST, LARGEST), ids[other]
        for window in range(self.low.shape[1]):
            inside = (scores >= self.low[at, window]) & (scores <= self.high[at, window])
            if not inside.any():
                continue
            have, whose = self.best[at][window]
            have, whose = np.concatenate((have, scores[inside])), np.concatenate((whose, ids[inside]))
            first = np.lexsort((whose, -have))[:self.keep]
            self.best[at][window] = have[first], whose[first]
            if len(first) == self.keep:
                self.low[at, window] = max(self.low[at, window], have[first[-1]])

    def found(self) -> Iterator[tuple[int, int, int, int]]:
        for anchor, windows in zip(self.tree["id"].tolist(), self.best):
            for window, (scores, ids) in enumerate(windows):
                for score, row in zip(scores.tolist(), ids.tolist()):
                    yield anchor, window, int(score), row


def _matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of numbers; shorter ones are filled up with zeros and longer ones cut at ``width``."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and whole-number ``vector`` of the rows that take part, one per id."""
    vector = F.col("vector").cast("array<double>")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("id", "label", vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    parts = F.transform("row.vector", lambda x: F.floor(x * scale).cast("double") if scale != 1 else x)
    return one.select("id", F.col("row.label").alias("label"), parts.alias("vector"))


def anchor_trees(rows: DataFrame, is_anchor: Column, anchors: int) -> DataFrame:
    """Spanning trees of all anchors: anchors of one label lie together, frequent labels in several trees."""
    chosen = rows.where(is_anchor)
    trees = max(1, -(-anchors // TREE_SIZE))
    parts = chosen.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / TREE_SIZE).alias("parts"))
    small = F.pmod(F.xxhash64("label"), F.lit(trees))
    tree = F.when(F.col("parts") == 1, F.struct(F.lit(None).cast("string").alias("label"), small.alias("part"))).otherwise(
        F.struct(F.col("label").cast("string").alias("label"), F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")))

    def build(table: pa.Table) -> pa.Table:
        matrix = _matrix(table["vector"].combine_chunks())
        order, parent, edge = spanning_tree(matrix)
        return pa.table({"id": [table["id"].to_pylist()], "label": [table["label"].cast(pa.string()).to_pylist()],
                         "vector": [matrix.ravel()], "order": [order], "parent": [parent], "edge": [edge]})

    return (chosen.join(parts, "label").select(tree.alias("tree"), "id", "label", "vector").groupBy("tree").applyInArrow(
        build, "id array<long>, label array<string>, vector array<double>, order array<long>, parent array<long>, edge array<double>"))


def _best_rows(rows: DataFrame, trees: list[dict], windows: list[tuple[np.ndarray, np.ndarray]], keep: int,
               same_label: bool) -> DataFrame:
    """For every window of every anchor, the ``keep`` best of all rows, as ``anchor``, ``window``, ``best``."""
    shared = rows.sparkSession.sparkContext.broadcast((trees, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(tree, low.copy(), high, keep, same_label) for tree, (low, high) in zip(*shared.value)]
        width = max(tree["vector"].shape[1] for tree in shared.value[0])
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy(zero_copy_only=False)
                vectors = _matrix(part.column(2), width)
                for one in searches:
                    one.add(ids, labels, vectors[:, :one.tree["vector"].shape[1]])
        for one in searches:
            found = list(one.found())
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                             ["anchor", "window", "score", "id"])

    found = rows.select("id", F.col("label").cast("string"), "vector").mapInArrow(search, FOUND)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))), 1, keep)
    return found.groupBy("anchor", "window").agg(best.alias("best"))


def _slices(spark: SparkSession, trees: DataFrame, anchors: int) -> Iterator[list[dict]]:
    """The trees, a bounded number of vectors at a time."""
    widest = trees.agg(F.max(F.size("vector") / F.size("id"))).first()[0] or 1
    count = max(1, int(-(-anchors * widest // SLICE_VALUES)))
    numbered = trees.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(count)))
    for number in range(count):
        trees_here = []
        for row in numbered.where(F.col("slice") == number).toLocalIterator():
            vectors = np.array(row["vector"]).reshape(len(row["id"]), -1)
            trees_here.append({"id": np.array(row["id"]), "label": np.array(row["label"], object), "vector": vectors,
                               "order": row["order"], "parent": row["parent"], "edge": row["edge"]})
        if trees_here:
            yield trees_here


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   lowest_percent: int = 50, highest_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its closest rows of the same label.

    ``vectors`` has ``id`` (a whole number), ``label`` and ``vector``;
    ``is_anchor`` is a condition on these.  Components are multiplied by
    ``scale`` and rounded down, and a score is the inner product of such
    vectors.  An anchor's ``positives`` are the other rows of its label with the
    highest scores.  For each, the result has the highest ``negatives`` rows of
    other labels whose score lies between ``lowest_percent`` and
    ``highest_percent`` of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Equal scores are ordered by id.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part.  Of rows that share an id only the one with the
    smallest label and then vector counts, so repeated rows change nothing.
    Shorter vectors are filled up with zeros.  Other columns are ignored, and an
    empty table has an empty result.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "hard-negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], schema).write.parquet(folder)
    rows = stored(usable_vectors(vectors, scale), "vectors")
    anchors = rows.where(is_anchor).count()
    trees = stored(anchor_trees(rows, is_anchor, anchors), "anchor-trees")
    for part in _slices(spark, trees, anchors):
        anywhere = [(np.full((len(t["id"]), 1), -np.inf), np.full((len(t["id"]), 1), np.inf)) for t in part]
        closest = _best_rows(rows, part, anywhere, positives, same_label=True).toPandas()
        known = {a: [(-r["below"], r["id"]) for r in best] for a, best in zip(closest["anchor"], closest["best"])}
        windows = []
        for tree in part:
            low, high = np.full((len(tree["id"]), positives), np.inf), np.full((len(tree["id"]), positives), -np.inf)
            for at, anchor in enumerate(tree["id"].tolist()):
                for place, (score, _) in enumerate(known.get(anchor, ())):
                    low[at, place], high[at, place] = -(-score * lowest_percent // 100), score * highest_percent // 100
            windows.append((low, high))
        pairs = pd.DataFrame([(a, place, row, score) for a, found in known.items() for place, (score, row) in enumerate(found)],
                             columns=["anchor", "window", "positive_id", "positive_score"])
        near = _best_rows(rows, part, windows, negatives, same_label=False)
        named = near.join(F.broadcast(spark.createDataFrame(pairs, "anchor long, window int, positive_id long, positive_score long")),
                          ["anchor", "window"])
        (named.select("anchor", "positive_id", "positive_score", F.posexplode("best").alias("place", "negative"))
         .select(F.col("anchor").alias("anchor_id"), "positive_id", (F.col("place") + 1).alias("rank"),
                 F.col("negative.id").alias("negative_id"), "positive_score", (-F.col("negative.below")).alias("negative_score"))
         .write.mode("append").parquet(folder))
    return spark.read.schema(schema).parquet(folder)
