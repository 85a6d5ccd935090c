"""Quality rules for single texts and for the hosts they come from.

A text fails when it is too short or repeats itself too much.  Failures are
then counted per host.  A host with few documents says little about itself,
so its failure rate is drawn towards the rate of all hosts by a beta prior,
fitted to how much the rates of hosts differ beyond chance.  Documents of a
host whose rate stays above the limit are dropped as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.batches import map_rows
from crashframe.session import ensure_checkpoint_dir

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"
MAX_HOST_FAILURES = 0.5
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur more than once in the text."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for _ in range(window - 1):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    hashes.sort()
    if (hashes[1:] != hashes[:-1]).all():  # equal windows have equal hashes, so none is repeated
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    width, ranks = 1, ids
    while width < window:  # ranks of windows of twice the width come from pairs of ranks
        step = min(width, window - width)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        width += step
    again = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, ...]:
    """The ``METRICS`` of one text; words are divided at ASCII white space."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def text_metrics(docs: DataFrame, host: Column) -> DataFrame:
    """``doc_id``, ``host``, the metrics and ``base_failed`` of every whole text; a null text has no words."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([measure(t) for t in batch.column(2).to_pylist()], np.int64).reshape(-1, len(METRICS))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, values.T.copy())],
                                          ["doc_id", "host", *METRICS])

    rows = docs.select(F.col("doc_id").cast("long"), host.cast("string").alias("host"), F.col("text").cast("string"))
    measured = map_rows(rows, convert, "doc_id long, host string, " + ", ".join(f"{m} long" for m in METRICS))
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates, by the method of moments.

    ``hosts`` has ``n`` documents and ``failed`` ones per row.  Only five sums
    reach the driver.  Without any document, or if no host differs from the
    others beyond chance, the prior is so strong that it decides alone.
    """
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    count, docs, bad, squares, spread = hosts.agg(
        F.count("n"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)).first()
    if not docs:
        return 0.0, 1.0
    mean = bad / docs
    if mean in (0.0, 1.0) or count < 2:
        return mean, 1 - mean
    between = (spread - docs * mean * mean) / (mean * (1 - mean)) - (count - 1)
    alike = min(max(between / (docs - squares / docs - (count - 1) or 1), 1e-6), 1 - 1e-6)
    strength = 1 / alike - 1
    return mean * strength, (1 - mean) * strength


def judge_documents(docs: DataFrame, host: Column, max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``text_metrics`` of every document with ``host_rate`` and the verdict ``kept``.

    ``kept`` is false for a failed text and for every text of a host whose
    shrunk failure rate exceeds ``max_host_failures``.  Documents without a
    host are judged by their text alone, and their ``host_rate`` is null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    metrics = text_metrics(docs, host).checkpoint()
    hosts = (metrics.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed")).checkpoint())
    a, b = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    # Stored rates have no partitioning, so both sides are shuffled and Spark can split a host with many documents.
    return (metrics.join(rates, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_failures))
            .select("doc_id", *METRICS, "base_failed", "kept", "host", "host_rate"))
