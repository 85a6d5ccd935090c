"""Removal of passages that occur in more than one place of a corpus.

Lines are cut into sentences, and each of these units is normalised and
hashed.  The first occurrence of a unit, by document and place, is kept.  A
passage to remove is a run of neighbouring units that all occurred earlier.
One unit of some words is enough; shorter ones, which may be common phrases,
have to add up to more.  Results carry the places in the original text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.llm.batches import map_rows
from crashframe.llm.tables import stored
from crashframe.session import ensure_checkpoint_dir

#: Words of a run that is removed though each of its units is short, and of a unit that is removed by itself.
MIN_WORDS = 25
MIN_UNIT_WORDS = 8
#: A unit ends at a line break, or after a sentence's last mark.
UNIT_END = re.compile(r"\n|[.!?](?=\s)")
WORD = re.compile(r"[^\W_]+")


def text_units(text: str) -> list[tuple[int, int, int, int]]:
    """(start, end, words, digest) of each unit with a letter or digit; case and marks don't matter."""
    ends = [found.end() for found in UNIT_END.finditer(text)]
    units = []
    for start, end in zip([0, *ends], [*ends, len(text)]):
        words = WORD.findall(text[start:end].lower())
        if words:
            units.append((start, end, len(words), xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63))
    return units


def document_units(docs: DataFrame) -> DataFrame:
    """One row per unit of every whole text, numbered within its document."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_units(t or "") for t in batch.column(1).to_pylist()]
        sizes = [len(units) for units in found]
        values = np.array([u for units in found for u in units], np.int64).reshape(-1, 4)
        numbers = np.concatenate([*map(np.arange, sizes), np.empty(0, np.int64)]).astype(np.int32)
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        spans = [pa.array(values[:, i].astype(np.int32)) for i in range(3)]
        return pa.RecordBatch.from_arrays([ids, pa.array(numbers), *spans, pa.array(values[:, 3].copy())],
                                          ["doc_id", "number", "start", "end", "words", "digest"])

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), convert,
                    "doc_id long, number int, start int, end int, words int, digest long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_unit_words: int = MIN_UNIT_WORDS) -> DataFrame:
    """The passages to remove: ``doc_id``, ``start``, ``end`` (exclusive, in code points), ``n_words``,
    and where the first of their units was kept (``kept_doc_id``, ``kept_start``).

    Units are equal if 64-bit hashes of their words are.  Null and empty texts
    have no units.  Rows with the same ``doc_id`` count as one document, so
    what is equal at the same place is not a repetition; rows without one are
    left alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    units = stored(document_units(docs.where(F.col("doc_id").isNotNull())), "units")
    place = F.struct("doc_id", "start")
    # Stored without partitioning, so that the join shuffles both sides and Spark can split frequent units.
    firsts = (units.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
              .where(F.col("kept") != F.col("last")).drop("last").checkpoint())
    later = units.join(firsts, "digest").where(place != F.col("kept")).select("doc_id", "number", "start", "end", "words", "kept").distinct()
    run = F.col("number") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("number"))
    return (later.withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                 F.max("words").alias("longest"),
                 F.min_by("kept", "number").alias("kept"))
            .where((F.col("n_words") >= min_words) | (F.col("longest") >= min_unit_words))
            .select("doc_id", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.start").alias("kept_start")))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the given ``passages``; all other columns stay as they are."""
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(span["end"].alias("at"), F.concat(state["out"], between).alias("out"))

    left = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    whole = docs.select("doc_id", F.col("text").cast("string"), F.struct("*").alias("document"))  # so that no name can clash
    result = whole.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(left))
    return result.select(*[text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])
