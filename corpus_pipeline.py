"""From raw documents to training tokens, in stages that each keep their result.

``run`` applies ``STAGES`` in order.  Every stage is written as Parquet to the
shared work folder and read from there by the next one, so a lost executor
costs at most part of one stage.  All stages but the last return the columns
of their input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm import bpe, decontamination, language, secret_scan, simhash
from crashframe.llm.queries import default_tokenizer
from crashframe.llm.tables import stored, without_documents


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Keep the documents written in one of ``languages``, or in any language that the labels teach.

    Documents without a label get the language that was found as theirs.  Null
    texts and texts without letters have no language and go.  If no document has
    a label to learn from, only letters are looked for.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("document"), language.predicted(model, F.col("text").cast("string"), docs)["lang"].alias("found"))
    wanted = F.col("found") != language.UNKNOWN if languages is None else F.col("found").isin(list(languages))
    lang = F.coalesce(F.col("document").getField("lang"), "found").alias("lang")
    return found.where(wanted).select(*[lang if c == "lang" else F.col("document").getField(c).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group of near duplicates.

    Rows that share a ``doc_id`` count as one document; rows without one stay.
    """
    groups = simhash.near_duplicates(docs)
    return without_documents(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return without_documents(docs, decontamination.find_leaks(docs, benchmark))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark, and count the characters again where a column tells them."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` of every document."""
    encoded = bpe.encode_documents(docs, default_tokenizer())
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("language identification", keep_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents that pass the stages."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
