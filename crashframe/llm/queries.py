"""The corpus operators applied to a folder of Parquet tables.

Every function takes ``(spark, data_dir)``, reads ``documents``, ``pages`` or
``benchmark`` there as a whole, and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm import (bpe, decontamination, html_text, language, packing, passages, quality, secret_scan,
                            sharding, simhash, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """Path of the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that a document shares with an earlier place, with their offsets and where they are kept."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other details."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text decoded from them."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), default_tokenizer())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_report(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with equal bytes, and each document's place in its shard."""
    return sharding.shard_report(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics of every document and the verdict on it, which its source's record can decide."""
    return quality.judge_documents(_table(spark, data_dir, "documents"), F.col("source"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language.identify_languages(_table(spark, data_dir, "documents"), held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    return warc.archive_report(_table(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in pieces, packed into training sequences."""
    return packing.packing_report(_table(spark, data_dir, "documents"), default_tokenizer())
