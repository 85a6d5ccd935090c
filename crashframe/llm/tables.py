"""Small helpers for tables that several steps of an operator read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.session import new_work_dir

#: Rows of a number each, or little more: some 8 MB.
MAX_BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder as Parquet and read from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and the compressed columns take less space than a checkpoint.
    """
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def joinable(ids: DataFrame) -> DataFrame:
    """A list of small rows, stored, and sent to all executors by a join if it is short enough for that."""
    ids = stored(ids, "ids")
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def without_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among those of ``dropped``.

    The list is sent to all executors if it is short enough for that; a longer
    one is joined by shuffling.  Documents without a ``doc_id`` stay.
    """
    ids = joinable(dropped.select("doc_id").distinct())
    return docs.join(ids, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
