"""Running per-document Python code over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

ROWS_AT_ONCE = 256


class PerWorker:
    """What each Python worker builds from ``source`` at its first use, and keeps for its next tasks."""

    def __init__(self, build: Callable[[Any], Any], source: Any):
        self._build, self._source, self._built = build, source, None

    def get(self) -> Any:
        if self._built is None:
            self._built = self._build(self._source)
        return self._built


def per_worker(spark: SparkSession, build: Callable[[Any], Any], source: Any) -> Broadcast:
    """A broadcast whose ``value.get()`` is ``build(source)``, built once in each Python worker.

    The worker drops it with the broadcast, at its first task that doesn't use
    it, so it takes no memory from later steps.
    """
    return spark.sparkContext.broadcast(PerWorker(build, source))


def map_rows(df: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch],
             schema: str) -> DataFrame:
    """Apply ``convert`` to a few hundred rows at a time, inside the scan's tasks.

    Long documents make Spark's own batches large; slicing them keeps what a
    Python worker holds beside the input small.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield convert(batch.slice(start, ROWS_AT_ONCE))

    return df.mapInArrow(run, schema)
