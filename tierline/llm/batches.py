"""Helpers shared by the operators that work on Arrow batches of texts."""

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tierline.sinks.workspace import run_folder

#: Bytes of text handled at once, so that temporary arrays stay small however
#: many rows a batch has.  A single longer text is handled alone.
BYTES_AT_ONCE = 2_000_000

#: Settings under which results are written: few rows at once pass to Python, as
#: each task holds several copies of them, and shuffle files go when the write ends.
_WHILE_WRITING = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


_kept: list = []
_stage: int | None = None


def kept_in_stage(build: Callable) -> Callable:
    """``build`` with its results kept between the tasks of a stage.  Workers go on
    from stage to stage, so what one needs would take memory from all later ones."""
    _kept.append(lru_cache(maxsize=2)(build))
    return _kept[-1]


def _begin_task() -> None:
    global _stage
    task = TaskContext.get()
    if task and task.stageId() != _stage:
        _stage = task.stageId()
        for cached in _kept:
            cached.cache_clear()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", at_once: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in pieces of about ``at_once`` bytes of text."""
    _begin_task()
    for batch in batches:
        begin, size = 0, 0
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + length > at_once:
                yield batch.slice(begin, row - begin)
                begin, size = row, 0
            size += length
        if begin < batch.num_rows:
            yield batch.slice(begin)
    # An idle worker would keep what Arrow has freed.
    pa.default_memory_pool().release_unused()


def row_identity() -> Column:
    """A number for each doc_id and text: texts of a repeated or null doc_id
    differ in it, and only a row that stands there twice has it twice."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written once in the session's shared folder and read back, so
    that later steps neither repeat its work nor depend on lost executors."""
    spark: SparkSession = frame.sparkSession
    path = run_folder(spark, label)
    before = {key: spark.conf.get(key, None) for key in _WHILE_WRITING}
    try:
        for key, value in _WHILE_WRITING.items():
            spark.conf.set(key, value)
        frame.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(frame.schema).parquet(path)
