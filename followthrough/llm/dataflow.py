"""Shared Spark helpers for materializing and partitioning a corpus and aggregating its statistics."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from followthrough.session import get_shuffle_partitions
from followthrough.sources.scratch import materialize_in, create_scratch_folder

# A block is the text that one Python call holds in memory. Each row adds a fixed overhead, even if its text is empty.
BLOCK_BYTES = 8 << 20
ROW_BYTES = 64

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FAN_IN = 16
_FIXED_POINT_SCALE = 2.0**30


def settle(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the rows and have Spark clean up their shuffle files immediately, as they are no longer needed."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_in(folder or create_scratch_folder(spark).path, spark, rows)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `settle` function whose temporary tables are deleted when the context exits."""
    with create_scratch_folder(spark) as folder:
        yield partial(settle, folder=folder)


def assign_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """Hash each `doc_id` and `text` into a `block` of about `BLOCK_BYTES`. Return the rows and the block count.

    Hashing both columns avoids skew from duplicate texts or from many texts sharing one id.
    """
    total_bytes = documents.agg(
        F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES)
    ).first()[0]
    num_blocks = max(
        math.ceil((total_bytes or 0) / BLOCK_BYTES), get_shuffle_partitions(documents)
    )
    block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    return (
        documents.select(block_id.alias("block"), col("doc_id").cast("long"), "text"),
        num_blocks,
    )


def tree_sum(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum one fixed-shape array per task using tree aggregation, so the driver collects only a few partial sums.

    Terms are rounded to binary fixed point, so sums below a few million are exact and independent of order.
    """

    def to_record_batch(array: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"array": pa.array([array.tobytes()], pa.binary())})

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        arrays = (
            np.frombuffer(cell.as_buffer()).reshape(shape)
            for batch in batches
            for cell in batch["array"]
        )
        return sum(arrays, np.zeros(shape))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (summary := summarize(batches)).any():
            yield to_record_batch(
                np.round(summary.astype(np.float64) * _FIXED_POINT_SCALE)
                / _FIXED_POINT_SCALE
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(sum_batches(batches))

    partial_sums, num_partitions = (
        rows.mapInArrow(summarize_partition, "array binary"),
        get_shuffle_partitions(rows) + _FAN_IN,
    )
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
            merge_partial_sums, "array binary"
        )
    return sum(
        (np.frombuffer(row.array).reshape(shape) for row in partial_sums.collect()),
        np.zeros(shape),
    )
