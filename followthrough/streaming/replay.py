"""Helpers to feed a streaming job from a folder or backfill it from an archived table."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from followthrough.sources.schemas import EVENTS
from followthrough.sources.store import Store


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = EVENTS,
    max_bytes_per_batch: int = 8 << 30,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(folder)
    )


def replay(
    archive: DataFrame,
    arrival_order: Column,
    start_query: Callable[[DataFrame, Store], StreamingQuery],
    store: Store,
    num_batches: int = 3,
) -> None:
    """Replay every row of an archive through a job, unchanged, in batches of ascending numeric `arrival_order`.

    Each batch runs as one micro-batch, and rows with equal `arrival_order` stay together. The job stops after
    each batch and resumes from its checkpoint for the next, as it would when run on a schedule.
    """
    probabilities = [index / num_batches for index in range(1, num_batches)]
    split_points = archive.select(
        arrival_order.cast("double").alias("arrival")
    ).approxQuantile("arrival", probabilities, 0.01)
    input_path = f"{store.root}/_replayed"
    for lower_bound, upper_bound in pairwise(
        [float("-inf"), *sorted(set(split_points)), float("inf")]
    ):
        archive.where(
            (arrival_order > lit(lower_bound)) & (arrival_order <= lit(upper_bound))
        ).write.mode("append").parquet(input_path)
        start_query(
            archive.sparkSession.readStream.schema(archive.schema).parquet(input_path),
            store,
        ).awaitTermination()
