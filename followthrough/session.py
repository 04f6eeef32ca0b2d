"""Session configuration: library size thresholds and recommended Spark settings. Neither affects results."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class SizeThreshold(NamedTuple):
    """A size threshold for switching execution strategy, configurable as a Spark setting."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured threshold, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs smaller than this fit in a single task, so hot key detection is skipped.
MIN_SLICED_BYTES = SizeThreshold("spark.followthrough.minSlicedBytes", 1 << 20)
# Minimum rows per slice when splitting a skewed group.
MIN_SLICE_ROWS = SizeThreshold("spark.followthrough.minSliceRows", 20_000)
# Lookup tables are broadcast up to this many rows and estimated bytes. Larger ones use a skew-aware shuffle join.
BROADCAST_ROWS = SizeThreshold("spark.followthrough.broadcastRows", 2_000_000)
BROADCAST_BYTES = SizeThreshold("spark.followthrough.broadcastBytes", 64 << 20)

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same plans. These two settings allow codegen cache reuse, even across restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state has one row per lead, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Pass it to `repartition` to prevent AQE partition coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("followthrough").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
