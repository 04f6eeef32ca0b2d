"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from followthrough.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="followthrough-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary folder under the shared checkpoint folder."""
    return TemporaryFolder(spark, shared_folder(spark))


def materialize_in(folder: str, spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write the rows to a new Parquet table under `folder`, and read them back in the given session."""
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result persists until the application exits.

    Writing Parquet instead of a checkpoint enables column pruning in downstream steps and gives
    Spark size statistics for join planning.
    """
    return materialize_in(
        create_scratch_folder(rows.sparkSession).path, rows.sparkSession, rows
    )
