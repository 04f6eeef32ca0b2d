"""Output store selection for named queries."""

from pyspark.sql import SparkSession

from followthrough.sources.scratch import create_scratch_folder
from followthrough.sources.store import Store


def open_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store in `output_dir`, defaulting to an empty store in the shared scratch space."""
    return Store(spark, output_dir or create_scratch_folder(spark).path)
