"""Schemas and reader for the corpus tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )
