"""Small literal DataFrames, built in the JVM to avoid starting a Python worker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_table(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame of numeric, boolean and string literals, or an empty DataFrame with any schema."""
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    values = array(*(struct(*map(lit, row)) for row in rows)).cast(ArrayType(row_type))
    df = spark.range(1, numPartitions=1).select(inline(values))
    # limit(0) tells the optimizer that the relation is empty, so it can optimize away joins and unions with it.
    return df if rows else df.limit(0)
