"""Change feed tables, which let a stream upsert into plain Parquet.

A row with `change` +1 is an insert and one with -1 is a retraction. An update is one of each. A
micro-batch therefore writes only its changes, as one new folder that consumers can process. Changes
that cancel out are dropped when old folders are compacted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from followthrough.sources.store import Draft, Release

CHANGE_COLUMN = "change"


def read_change_feed(
    release: Release, table: str, row_schema: StructType | str
) -> DataFrame:
    """Read a table's full change feed, which is empty before the job's first micro-batch."""
    row_type = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    return release.read(
        table, if_absent=StructType([*row_type, StructField(CHANGE_COLUMN, LongType())])
    )


def net(changes: DataFrame) -> DataFrame:
    """Sum the changes for each distinct row and drop those that cancel out."""
    data_columns = [name for name in changes.columns if name != CHANGE_COLUMN]
    return (
        changes.groupBy(*data_columns)
        .agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN))
        .where(col(CHANGE_COLUMN) != 0)
    )


def standing(changes: DataFrame) -> DataFrame:
    """Return the current snapshot of a change feed."""
    return net(changes).drop(CHANGE_COLUMN)


def append_changes(
    draft: Draft, table: str, previous_changes: DataFrame, new_rows: DataFrame, key: str
) -> DataFrame:
    """Append and return the changes that replace the snapshot of `previous_changes` with `new_rows`.

    `key` is the lookup column by which the feed is sorted.
    """
    retractions = previous_changes.withColumn(CHANGE_COLUMN, -col(CHANGE_COLUMN))
    return draft.append(
        table,
        net(new_rows.withColumn(CHANGE_COLUMN, lit(1)).unionByName(retractions)),
        condense=net,
        sort_by=key,
    )
