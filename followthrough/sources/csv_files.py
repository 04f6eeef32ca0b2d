"""CSV extract I/O. Files are read as numbered lines or records to prevent silent data loss.

Spark's CSV reader is not used: it skips blank lines, accepts stray quotes, and merges rows after an unclosed quote.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from followthrough.functions.common import coalesce_zero
from followthrough.operators.skew import SlicedRows
from followthrough.sources.folders import Folder
from followthrough.sources.schemas import TableSpec
from followthrough.sources.scratch import materialize

# RFC 4180 with a header: quotes are escaped by doubling, and surrounding whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A quote that stays open for more lines than this is treated as unclosed, which makes its line malformed.
MAX_RECORD_LINES = 100_000


def write_table(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Write a new folder of CSV files whose values round-trip through the loader."""
    df.select(*(col(name).cast("string") for name in spec.columns)).write.csv(
        path, **_DIALECT
    )


def with_file_position(text: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and split offset."""
    return text.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def number_lines(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Assign line numbers within each file, even when its splits are read in parallel.

    A task reads a split's lines in order, so only the line counts of preceding splits are needed. The input must
    not have been shuffled since `with_file_position`. Per-split offsets are also materialized, so downstream steps
    don't recompute them and Spark knows the offset table is small when it plans the join.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = materialize_fn(df.withColumn("serial", monotonically_increasing_id()))
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("serial").alias("first_serial"), count("*").alias("lines")
    )
    window = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = splits_df.select(
        *split_keys,
        (coalesce_zero(F.sum("lines").over(window)) + 1 - col("first_serial")).alias(
            "shift"
        ),
    )
    numbered_df = lines_df.join(materialize_fn(offsets_df), split_keys).withColumn(
        "line_no", col("serial") + col("shift")
    )
    return numbered_df.drop("split_start", "serial", "shift")


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read files matching a glob pattern as numbered lines, with file names relative to `folder`."""
    text_df = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter=pattern)
    # Spark returns paths as URIs. Escape literal plus signs so they aren't decoded as spaces.
    path = url_decode(replace("file_name", lit("+"), lit("%2B")))
    relative_path = substr(path, lit(len(Folder(spark, folder).path) + 2))
    return number_lines(with_file_position(text_df)).select(
        relative_path.alias("file_name"), "line_no", "line_text"
    )


def read_records(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read records from a CSV file or folder, each with its starting line number.

    With `multiline`, lines are concatenated from an opening quote through its closing quote. A line whose quote is
    never closed remains a separate record. Large files are read in parallel in both modes.
    """
    positioned_df = with_file_position(
        spark.read.text(path, lineSep="\n" if multiline else None)
    )
    if not multiline:
        return number_lines(positioned_df)
    join_keys = ["file_name", "line_no"]
    text = col("line_text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    # Materialize the flag with the lines so multiline detection can skip Parquet pages with no flagged lines.
    lines_df = number_lines(
        positioned_df.withColumn("has_odd_quotes", quote_count % 2 == 1)
    )
    multiline_df = materialize(_find_multiline_record_lines(lines_df))
    sorted_lines = sort_array(collect_list(struct("line_no", text)))["line_text"]
    merged_df = (
        lines_df.join(multiline_df, join_keys)
        .groupBy("file_name", "first_line")
        .agg(array_join(sorted_lines, "\n"))
    )
    records_df = (
        lines_df.join(multiline_df, join_keys, "left_anti")
        .select(*join_keys, text)
        .union(merged_df)
    )
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records_df.withColumn("line_text", text_without_cr)


def _find_multiline_record_lines(df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to its `first_line` by pairing lines with odd quote counts."""
    odd_quotes_df = materialize(
        df.where(col("has_odd_quotes") & (col("line_no") > 1)).select(
            "file_name", "line_no"
        )
    )
    ranked_df = (
        SlicedRows.of(odd_quotes_df, ["file_name"], ["line_no"])
        .with_position("nth")
        .with_previous()
        .result()
    )
    first_line = col("previous.line_no")
    closing_lines_df = ranked_df.where(
        (col("nth") % 2 == 0) & (col("line_no") - first_line < MAX_RECORD_LINES)
    )
    line_numbers = explode(sequence(first_line, "line_no"))
    return closing_lines_df.select(
        "file_name", line_numbers.alias("line_no"), first_line.alias("first_line")
    )
