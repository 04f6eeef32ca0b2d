"""Exact medians of durations, computed without collecting a group's values in memory.

Spark's built-in `median` holds every distinct value of a group in a single task's memory. This module
counts rows per value first, then locates the median from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from followthrough.functions.common import alias_all, coalesce_zero


def _with_running_counts(
    counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add per-group row counts: `below` (rows with a smaller value) and `measured` (all non-null rows)."""
    group_window = Window.partitionBy(*group_cols)
    prior_window = group_window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    non_null_count = when(col(order_col).isNotNull(), col("count"))
    return counts.withColumns(
        {
            "below": coalesce_zero(F.sum(non_null_count).over(prior_window)),
            "measured": F.sum(non_null_count).over(group_window),
        }
    )


def _median_position_conditions() -> tuple[Column, Column]:
    """Return predicates for whether a row's cumulative count range covers the lower and upper median positions."""
    start = 2 * col("below")
    end = 2 * (col("below") + col("count"))
    total = col("measured")
    return (start < total) & (total <= end), (start <= total) & (total < end)


def _median(value_col: str) -> Column:
    lower, upper = (
        F.max(when(cond, col(value_col).cast("double")))
        for cond in _median_position_conditions()
    )
    return ((lower + upper) / 2).alias("median")


def summarize_integers(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, **additive_aggs: Column
) -> DataFrame:
    """Compute each group's row count, `min`, `median` and `max` of non-null values, and any additive aggregates.

    Intended for whole minutes or hours, where cardinality is bounded by the time range, not the row count.
    """
    counts = _with_running_counts(
        rows.groupBy(*group_cols, value_col).agg(
            *alias_all({"count": count("*"), **additive_aggs})
        ),
        group_cols,
        value_col,
    )
    return counts.groupBy(*group_cols).agg(
        F.sum("count").alias("rows"),
        F.min(value_col).alias("min"),
        _median(value_col),
        F.max(value_col).alias("max"),
        *(F.sum(name).alias(name) for name in additive_aggs),
    )


def summarize_floats(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, bin_width: float = 0.05
) -> DataFrame:
    """Compute the count (`rows`), `median` and `max` of non-null values per group, omitting all-null groups.

    Unrounded durations may all be distinct, so this first finds the one or two bins of width `bin_width`
    that contain the median, then sorts only the values in those bins. For minutes, the default bin is
    three seconds wide and so contains at most three million distinct values.
    """
    bin_index = floor(col(value_col) / bin_width).alias("band")
    counts = (
        rows.where(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .count()
        .select("*", bin_index)
    )
    bins = counts.groupBy(*group_cols, "band").agg(
        F.sum("count").alias("count"), F.max(value_col).alias("max")
    )
    has_lower_median, has_upper_median = _median_position_conditions()
    median_bins = (
        _with_running_counts(bins, group_cols, "band")
        .withColumn("max", F.max("max").over(Window.partitionBy(*group_cols)))
        .where(has_lower_median | has_upper_median)
        .select(
            *group_cols,
            "band",
            col("below").alias("below_band"),
            col("measured").alias("rows"),
            "max",
        )
    )
    return (
        _with_running_counts(
            counts.join(median_bins, [*group_cols, "band"]),
            [*group_cols, "band"],
            value_col,
        )
        .withColumns(
            {"below": col("below_band") + col("below"), "measured": col("rows")}
        )
        .groupBy(*group_cols)
        .agg(F.max("rows").alias("rows"), _median(value_col), F.max("max").alias("max"))
    )
