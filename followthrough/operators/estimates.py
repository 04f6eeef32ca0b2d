"""Approximate aggregations that trade a bounded error for lower compute cost on long histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    to_date,
    when,
)

from followthrough.functions.wallclock import try_cast_int
from followthrough.operators.people import with_phone_key

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8% and takes at most 16 KB.
SKETCH_BITS = 14


def estimate_latency_percentiles(
    ledger: DataFrame, percentiles: Sequence[int], *group_cols: str
) -> DataFrame:
    """Compute approximate percentiles of minutes to first touch per group. Each estimate is an observed value."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        ledger.where(col("first_touch_at").isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("touched_leads"),
            percentile_approx(
                "minutes_to_first_touch", quantiles, PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "percent", "minutes"
    )
    return estimates.select("*", exploded).select(
        *group_cols,
        "percent",
        "touched_leads",
        try_cast_int("minutes").alias("minutes"),
    )


def _attempts_per_lead(
    leads: DataFrame, attempts: DataFrame, *group_cols: str
) -> DataFrame:
    """Pre-aggregate attempt counts by lead and `group_cols`, then join in each lead's phone key."""
    attempt_counts = attempts.groupBy("lead_id", *group_cols).agg(
        count("*").alias("attempts")
    )
    return attempt_counts.join(
        with_phone_key(leads).select("lead_id", "phone_e164"), "lead_id"
    )


def estimate_people_contacted(
    leads: DataFrame, attempts: DataFrame, window_days: int
) -> DataFrame:
    """Count attempts per day and estimate the distinct people attempted that day and over its trailing window.

    One HyperLogLog sketch is built per day. Trailing windows merge those sketches instead of rescanning the log.
    """
    daily_sketches = (
        _attempts_per_lead(
            leads, attempts.withColumn("day", to_date("attempted_at")), "day"
        )
        .groupBy("day")
        .agg(
            F.sum("attempts").alias("attempts"),
            hll_sketch_agg("phone_e164", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("people", hll_sketch_estimate("sketch"))
    )
    is_window_end = col("day") == col("attempt_date")
    daily_people = F.max(when(is_window_end, col("people")))
    return (
        daily_sketches.withColumn(
            "attempt_date", explode(sequence("day", date_add("day", window_days - 1)))
        )
        .groupBy("attempt_date")
        .agg(
            F.max(when(is_window_end, col("attempts"))).alias("attempts"),
            daily_people.alias("people"),
            greatest(daily_people, hll_sketch_estimate(hll_union_agg("sketch"))).alias(
                f"people_{window_days}d"
            ),
        )
        .dropna(subset=["attempts"])
    )


def find_frequent_phones(
    leads: DataFrame, attempts: DataFrame, min_share: float
) -> DataFrame:
    """Return the phone keys that account for at least `min_share` of all attempts (at most 1 / `min_share` keys).

    The counts are exact. Attempts must already be grouped by lead to look up their phone key, so a
    frequency sketch would only save a shuffle of narrow rows.
    """
    phone_counts = (
        _attempts_per_lead(leads, attempts)
        .groupBy("phone_e164")
        .agg(F.sum("attempts").alias("attempts"))
    )
    return phone_counts.where(
        col("attempts") / phone_counts.agg(F.sum("attempts")).scalar() >= min_share
    )
