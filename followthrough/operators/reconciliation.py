"""Reconcile leads from the partner to the dialer, measuring drop-off and latency at each hop.

The router log may contain any number of rows per lead, so it is always aggregated to one row per lead
before it is joined.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from followthrough.functions.common import first_match, alias_all, coalesce_zero
from followthrough.functions.wallclock import (
    HOUR,
    MINUTE,
    try_cast_int,
    elapsed,
    elapsed_rounded,
    next_tick,
    tick,
    tick_start,
    timestamp_ntz_literal,
)
from followthrough.operators.activity import log_clock, with_activity
from followthrough.operators.medians import summarize_floats
from followthrough.operators.people import LEAD_ORDER
from followthrough.operators.skew import take_first_n_per_group
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.session import get_shuffle_partitions
from followthrough.sources.scratch import materialize

COMPLETE_BATCH = "complete"
# At this size, the full timestamp range (years 1 to 9999) spans about 10,000 blocks.
HOURS_PER_BLOCK = 8192


def get_latest_manifests(manifests: DataFrame) -> DataFrame:
    """Return the latest manifest for each batch, breaking ties by the highest expected row count."""
    precedence = [desc("sent_at"), desc_nulls_last("expected_rows"), "source"]
    return take_first_n_per_group(manifests, ["batch_id"], precedence).select(
        "batch_id", "source", "expected_rows"
    )


def reconcile_batches(
    manifests: DataFrame, hops: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """For every batch known anywhere, the leads announced against the distinct leads that landed."""
    arrivals = hops.select("batch_id", "lead_id").union(
        deliveries.select("batch_id", "lead_id")
    )
    landed_counts = (
        arrivals.dropna(subset=["batch_id"])
        .groupBy("batch_id")
        .agg(count_distinct("lead_id").alias("landed_rows"))
    )
    missing_rows = col("expected_rows") - col("landed_rows")
    verdict = first_match(
        (col("source").isNull(), "no_manifest"),
        (missing_rows.isNull(), "no_count"),
        (missing_rows > 0, "short"),
        (missing_rows < 0, "over"),
        otherwise=COMPLETE_BATCH,
    )
    batches = (
        get_latest_manifests(manifests)
        .join(landed_counts, "batch_id", "full")
        .fillna({"landed_rows": 0})
    )
    return batches.withColumns({"missing_rows": missing_rows, "verdict": verdict})


def with_routing(leads: DataFrame, hops: DataFrame) -> DataFrame:
    """Add each lead's ingestion and routing timestamps and latest skip reason. All are null if it was never queued."""
    latest_first = struct(
        timestamp_ntz_literal(datetime.max) - col("ingested_at"), "skip_reason"
    )
    routing_summary = hops.groupBy("lead_id").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min("routed_at").alias("first_routed_at"),
        F.min(when(col("skip_reason").isNotNull(), latest_first))["skip_reason"].alias(
            "last_skip_reason"
        ),
    )
    return leads.join(routing_summary, "lead_id", "left")


def reconcile_hops(
    leads: DataFrame, attempts: DataFrame, manifests: DataFrame, hops: DataFrame
) -> DataFrame:
    """Count the leads sent, ingested, routed and attempted per partner, and the drop-off between stages."""
    is_routed = col("first_routed_at").isNotNull()
    is_attempted = col("attempts") > 0
    stage_counts = (
        with_routing(with_activity(leads, attempts), hops)
        .groupBy("source")
        .agg(
            count("*").alias("ingested"),
            count_if(is_routed).alias("routed"),
            count_if(is_attempted).alias("attempted"),
            count_if(is_routed & ~is_attempted).alias("routed_not_attempted"),
        )
    )
    sent_counts = (
        get_latest_manifests(manifests)
        .groupBy("source")
        .agg(F.sum("expected_rows").alias("sent"))
    )
    return (
        sent_counts.join(stage_counts, "source", "full")
        .fillna(0)
        .select(
            *("source", "sent", "ingested", "routed", "attempted"),
            (col("sent") - col("ingested")).alias("not_ingested"),
            (col("ingested") - col("routed")).alias("not_routed"),
            "routed_not_attempted",
        )
    )


def measure_hop_latency(
    leads: DataFrame, attempts: DataFrame, hops: DataFrame
) -> DataFrame:
    """Compute the median and maximum latency in minutes per partner and hop."""
    latencies = {
        "delivery": elapsed("received_at", "first_ingested_at", MINUTE),
        "routing": elapsed("first_ingested_at", "first_routed_at", MINUTE),
        "dialing": elapsed("first_routed_at", "first_attempt_at", MINUTE),
    }
    per_lead = with_routing(with_activity(leads, attempts), hops).select(
        "source", *alias_all(latencies)
    )
    summary = summarize_floats(
        per_lead.unpivot("source", list(latencies), "hop", "minutes"),
        ["source", "hop"],
        "minutes",
    )
    return summary.toDF("source", "hop", "leads", "median_minutes", "max_minutes")


def find_untouched_leads(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the leads that have no attempts."""
    return leads.join(attempts.select("lead_id").distinct(), "lead_id", "left_anti")


def explain_untouched(
    leads: DataFrame, attempts: DataFrame, hops: DataFrame
) -> DataFrame:
    """Classify each lead that has no attempts by the furthest routing stage it reached."""
    cause = first_match(
        (col("first_routed_at").isNotNull(), "routed_not_dialed"),
        (col("last_skip_reason").isNotNull(), "skipped"),
        (col("last_ingested_at").isNotNull(), "unassigned"),
        otherwise="never_queued",
    )
    skip_reason = when(col("first_routed_at").isNull(), col("last_skip_reason"))
    return with_routing(find_untouched_leads(leads, attempts), hops).select(
        "lead_id",
        "source",
        "received_at",
        cause.alias("cause"),
        skip_reason.alias("skip_reason"),
        "last_ingested_at",
    )


def measure_backlog(
    leads: DataFrame,
    attempts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count the leads awaiting a first attempt per partner and identify the oldest one."""
    backlog = find_untouched_leads(leads, attempts).withColumn(
        "as_of", log_clock(attempts, as_of)
    )
    return backlog.groupBy("source").agg(
        count("*").alias("waiting"),
        count_if(col("as_of") > col("received_at") + policy.sla_minutes * MINUTE).alias(
            "past_sla"
        ),
        min_by("lead_id", struct(*LEAD_ORDER)).alias("oldest_lead_id"),
        F.min("received_at").alias("oldest_received_at"),
        try_cast_int(elapsed_rounded(F.min("received_at"), F.max("as_of"), HOUR)).alias(
            "oldest_age_hours"
        ),
    )


def replay_queue(hops: DataFrame) -> DataFrame:
    """Build hourly snapshots of the routing queue: messages routed later, messages never routed, and the maximum lag.

    Each message emits one delta on enqueue and one on dequeue. Running totals are computed within blocks of
    hours and then across blocks, so a sentinel date cannot overload a single task.
    """
    ingested_at = col("ingested_at")
    routed_at = col("routed_at")
    messages = hops.where(col("skip_reason").isNull()).distinct()
    intervals = messages.select(
        ingested_at,
        next_tick(ingested_at, HOUR).alias("enters"),
        next_tick(routed_at, HOUR).alias("leaves"),
    )

    def build_delta(hour_col: str, lagging: int, lost: int, dequeued_ingested_at=None):
        values = {
            "hour": col(hour_col),
            "lagging": lagging,
            "lost": lost,
            "leaver_ingested_at": dequeued_ingested_at,
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    deltas = first_match(
        (col("leaves").isNull(), array(build_delta("enters", 0, 1))),
        (
            col("leaves") > col("enters"),
            array(
                build_delta("enters", 1, 0), build_delta("leaves", -1, 0, ingested_at)
            ),
        ),
    )
    aggs = {
        "lagging": F.sum("lagging"),
        "lost": F.sum("lost"),
        "leaver_ingested_at": F.min("leaver_ingested_at"),
    }
    block = floor(col("hour") / HOURS_PER_BLOCK).alias("block")
    hourly_deltas = materialize(
        intervals.select(inline(deltas)).groupBy(block, "hour").agg(*alias_all(aggs))
    )
    blocks = _build_calendar_blocks(hops)
    hour_spine = blocks.select(
        "block", explode("hours").alias("hour"), lit(True).alias("is_reported")
    )

    def build_running_aggs(
        window: WindowSpec, order_col: str, frame_end: int
    ) -> list[Column]:
        running_window = window.orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        lookahead_window = window.orderBy(desc(order_col)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sums = [
            coalesce_zero(F.sum(name).over(running_window)).alias(
                f"{name}_by_{order_col}"
            )
            for name in ("lagging", "lost")
        ]
        return [
            *sums,
            F.min("leaver_ingested_at")
            .over(lookahead_window)
            .alias(f"oldest_by_{order_col}"),
        ]

    per_block = hourly_deltas.unionByName(
        blocks.select("block"), allowMissingColumns=True
    ).groupBy("block")
    block_offsets = per_block.agg(*alias_all(aggs)).select(
        "block", *build_running_aggs(Window.partitionBy(), "block", -1)
    )
    per_hour = hourly_deltas.unionByName(hour_spine, allowMissingColumns=True).groupBy(
        "block", "hour"
    )
    at_hour = tick_start("hour", HOUR)
    oldest_ingested_at = least("oldest_by_hour", "oldest_by_block")
    return (
        per_hour.agg(*alias_all(aggs), bool_or("is_reported").alias("is_reported"))
        .select(
            "block",
            "hour",
            "is_reported",
            *build_running_aggs(Window.partitionBy("block"), "hour", 0),
        )
        .where("is_reported")
        .join(block_offsets, "block")
        .select(
            at_hour.alias("at_hour"),
            (col("lagging_by_block") + col("lagging_by_hour")).alias("lagging"),
            (col("lost_by_block") + col("lost_by_hour")).alias("never_routed"),
            when(
                oldest_ingested_at <= at_hour,
                elapsed(oldest_ingested_at, at_hour, MINUTE),
            ).alias("oldest_lag_minutes"),
        )
    )


def _build_calendar_blocks(hops: DataFrame) -> DataFrame:
    """Generate the `hours` from the earliest to the latest ingestion, one row per `block`, repartitioned by block."""
    bounds = hops.agg(
        tick(F.min("ingested_at"), HOUR).alias("first"),
        tick(F.max("ingested_at"), HOUR).alias("last"),
    )
    block_ids = sequence(
        floor(col("first") / HOURS_PER_BLOCK), floor(col("last") / HOURS_PER_BLOCK)
    )
    blocks = bounds.withColumn("block", explode(block_ids)).repartition(
        get_shuffle_partitions(hops), "block"
    )
    block_start = col("block") * HOURS_PER_BLOCK
    hours = sequence(
        greatest("first", block_start), least("last", block_start + HOURS_PER_BLOCK - 1)
    )
    return blocks.select("block", hours.alias("hours"))
