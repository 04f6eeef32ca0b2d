"""Diagnostics that break down failures by partner, day and batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    to_date,
    try_divide,
    unix_date,
    when,
)

from followthrough.functions import rules
from followthrough.functions.common import first_match, alias_all, coalesce_zero
from followthrough.functions.lead_ids import lead_number
from followthrough.functions.wallclock import try_cast_int, is_on_the_hour
from followthrough.operators.medians import summarize_integers
from followthrough.operators.skew import SlicedRows
from followthrough.vocabulary import UNTOUCHED, Sla

# Runs of consecutive IDs are first detected within ranges of this size, which bounds window partition sizes.
IDS_PER_RANGE = 1 << 16


def summarize_latency(ledger: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the lead count and the min, median and max minutes to first touch per group."""
    summary = summarize_integers(ledger, group_cols, "minutes_to_first_touch")
    return summary.select(
        *group_cols, "rows", try_cast_int("min"), "median", try_cast_int("max")
    ).toDF(*group_cols, "leads", "min_minutes", "median_minutes", "max_minutes")


def daily_failure_trend(ledger: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each partner's process failure rate per receipt date and over the preceding calendar days."""
    daily_counts = ledger.groupBy(
        "source", to_date("received_at").alias("received_date")
    ).agg(
        count("*").alias("leads"),
        count_if(rules.is_process_failure()).alias("failures"),
    )
    lookback_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("received_date"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_leads = F.sum("leads").over(lookback_window)
    return daily_counts.select(
        *("source", "received_date", "leads"),
        try_divide("failures", "leads").alias("failure_rate"),
        coalesce_zero(prior_leads).alias("prior_leads"),
        try_divide(F.sum("failures").over(lookback_window), prior_leads).alias(
            "prior_failure_rate"
        ),
    )


def _merge_adjacent_blocks(blocks: DataFrame, scope: Column) -> DataFrame:
    """Merge contiguous blocks with the same source and failure type within each `scope`."""
    partition_cols = ["source", "failure", "scope"]
    # Gaps and islands: the lead number minus the running lead count is constant within a contiguous run.
    running_count = F.sum("leads").over(
        Window.partitionBy(*partition_cols).orderBy("first_number")
    )
    aggregates = {
        "first_number": F.min("first_number"),
        "last_number": F.max("last_number"),
        "leads": F.sum("leads"),
        "first_received_at": F.min("first_received_at"),
        "last_received_at": F.max("last_received_at"),
    }
    runs = blocks.withColumn("scope", scope).withColumn(
        "run", col("last_number") - running_count
    )
    return runs.groupBy(*partition_cols, "run").agg(*alias_all(aggregates))


def find_failure_blocks(
    ledger: DataFrame, min_length: int = 3, ids_per_range: int = IDS_PER_RANGE
) -> DataFrame:
    """Find maximal runs of consecutive lead numbers from one partner that were all untouched or all late."""
    failure = first_match(
        (rules.has_outcome(UNTOUCHED), "untouched"),
        (col("sla_status") == Sla.LATE, "late"),
    )
    first = col("first_number")
    last = col("last_number")
    received = col("received_at")
    single_lead_blocks = (
        ledger.select(
            "source",
            received,
            failure.alias("failure"),
            lead_number().alias("first_number"),
        )
        .dropna(subset=["failure", "first_number"])
        .withColumns(
            {
                "last_number": first,
                "leads": lit(1),
                "first_received_at": received,
                "last_received_at": received,
            }
        )
    )
    partial_blocks = _merge_adjacent_blocks(
        single_lead_blocks, scope=first - first % ids_per_range
    )

    # Only blocks at a range boundary can extend into an adjacent range, and each range has at most two.
    at_boundary = (first % ids_per_range == 0) | ((last + 1) % ids_per_range == 0)
    meets_min_length = col("leads") >= min_length
    blocks = _merge_adjacent_blocks(
        partial_blocks.where(at_boundary | meets_min_length),
        scope=when(~at_boundary, first),
    )
    return blocks.where(meets_min_length).select(
        "first_number",
        "last_number",
        "source",
        "failure",
        "leads",
        "first_received_at",
        "last_received_at",
    )


def detect_batch_delivery(leads: DataFrame) -> DataFrame:
    """Per partner, count leads received exactly on the hour and leads received earlier than the preceding ID."""
    numbered = leads.select(
        "source", "lead_id", "received_at", lead_number().alias("number")
    )
    lagged = (
        SlicedRows.of(numbered, ["source"], ["number", "lead_id"])
        .with_previous("received_at")
        .result()
    )
    # IDs without a number sort first, so a numbered predecessor implies a numbered lead.
    is_out_of_order = col("previous.number").isNotNull() & (
        col("received_at") < col("previous.received_at")
    )
    aggregates = {"leads": count("*")}
    for name, condition in {
        "on_the_hour": is_on_the_hour("received_at"),
        "out_of_order": is_out_of_order,
    }.items():
        aggregates |= {
            name: count_if(condition),
            f"{name}_share": count_if(condition) / count("*"),
        }
    return lagged.groupBy("source").agg(*alias_all(aggregates))


def measure_outcome_spread(ledger: DataFrame) -> DataFrame:
    """Count distinct first agents and partners per outcome, with the top agent's and top partner's share of leads."""
    entity_counts = (
        ledger.select(
            "primary_outcome",
            col("agent_id").alias("agent"),
            col("source").alias("partner"),
        )
        .unpivot("primary_outcome", ["agent", "partner"], "role", "holder")
        .dropna()
        .groupBy("primary_outcome", "role", "holder")
        .count()
    )
    agent_leads, partner_leads = (
        when(col("role") == role, col("count")) for role in ("agent", "partner")
    )
    total_leads = F.sum(partner_leads)
    return entity_counts.groupBy("primary_outcome").agg(
        total_leads.alias("leads"),
        count(agent_leads).alias("agents"),
        count(partner_leads).alias("partners"),
        (F.max(agent_leads) / total_leads).alias("top_agent_share"),
        (F.max(partner_leads) / total_leads).alias("top_partner_share"),
    )
