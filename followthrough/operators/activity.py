"""Aggregate the outreach log to one row per lead."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from followthrough.functions import attempts as attempt
from followthrough.functions.attempts import ATTEMPT_ORDER
from followthrough.functions.common import distinct_values, alias_all
from followthrough.functions.wallclock import timestamp_ntz_literal
from followthrough.operators.skew import SlicedRows, take_first_n_per_group, salted_join
from followthrough.vocabulary import EMPTY_JOURNEY, STEP_SEPARATOR

COUNTS = ("attempts", "reachable_attempts", "calls", "texts", "failed_attempts")
FIRST_TIMES = ("first_attempt_at", "first_touch_at", "first_connect_at")
MILESTONES = (*FIRST_TIMES, "last_attempt_at")


def activity_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Build the per-lead count and milestone aggregates that all rules use, optionally filtered by `condition`."""

    def apply_filter(value: Column) -> Column:
        return value if condition is None else when(condition, value)

    attempted_at = apply_filter(col("attempted_at"))
    is_touch = apply_filter(attempt.is_touch())
    return {
        "attempts": count(attempted_at),
        "reachable_attempts": count_if(is_touch),
        "calls": count_if(apply_filter(attempt.is_call())),
        "texts": count_if(apply_filter(attempt.is_text())),
        "failed_attempts": count_if(~is_touch),
        "first_attempt_at": F.min(attempted_at),
        "first_touch_at": F.min(when(is_touch, attempted_at)),
        "first_connect_at": F.min(when(attempt.is_connect(), attempted_at)),
        "last_attempt_at": F.max(attempted_at),
    }


def merged_activity_aggregates() -> dict[str, Column]:
    """Build aggregates that merge partial `activity_aggregates` results from disjoint sets of a lead's attempts."""
    return {
        **{name: F.sum(name) for name in COUNTS},
        **{name: F.min(name) for name in FIRST_TIMES},
        "last_attempt_at": F.max("last_attempt_at"),
    }


def partition_by_lead(attempts: DataFrame) -> SlicedRows:
    """Partition attempts by lead and order them for window functions."""
    return SlicedRows.of(attempts, ["lead_id"], ATTEMPT_ORDER)


def join_to_leads(
    attempts: DataFrame, per_lead_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join attempts to a table with one row per lead, salting the join key to handle skew."""
    return salted_join(attempts, per_lead_df, ["lead_id"], ["attempt_id"], how)


def build_journeys(
    attempts: DataFrame, only: DataFrame | None = None, **array_aggs: Column
) -> DataFrame:
    """Return one row per attempted lead with its activity metrics, agents and `what_happened` (one step per attempt).

    Each attempt is shuffled once. Skewed leads are aggregated, sorted and formatted in slices, so the final task
    only merges partial results. `only` restricts the leads, and `array_aggs` adds array-valued aggregates.
    """

    def build_journey_aggs(
        parts: Column, get_agent_ids: Callable[[Column], Column]
    ) -> dict[str, Column]:
        sorted_parts = sort_array(collect_list(parts))
        return {
            "opener": sorted_parts[0]["opener"],
            "agent_ids": distinct_values(get_agent_ids(sorted_parts)),
            "what_happened": array_join(sorted_parts["what_happened"], STEP_SEPARATOR),
        }

    step_fields = {
        "opener": struct(*ATTEMPT_ORDER, "agent_id"),
        "what_happened": attempt.journey_step(),
    }
    partial_aggs = build_journey_aggs(
        col("step"), lambda steps: steps["opener"]["agent_id"]
    )
    merge_aggs = build_journey_aggs(
        struct(*partial_aggs), lambda slices: flatten(slices["agent_ids"])
    )
    union_aggs = {
        name: array_distinct(flatten(collect_list(name))) for name in array_aggs
    }
    sliced = partition_by_lead(
        attempts.withColumn("step", struct(*alias_all(step_fields)))
    )
    journeys_df = (
        sliced if only is None else sliced.join(only.select("lead_id"))
    ).aggregate(
        {**activity_aggregates(), **array_aggs, **partial_aggs},
        {**merged_activity_aggregates(), **union_aggs, **merge_aggs},
    )
    agent_count = size("agent_ids").cast("long").alias("agents")
    return journeys_df.select(
        "lead_id",
        *COUNTS,
        *MILESTONES,
        *array_aggs,
        "what_happened",
        "opener.agent_id",
        agent_count
    )


def with_activity(
    leads: DataFrame, attempts: DataFrame, journeys: bool = False, **array_aggs: Column
) -> DataFrame:
    """Add activity metrics, the first agent, the agent count and any extra array aggregates to every lead.

    Leads without attempts get zero counts and null milestones. All aggregates are combined map-side, so a
    lead in a retry loop costs one row per map task, and Spark prunes the aggregates that a query doesn't use.

    `journeys` adds `what_happened`. Collecting lists disables whole-stage codegen for the entire aggregation.
    """
    defaults = dict.fromkeys([*COUNTS, "agents"], 0)
    if journeys:
        activity_df, defaults["what_happened"] = (
            build_journeys(attempts, **array_aggs),
            EMPTY_JOURNEY,
        )
    else:
        agent_aggs = {
            "agent_id": min_by("agent_id", attempt.position()),
            "agents": count_distinct("agent_id"),
        }
        activity_df = attempts.groupBy("lead_id").agg(
            *alias_all({**activity_aggregates(), **array_aggs, **agent_aggs})
        )
    return leads.join(activity_df, "lead_id", "left").fillna(defaults)


def with_journeys(
    leads: DataFrame, attempts: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Add `what_happened`, building journeys for just these leads. `only` can be a cheaper source of their IDs."""
    journeys_df = build_journeys(attempts, leads if only is None else only).select(
        "lead_id", "what_happened"
    )
    return leads.join(journeys_df, "lead_id", "left").fillna(
        {"what_happened": EMPTY_JOURNEY}
    )


def nth_attempt_time(attempts: DataFrame, n: int, output_col: str) -> DataFrame:
    """Return the timestamp of the nth attempt for each lead with at least `n` rows in `attempts`."""
    first_n_df = take_first_n_per_group(attempts, ["lead_id"], ["attempted_at"], n)
    return first_n_df.where(col("nth") == n).select(
        "lead_id", col("attempted_at").alias(output_col)
    )


def log_clock(attempts: DataFrame, as_of: datetime | None = None) -> Column:
    """Return `as_of` if given, otherwise the latest attempt timestamp in the whole log as a scalar subquery."""
    return (
        attempts.agg(F.max("attempted_at")).scalar()
        if as_of is None
        else timestamp_ntz_literal(as_of)
    )
