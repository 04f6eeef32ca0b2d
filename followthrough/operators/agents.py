"""Aggregate outreach by agent to distinguish individual performance issues from systemic ones."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lag,
    when,
)

from followthrough.functions import attempts as attempt
from followthrough.functions.common import is_true, share_where
from followthrough.functions.rules import has_outcome
from followthrough.functions.wallclock import is_outside_hours, tick
from followthrough.operators.ledger import outcomes
from followthrough.operators.skew import salted_join
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.vocabulary import ABANDONED, CONNECTED, EventKind


def summarize_workload(
    leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count each agent's attempts and leads, and the outcomes of the leads that the agent attempted first."""
    workload_df = (
        attempts.groupBy("lead_id", "agent_id")
        .count()
        .join(leads, "lead_id", "left_semi")
        .groupBy("agent_id")
        .agg(F.sum("count").alias("attempts"), count("*").alias("leads_attempted"))
    )
    outcome_counts_df = (
        outcomes(leads, attempts, policy)
        .groupBy("agent_id")
        .agg(
            count("*").alias("leads_owned"),
            count_if(has_outcome(CONNECTED)).alias("connected"),
            count_if(has_outcome(ABANDONED)).alias("abandoned"),
        )
    )
    return workload_df.join(outcome_counts_df, "agent_id", "left").fillna(0)


def sessionize_off_hours_attempts(
    attempts: DataFrame, gap: timedelta, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group each agent's attempts outside staffed hours into sessions, split by inactivity longer than `gap`.

    Attempts in the same fixed time bucket of length `gap` always share a session. Sessionization therefore runs
    on buckets, of which even the automatic dialer has only a few dozen per night.
    """
    off_hours_df = attempts.where(
        is_outside_hours(hour("attempted_at"), policy.staffed_hours)
    )
    bucketed_df = off_hours_df.withColumn("slot", tick("attempted_at", gap))
    bucket_bounds_df = bucketed_df.groupBy("agent_id", "slot").agg(
        F.min("attempted_at").alias("first"), F.max("attempted_at").alias("last")
    )

    agent_window = Window.partitionBy("agent_id").orderBy("slot")
    is_same_session = is_true(col("first") - lag("last").over(agent_window) <= gap)
    sessions_df = bucket_bounds_df.withColumn(
        "opens_run", when(~is_same_session, col("first"))
    ).select(
        "agent_id", "slot", F.max("opens_run").over(agent_window).alias("run_start")
    )
    return (
        salted_join(bucketed_df, sessions_df, ["agent_id", "slot"], ["attempt_id"])
        .groupBy("agent_id", "run_start")
        .agg(
            F.max("attempted_at").alias("run_end"),
            count("*").alias("attempts"),
            count_distinct("lead_id").alias("leads"),
        )
    )


def summarize_call_durations(
    events: DataFrame, short_call_seconds: int = 3
) -> DataFrame:
    """Summarize each agent's calls in the event feed: average duration, short-call count and connect rate."""
    calls_df = (
        events.where(col("kind") == EventKind.ATTEMPT)
        .select("event_id", "attempt_info.*")
        .where(attempt.is_call() & col("agent_id").isNotNull())
        .distinct()
    )
    valid_duration = when(col("duration_seconds") >= 0, col("duration_seconds"))
    return calls_df.groupBy("agent_id").agg(
        count("*").alias("calls"),
        count(valid_duration).alias("timed_calls"),
        avg(valid_duration).alias("avg_duration_seconds"),
        count_if(valid_duration <= short_call_seconds).alias("short_calls"),
        share_where(is_true(attempt.is_connect())).alias("connect_share"),
    )
