"""Queries that validate the assumed cadence against the attempt log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from followthrough.operators import cadence, sensitivity
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.tables import Tables


def top_journeys(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Return the `k` most frequent sequences of calls and texts, to show the actual cadence."""
    tables = Tables(spark, data_dir)
    return cadence.rank_journeys(tables.leads, tables.attempts, k)


def stalled_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that followed the most common sequence but did not complete it."""
    tables = Tables(spark, data_dir)
    return cadence.find_stalled_journeys(tables.leads, tables.attempts)


def cadence_step_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median latency of the follow-up text and second call, the basis for the policy's deadlines."""
    tables = Tables(spark, data_dir)
    return cadence.measure_step_latency(tables.leads, tables.attempts)


def touch_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution and mode of touch counts for leads that were reached but never connected."""
    tables = Tables(spark, data_dir)
    return cadence.count_touches(tables.leads, tables.attempts)


def cadence_order_audit(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count leads per partner by whether their touches followed the expected channel order.

    Touch counts alone cannot detect out-of-order touches.
    """
    tables = Tables(spark, data_dir)
    classified_leads = cadence.classify_touch_order(
        tables.leads, tables.attempts, policy
    )
    return classified_leads.groupBy("source", "verdict").agg(count("*").alias("leads"))


def policy_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the process metrics under each scenario's first-touch SLA and cadence lengths."""
    tables = Tables(spark, data_dir)
    return sensitivity.compute_metrics_per_scenario(
        tables.leads, tables.attempts, tables.scenarios
    )


def policy_outcome_moves(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count leads whose outcome changes if the cadence is longer or shorter than assumed."""
    tables = Tables(spark, data_dir)
    return sensitivity.count_outcome_transitions(
        tables.leads, tables.attempts, tables.scenarios, policy
    )


def connect_length_sensitivity(
    spark: SparkSession, data_dir: str, *, min_seconds: Sequence[int] = (0, 10, 30, 60)
) -> DataFrame:
    """Compute the connect rate per minimum call duration, to show how much short completed calls inflate it."""
    return sensitivity.compute_connect_rate_per_min_duration(
        Tables(spark, data_dir).events, min_seconds
    )
