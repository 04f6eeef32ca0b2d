"""Queries that return estimates: sketch-based aggregations and predicted probabilities."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from followthrough.functions.wallclock import HOUR
from followthrough.operators import estimates, models
from followthrough.operators.ledger import outcomes
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.tables import Tables

TRAIN_BEFORE = datetime(2026, 2, 1)


def approx_first_touch_percentiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate first-touch latency percentiles per partner, with a rank error of at most 0.05%."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_latency_percentiles(
        outcomes(tables.leads, tables.attempts), percents, "source"
    )


def approx_people_contacted(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the distinct people attempted per day and over its trailing dedupe window, with about 1% error."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_people_contacted(
        tables.leads, tables.attempts, policy.dedupe_days
    )


def approx_frequent_phones(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter phone numbers by share of attempts, such as placeholders and targets of retry storms."""
    tables = Tables(spark, data_dir)
    return estimates.find_frequent_phones(tables.leads, tables.attempts, min_share)


def connect_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = TRAIN_BEFORE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each lead's connect probability at receipt, to assess lead quality separately from handling."""
    tables = Tables(spark, data_dir)
    return models.predict_connects(tables.leads, tables.attempts, train_before, policy)


def process_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = TRAIN_BEFORE,
    settle_hours: int = 24,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each lead's process failure probability at receipt, so high-risk leads can be monitored early."""
    tables = Tables(spark, data_dir)
    return models.predict_process_failures(
        tables.leads, tables.attempts, train_before, settle_hours * HOUR, policy
    )
