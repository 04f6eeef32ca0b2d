"""Queries that populate the data dictionary and monitor source data quality."""

from pyspark.sql import DataFrame, SparkSession

from followthrough.operators import profiling
from followthrough.operators.validation import union_table_results
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.tables import Tables

LEAD_CATEGORIES = (
    "source",
    "consent_sms",
    "consent_call",
    "property_zip",
    "lead_type",
    "status",
)
ATTEMPT_CATEGORIES = ("channel", "status", "agent_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and top value frequency for every column of both core tables."""
    tables = Tables(spark, data_dir)
    return union_table_results(
        profiling.profile_columns(tables.leads),
        profiling.profile_columns(tables.attempts),
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies for the categorical columns to expose unknown or misspelled values."""
    tables = Tables(spark, data_dir)
    return union_table_results(
        profiling.list_values(tables.leads, LEAD_CATEGORIES),
        profiling.list_values(tables.attempts, ATTEMPT_CATEGORIES),
    )


def phone_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phone formats that each partner sends, and the invalid numbers in each."""
    return profiling.count_phone_formats(Tables(spark, data_dir).leads)


def lead_quality_flags(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each lead's phone key, time zone and data quality flags.

    The flags cover invalid phones, unknown consent, missing emails and stale statuses.
    """
    tables = Tables(spark, data_dir)
    return profiling.flag_quality(
        tables.leads, tables.attempts, tables.zip_timezones, policy
    )


def null_rate_drift(
    spark: SparkSession, data_dir: str, *, min_leads: int = 10, min_rise: float = 0.25
) -> DataFrame:
    """Compare each partner's daily SMS consent and email null rates with its history to detect null spikes."""
    return profiling.track_null_rates(
        Tables(spark, data_dir).leads, ("consent_sms", "email"), min_leads, min_rise
    )
