"""Queries that audit outreach against consent and calling hours."""

from pyspark.sql import DataFrame, SparkSession

from followthrough.operators import compliance, consent, guards
from followthrough.operators.sensitivity import count_quiet_hours_risk_per_scenario
from followthrough.plans.outputs import open_store
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.tables import Tables


def compliance_counts(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the attempts and leads per partner that violate each consent or calling-hours rule."""
    tables = Tables(spark, data_dir)
    return compliance.count_breaches(
        tables.leads, tables.attempts, tables.zip_timezones, policy
    )


def quiet_hours_by_receipt_hour(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count second calls placed during local quiet hours by lead receipt hour, to detect a fixed retry delay."""
    tables = Tables(spark, data_dir)
    return compliance.count_quiet_hour_second_calls(
        tables.leads, tables.attempts, tables.zip_timezones, policy
    )


def terminal_sms_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SMS retries after a permanent carrier error, and whether a fallback call was allowed and placed."""
    tables = Tables(spark, data_dir)
    return compliance.find_terminal_retries(tables.leads, tables.attempts)


def log_zone_sensitivity(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how quiet-hours risk changes with a different log time zone or narrower allowed hours."""
    tables = Tables(spark, data_dir)
    return count_quiet_hours_risk_per_scenario(
        tables.leads, tables.attempts, tables.zip_timezones, tables.scenarios, policy
    )


def known_landlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a landline SMS suppression list from carrier errors, with the texts wasted on them for later leads."""
    tables = Tables(spark, data_dir)
    return compliance.list_landlines(tables.leads, tables.attempts)


def guardrail_backtest(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest each send-time guard per partner, reporting what it would have blocked and the effect on KPIs."""
    tables = Tables(spark, data_dir)
    return guards.backtest_guards(
        tables.leads, tables.attempts, tables.zip_timezones, policy
    )


def send_time_consent_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each lead's `consent_history` and a `consent_audit` checking every text against consent at send time."""
    tables = Tables(spark, data_dir)
    periods = consent.build_consent_periods(
        tables.leads, tables.deliveries, tables.events
    )
    texts = consent.union_texts(tables.attempts, tables.events)
    with open_store(spark, output_dir).release() as draft:
        return draft.replace(
            "consent_audit",
            consent.check_text_consent(
                texts, draft.replace("consent_history", periods)
            ),
        )
