"""Queries for the full ledger, its individual layers and the attempt history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from followthrough.functions import rules
from followthrough.jobs import publishing
from followthrough.jobs.ledger_merge import merge_events
from followthrough.operators import activity, history, ledger
from followthrough.plans.outputs import open_store
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.tables import Tables


def outreach_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the full ledger, one row per lead, as the SQL view `outreach_ledger`."""
    tables = Tables(spark, data_dir)
    df = ledger.build_ledger(
        tables.leads, tables.attempts, tables.zip_timezones, policy, as_of
    )
    return publishing.publish(
        publishing.LEDGER, df, open_store(spark, output_dir), database
    )


def attempt_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish every call and text, with its timing, interpretation and risk flags, as the SQL view `attempt_detail`."""
    tables = Tables(spark, data_dir)
    df = history.build_attempt_detail(
        tables.leads, tables.attempts, tables.zip_timezones, policy
    )
    return publishing.publish(
        publishing.ATTEMPT_DETAIL, df, open_store(spark, output_dir), database
    )


def lead_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's call and text counts, milestone timestamps and agents."""
    tables = Tables(spark, data_dir)
    return activity.with_activity(tables.leads, tables.attempts).select(
        "lead_id", *ledger.ACTIVITY_COLUMNS
    )


def lead_journeys(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each lead's expected cadence and actual sequence of attempts."""
    tables = Tables(spark, data_dir)
    return activity.with_activity(tables.leads, tables.attempts, journeys=True).select(
        "lead_id",
        rules.required_touches(policy).alias("expected_touches"),
        rules.expected_cadence(policy).alias("expected_cadence"),
        "what_happened",
    )


def lead_outcomes(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each lead's primary outcome and stage, distinguishing process failures from unresponsive customers."""
    tables = Tables(spark, data_dir)
    return ledger.compute_handling_columns(
        tables.leads, tables.attempts, policy
    ).select(
        *("lead_id", "primary_outcome", "current_stage", "outcome_group"),
        *("cadence_eligible", "cadence_complete", "likely_investigation_area"),
    )


def first_touch_sla(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each lead's time to first touch with the SLA, and report whether it was handled successfully."""
    tables = Tables(spark, data_dir)
    columns = (
        *("lead_id", "minutes_to_first_touch", "sla_minutes", "sla_status"),
        *("flag_late_first_touch", "first_touch_bucket", "handling_success"),
    )
    return ledger.select_published_columns(
        ledger.compute_handling_columns(tables.leads, tables.attempts, policy), columns
    )


def lead_risk_flags(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each lead's risk flags for consent, over-contact, quiet hours, duplication and unusable contact details."""
    tables = Tables(spark, data_dir)
    evaluated_leads = ledger.evaluate_leads(
        tables.leads, tables.attempts, policy, zip_timezones=tables.zip_timezones
    )
    return evaluated_leads.select("lead_id", *ledger.RISK_FLAGS)


def action_deadlines(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each lead's next deadline and how overdue it is at `as_of` (default: the latest attempt's timestamp)."""
    tables = Tables(spark, data_dir)
    deadlines = ledger.with_deadline(
        ledger.outcomes(tables.leads, tables.attempts, policy), policy
    )
    return ledger.aged(
        deadlines, activity.log_clock(tables.attempts, as_of), policy
    ).select(
        "lead_id",
        "as_of",
        "lead_age_hours",
        "next_action_due_at",
        "next_action_status",
        "hours_overdue",
    )


def next_actions(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each lead's next action, critical exception and expected CRM status."""
    tables = Tables(spark, data_dir)
    return ledger.evaluate_leads(tables.leads, tables.attempts, policy).select(
        "lead_id",
        "next_expected_action",
        "critical_exception",
        "is_critical_exception",
        "lifecycle_status_should_be",
    )


def ledger_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2026, 1, 15, 12),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a point-in-time snapshot of the ledger, ignoring all records dated after `cutoff`."""
    tables = Tables(spark, data_dir, until=cutoff)
    leads, attempts = ledger.filter_as_of(tables.leads, tables.attempts, cutoff)
    return ledger.evaluate_leads(leads, attempts, policy, as_of=cutoff).select(
        *(
            "lead_id",
            "as_of",
            "attempts",
            "primary_outcome",
            "sla_status",
            "flag_duplicate_journey",
        ),
        *(
            "next_expected_action",
            "next_action_due_at",
            "next_action_status",
            "hours_overdue",
        ),
    )


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive when each lead entered and left each lifecycle stage, which no source system records."""
    tables = Tables(spark, data_dir)
    return history.build_stage_history(tables.leads, tables.attempts)


def incremental_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge the archived events into the stored ledger, and return each lead with its change type."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, output_dir)
    return merge_events(
        tables.leads,
        tables.attempts,
        tables.zip_timezones,
        tables.events,
        store,
        policy,
    ).select(
        *(
            "lead_id",
            "change_type",
            "attempts",
            "primary_outcome",
            "sla_status",
            "flag_duplicate_journey",
        ),
        *(
            "critical_exception",
            "next_expected_action",
            "next_action_due_at",
            "next_action_status",
        ),
        *("lifecycle_status_should_be", "as_of"),
    )
