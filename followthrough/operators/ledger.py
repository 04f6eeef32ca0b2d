"""The ledger: one row per lead with its expected and actual activity, overdue status and next action.

It is built in layers so that a query computes only the columns it needs:

    outcomes, compute_handling_columns  need only a lead and its own attempts
    evaluate_leads                      adds cross-row dependencies: duplicate flags and the as-of time
    build_ledger                        adds the two expensive columns: the journey and the quiet-hours flag

Duplicate flags and the as-of time are derived from the full tables, so filter the ledger, never its inputs.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, to_date, when

from followthrough.functions import rules
from followthrough.functions.common import is_true
from followthrough.functions.timezones import local_to_utc
from followthrough.functions.wallclock import (
    HOUR,
    try_cast_int,
    elapsed_rounded,
    timestamp_ntz_literal,
)
from followthrough.operators.activity import (
    COUNTS,
    MILESTONES,
    log_clock,
    with_activity,
)
from followthrough.operators.people import with_duplicate_flags, with_phone_key
from followthrough.operators.zones import ZoneMap
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.vocabulary import CriticalException

ACTIVITY_COLUMNS = (*COUNTS, "agents", "agent_id", *MILESTONES)
RISK_FLAGS = (
    "flag_consent_violation",
    "flag_contact_after_connect",
    "flag_quiet_hours_risk",
    "flag_duplicate_journey",
    "flag_repeat_lead",
    "flag_unusable_contact",
)

# The published columns, in order. Names, phones and emails are excluded. Saved charts depend
# on this schema, so columns may be added but existing ones must not change.
LEDGER_COLUMNS = (
    *("lead_id", "source", "received_at", "received_date", "lead_type", "property_zip"),
    *("crm_status_today", "sms_consent"),
    *ACTIVITY_COLUMNS,
    *(
        "what_happened",
        "expected_touches",
        "expected_cadence",
        "minutes_to_first_touch",
        "lead_age_hours",
    ),
    *RISK_FLAGS,
    *(
        "as_of",
        "sla_minutes",
        "current_stage",
        "primary_outcome",
        "sla_status",
        "first_touch_bucket",
    ),
    *(
        "next_action_due_at",
        "outcome_group",
        "handling_success",
        "cadence_eligible",
        "cadence_complete",
    ),
    *(
        "flag_late_first_touch",
        "next_expected_action",
        "next_action_status",
        "hours_overdue",
    ),
    *(
        "critical_exception",
        "is_critical_exception",
        "likely_investigation_area",
        "lifecycle_status_should_be",
    ),
)


def with_outcome(activity: DataFrame, policy: Policy) -> DataFrame:
    """Add `expected_touches` and `primary_outcome` to leads that have activity aggregates."""
    expected = rules.required_touches(policy)
    return activity.withColumns(
        {
            "expected_touches": expected,
            "primary_outcome": rules.classify_outcome(expected),
        }
    )


def with_speed(activity: DataFrame, policy: Policy) -> DataFrame:
    """Add `minutes_to_first_touch` and `sla_status`."""
    with_response_time = activity.withColumn(
        "minutes_to_first_touch", rules.minutes_to_first_touch()
    )
    return with_response_time.withColumn(
        "sla_status", rules.sla_status(policy.sla_minutes)
    )


def with_deadline(outcomes: DataFrame, policy: Policy) -> DataFrame:
    """Add `pending_action` and `next_action_due_at`. Both are null unless the outcome is a process failure."""
    return outcomes.withColumns(rules.pending_action_columns(policy))


def with_handling(activity: DataFrame, policy: Policy) -> DataFrame:
    """Add all columns derived from a lead's receipt time, consent and activity aggregates."""
    enriched = (
        activity.transform(with_outcome, policy)
        .transform(with_speed, policy)
        .transform(with_deadline, policy)
    )
    return enriched.withColumns(
        {
            "received_date": to_date("received_at"),
            "sms_consent": rules.consent_label(),
            "expected_cadence": rules.expected_cadence(policy),
            "sla_minutes": lit(policy.sla_minutes),
            "first_touch_bucket": rules.speed_bucket(policy),
            "current_stage": rules.stage(),
            "outcome_group": rules.outcome_attribute("group"),
            "likely_investigation_area": rules.outcome_attribute("area"),
            "flag_consent_violation": rules.texted_without_consent(),
            "flag_contact_after_connect": rules.contacted_after_connect(),
            **rules.handling_flags(),
        }
    )


def with_advice(handled: DataFrame) -> DataFrame:
    """Add the next action and the critical exception to handled leads that carry `flag_duplicate_journey`."""
    enriched = handled.withColumns(
        {
            "next_expected_action": rules.next_action(),
            "critical_exception": rules.critical_exception(),
        }
    )
    return enriched.withColumn(
        "is_critical_exception", col("critical_exception") != CriticalException.NONE
    )


def with_crm_status(outcomes: DataFrame) -> DataFrame:
    """Add `lifecycle_status_should_be`. Requires the outcome columns and `flag_repeat_lead`."""
    return outcomes.withColumn("lifecycle_status_should_be", rules.crm_status())


def aged(handled: DataFrame, clock: Column, policy: Policy) -> DataFrame:
    """Add or refresh the four columns that depend on the as-of time, `clock`."""
    return handled.withColumn("as_of", clock).withColumns(
        {
            "lead_age_hours": try_cast_int(
                elapsed_rounded("received_at", "as_of", HOUR)
            ),
            "next_action_status": rules.action_status(policy),
            "hours_overdue": when(
                rules.is_overdue(),
                try_cast_int(elapsed_rounded("next_action_due_at", "as_of", HOUR)),
            ),
        }
    )


def outcomes(
    leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each lead with its activity aggregates, outcome, time to first touch and SLA status."""
    return (
        with_activity(leads, attempts)
        .transform(with_outcome, policy)
        .transform(with_speed, policy)
    )


def compute_handling_columns(
    leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each lead with the ledger columns that depend only on the lead and its own attempts."""
    return with_handling(with_activity(leads, attempts), policy)


def with_contact_flags(leads: DataFrame) -> DataFrame:
    """Add `flag_unusable_contact`, then the two duplicate flags. This order avoids shuffling emails."""
    return with_duplicate_flags(
        with_phone_key(leads).withColumn(
            "flag_unusable_contact", rules.has_unusable_contact()
        )
    )


def evaluate_flagged_leads(
    flagged_leads: DataFrame,
    attempts: DataFrame,
    clock: Column,
    policy: Policy,
    zip_timezones: DataFrame | None = None,
    journeys: bool = False,
) -> DataFrame:
    """Evaluate any subset of leads like `evaluate_leads`, given contact flags and an as-of time from the full data."""
    if zip_timezones is None:
        activity = with_activity(flagged_leads, attempts, journeys)
    else:
        zone_map = ZoneMap(zip_timezones, policy)
        attempts_utc = attempts.withColumn(
            "instant", local_to_utc("attempted_at", policy.log_zone)
        )
        activity = with_activity(
            zone_map.locate(flagged_leads),
            attempts_utc,
            journeys,
            quiet_zones=zone_map.quiet_zones("instant"),
        )
        has_quiet_hours_risk = is_true(
            array_contains("quiet_zones", col("lead_timezone"))
        )
        activity = activity.withColumn("flag_quiet_hours_risk", has_quiet_hours_risk)
    return (
        activity.withColumnRenamed("status", "crm_status_today")
        .transform(with_handling, policy)
        .transform(with_advice)
        .transform(with_crm_status)
        .transform(aged, clock, policy)
    )


def evaluate_leads(
    leads: DataFrame,
    attempts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    as_of: datetime | None = None,
    zip_timezones: DataFrame | None = None,
    journeys: bool = False,
) -> DataFrame:
    """Return each lead with its source columns and the derived ledger columns.

    Args:
        as_of: the time at which deadlines are evaluated. Defaults to the latest attempt time in the log.
        zip_timezones: lookup table for `flag_quiet_hours_risk`. The flag is omitted if this is not provided.
        journeys: whether to build `what_happened`.
    """
    as_of_col = log_clock(attempts, as_of)
    return evaluate_flagged_leads(
        with_contact_flags(leads), attempts, as_of_col, policy, zip_timezones, journeys
    )


def build_ledger(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the full ledger: one row per lead, contacted or not, with the columns in `LEDGER_COLUMNS`."""
    return select_published_columns(
        evaluate_leads(leads, attempts, policy, as_of, zip_timezones, journeys=True)
    )


def select_published_columns(
    evaluated_leads: DataFrame, columns: Sequence[str] = LEDGER_COLUMNS
) -> DataFrame:
    """Select the published columns from evaluated leads, cast to their published types."""
    return evaluated_leads.withColumn(
        "minutes_to_first_touch", try_cast_int("minutes_to_first_touch")
    ).select(*columns)


def filter_as_of(
    leads: DataFrame, attempts: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the leads and attempts that existed as of `cutoff` (inclusive)."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    return leads.where(col("received_at") <= cutoff_ts), attempts.where(
        col("attempted_at") <= cutoff_ts
    )
