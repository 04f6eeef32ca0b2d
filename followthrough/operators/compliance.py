"""Compliance audits for consent, calling hours and retries after permanent carrier errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    hour,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from followthrough.functions import attempts as attempt
from followthrough.functions.common import alias_all, coalesce_zero
from followthrough.functions.contacts import is_dialable
from followthrough.functions.wallclock import is_outside_hours
from followthrough.operators.activity import join_to_leads, nth_attempt_time
from followthrough.operators.people import (
    LEAD_ORDER,
    partition_by_person,
    with_phone_key,
)
from followthrough.operators.zones import ZoneMap
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.scratch import materialize

# Attempts between local midnight and this hour get a separate overnight count.
END_OF_NIGHT_HOUR = 6


def count_breaches(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count non-compliant attempts and distinct affected leads per partner and breached rule."""
    zones = ZoneMap(zip_timezones, policy)
    lead_attributes = zones.locate(leads).select(
        "lead_id", "source", "consent_sms", "lead_timezone"
    )
    enriched_attempts = zones.with_local_hour(join_to_leads(attempts, lead_attributes))
    breach_conditions = {
        "sms_consent_refused": attempt.is_text() & ~col("consent_sms"),
        "sms_consent_unknown": attempt.is_text() & col("consent_sms").isNull(),
        "quiet_hours": is_outside_hours("lead_local_hour", policy.allowed_hours),
        "overnight": col("lead_local_hour") < END_OF_NIGHT_HOUR,
        "outside_ops_hours": is_outside_hours(
            hour("attempted_at"), policy.staffed_hours
        ),
    }
    per_lead = enriched_attempts.groupBy("lead_id", "source").agg(
        *(
            count_if(condition).alias(rule)
            for rule, condition in breach_conditions.items()
        )
    )
    totals = (
        struct(
            *alias_all(
                {
                    "rule": lit(rule),
                    "attempts": F.sum(rule),
                    "leads": count_if(col(rule) > 0),
                }
            )
        )
        for rule in breach_conditions
    )
    per_source = per_lead.groupBy("source").agg(array(*totals).alias("totals"))
    return per_source.select("source", inline("totals")).where(col("attempts") > 0)


def count_quiet_hour_second_calls(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count second calls made outside the lead's allowed local hours, per time zone and hour of receipt."""
    zones = ZoneMap(zip_timezones, policy)
    second_calls = nth_attempt_time(
        attempts.where(attempt.is_call()), 2, "attempted_at"
    )
    return (
        zones.with_local_hour(zones.locate(leads).join(second_calls, "lead_id", "left"))
        .groupBy("lead_timezone", hour("received_at").alias("received_hour"))
        .agg(
            count("*").alias("leads"),
            count("attempted_at").alias("second_calls"),
            count_if(is_outside_hours("lead_local_hour", policy.allowed_hours)).alias(
                "quiet_second_calls"
            ),
        )
        .withColumn("quiet_share", try_divide("quiet_second_calls", "second_calls"))
    )


def find_terminal_retries(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """For each lead with a permanent carrier error, summarize the attempts made after the first error."""
    errors = attempts.where(attempt.is_terminal_error())
    first_errors = errors.groupBy("lead_id").agg(
        F.min(attempt.position()).alias("first_error")
    )
    is_after_error = attempt.position() > col("first_error")
    return (
        join_to_leads(attempts, first_errors)
        .groupBy("lead_id")
        .agg(
            F.min("first_error.attempted_at").alias("first_error_at"),
            count_if(attempt.is_terminal_error()).alias("wasted_attempts"),
            count_if(is_after_error & attempt.is_text()).alias("retries"),
            bool_or(is_after_error & attempt.is_call()).alias("called_afterwards"),
        )
        .join(
            leads.select("lead_id", col("consent_call").alias("call_permitted")),
            "lead_id",
        )
    )


def list_landlines(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return dialable phone numbers that a carrier reported as landlines, with their avoidable text counts.

    A text is avoidable if its lead was received after the first landline report for that number.
    """
    first_error_at = F.min(when(attempt.is_terminal_error(), col("attempted_at")))
    text_stats = (
        attempts.where(attempt.is_text())
        .groupBy("lead_id")
        .agg(count("*").alias("texts"), first_error_at.alias("first_error_at"))
    )
    per_lead = (
        with_phone_key(leads).where(is_dialable()).join(text_stats, "lead_id", "left")
    )
    by_person = partition_by_person(
        materialize(
            per_lead.select("phone_e164", *LEAD_ORDER, "texts", "first_error_at")
        )
    )
    received_after_report = col("received_at") > col("known_since")
    return (
        by_person.with_total("known_since", F.min("first_error_at"), combine=F.min)
        .result()
        .dropna(subset=["known_since"])
        .groupBy("phone_e164", "known_since")
        .agg(
            count("*").alias("leads"),
            count_if(received_after_report).alias("later_leads"),
            coalesce_zero(F.sum(when(received_after_report, col("texts")))).alias(
                "avoidable_texts"
            ),
        )
    )
