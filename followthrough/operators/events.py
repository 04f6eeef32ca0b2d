"""Extraction of leads and attempts from the event stream, which has at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from followthrough.functions.common import first_match
from followthrough.operators.skew import take_first_n_per_group
from followthrough.sources.schemas import ATTEMPTS, LEADS
from followthrough.vocabulary import EventKind


def is_event_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types."""
    return col("kind").isin(*event_types)


def parked_reason() -> Column:
    """Return the reason an event fails validation, or null if it is valid."""
    is_lead = is_event_type(EventKind.LEAD)
    return first_match(
        (~is_event_type(EventKind.LEAD, EventKind.ATTEMPT), "unknown_kind"),
        (col("lead_id").isNull(), "no_lead_id"),
        (
            when(is_lead, col("lead_info").isNull()).otherwise(
                col("attempt_info").isNull()
            ),
            "no_payload",
        ),
        (~is_lead & col("attempt_info.status").isNull(), "no_status"),
    )


def is_valid_event(event_type: str) -> Column:
    """Check whether the event has the given type and passes validation."""
    return is_event_type(event_type) & parked_reason().isNull()


def extract_lead_events(events: DataFrame) -> DataFrame:
    """Return valid lead events in the lead table schema, plus `event_id`. Duplicates are kept."""
    unpacked = events.where(is_valid_event(EventKind.LEAD)).select(
        "event_id", "lead_id", col("event_time").alias("received_at"), "lead_info.*"
    )
    return unpacked.select(*LEADS.columns, "event_id")


def deduplicate_lead_events(lead_events: DataFrame) -> DataFrame:
    """Keep only the earliest event for each lead."""
    return take_first_n_per_group(
        lead_events, ["lead_id"], ["received_at", "event_id"]
    ).drop("nth")


def extract_attempt_events(events: DataFrame) -> DataFrame:
    """Return valid attempt events in the outreach log schema. Redelivered events are kept as exact duplicates."""
    unpacked = events.where(is_valid_event(EventKind.ATTEMPT)).select(
        col("event_id").alias("attempt_id"),
        "lead_id",
        col("event_time").alias("attempted_at"),
        "attempt_info.*",
    )
    return unpacked.select(*ATTEMPTS.columns)


def flatten(events: DataFrame) -> DataFrame:
    """Flatten events to the fields the rules need, using table column names and omitting lead names and emails.

    `received_at` and the lead fields are set only on valid lead events. `attempted_at`, `channel` and
    `status` are set only on valid attempt events.
    """
    is_lead = is_valid_event(EventKind.LEAD)
    is_attempt = is_valid_event(EventKind.ATTEMPT)
    lead_fields = {
        name: f"lead_info.{name}"
        for name in ("source", "phone", "consent_sms", "consent_call", "property_zip")
    }
    attempt_fields = {name: f"attempt_info.{name}" for name in ("channel", "status")}
    mappings = (
        (is_lead, {"received_at": "event_time", **lead_fields}),
        (is_attempt, {"attempted_at": "event_time", **attempt_fields}),
    )
    fields = (
        when(condition, col(field)).alias(name)
        for condition, mapping in mappings
        for name, field in mapping.items()
    )
    return events.select("event_id", "event_time", "lead_id", *fields)


def is_lead_or_attempt() -> Column:
    """Check whether a flattened event is a valid lead or attempt, rather than one that only advances event time."""
    return coalesce("received_at", "attempted_at").isNotNull()
