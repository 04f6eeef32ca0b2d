"""SMS consent history, for point-in-time checks of the consent on record when each text was sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from followthrough.functions.attempts import is_text
from followthrough.functions.common import first_match, is_true
from followthrough.operators.deliveries import select_accepted, validate_deliveries
from followthrough.operators.events import extract_lead_events, extract_attempt_events
from followthrough.operators.skew import SlicedRows
from followthrough.sources.scratch import materialize


def build_consent_periods(
    leads: DataFrame, deliveries: DataFrame, events: DataFrame
) -> DataFrame:
    """Build each lead's `consent_sms` history as periods from `valid_from` to `valid_to` (null if current).

    The stored lead row, each accepted delivery and each lead event start a new period. When records share a
    timestamp, the strictest value wins: refused, then not captured, then granted.
    """
    consent = col("consent_sms")
    records = (
        leads.select("lead_id", col("received_at").alias("valid_from"), consent)
        .union(
            select_accepted(validate_deliveries(deliveries)).select(
                "lead_id", "ingested_at", consent
            )
        )
        .union(extract_lead_events(events).select("lead_id", "received_at", consent))
    )
    strictest_consent = first_match(
        (~F.min(consent), False), (F.min(is_true(consent)), True)
    )
    deduplicated = materialize(
        records.groupBy("lead_id", "valid_from").agg(
            strictest_consent.alias("consent_sms")
        )
    )
    return (
        SlicedRows.of(deduplicated, ["lead_id"], ["valid_from"])
        .with_next("valid_to")
        .result()
    )


def union_texts(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Union the logged texts with the deduplicated streamed texts that are missing from the log."""
    streamed = (
        extract_attempt_events(events)
        .where(is_text())
        .distinct()
        .join(attempts, "attempt_id", "left_anti")
    )
    return attempts.where(is_text()).unionByName(streamed)


def check_text_consent(texts: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each text with the timestamp of the consent record in effect at send time and the resulting `verdict`.

    This is an as-of join. Records and texts are sorted into one timeline per lead, which avoids a pairwise join.
    """
    record = struct("valid_from", "consent_sms").alias("record")
    records = periods.select(
        "lead_id", col("valid_from").alias("attempted_at"), "consent_sms", record
    )
    timeline = texts.select("lead_id", "attempted_at", "attempt_id").unionByName(
        records, allowMissingColumns=True
    )
    # Consent records have a null attempt_id, so they sort before texts with the same timestamp.
    ordered = SlicedRows.of(
        materialize(timeline), ["lead_id"], ["attempted_at", "attempt_id"]
    )
    forward_filled = (
        ordered.with_running_max("in_force", "record")
        .with_running_max("once_agreed", "consent_sms")
        .result()
    )
    consent = col("in_force.consent_sms")
    verdict = first_match(
        (col("in_force").isNull(), "no_record"),
        (consent, "consented"),
        (consent.isNull(), "not_captured"),
        (col("once_agreed"), "withdrawn"),
        otherwise="refused",
    )
    recorded_at = col("in_force.valid_from").alias("consent_recorded_at")
    sent_texts = forward_filled.where(col("attempt_id").isNotNull())
    return sent_texts.select(
        "attempt_id", "lead_id", "attempted_at", recorded_at, verdict.alias("verdict")
    )
