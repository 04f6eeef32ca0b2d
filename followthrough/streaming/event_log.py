"""Deduplication of the at-least-once feed into a stored log that contains each event exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from followthrough.operators.events import is_event_type, parked_reason
from followthrough.sources.schemas import EVENTS
from followthrough.sources.store import Release, Store
from followthrough.streaming.increments import EVENT_DATE, MicroBatch, start_job
from followthrough.vocabulary import EventKind

EVENT_LOG = "event_log"
DEAD_LETTERS = "dead_letters"


def start_event_log(
    events: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Log valid events with their full payload, and route invalid ones to the dead-letter table with a reason."""

    def process_batch(batch: MicroBatch) -> None:
        classified_events = batch.rows.where(
            ~is_event_type(EventKind.HEARTBEAT)
        ).withColumn("parked_reason", parked_reason())
        is_valid = col("parked_reason").isNull()
        batch.first_deliveries(
            EVENT_LOG, classified_events.where(is_valid).drop("parked_reason")
        )
        batch.first_deliveries(DEAD_LETTERS, classified_events.where(~is_valid))

    return start_job(events, store, process_batch, interval)


def recorded_events(release: Release) -> DataFrame:
    """Return the union of the event log and the dead-letter table. `parked_reason` is null for valid events."""
    dead_letters = release.read(
        DEAD_LETTERS, if_absent=f"{EVENTS}, parked_reason string"
    )
    return (
        release.read(EVENT_LOG, if_absent=EVENTS)
        .unionByName(dead_letters, allowMissingColumns=True)
        .drop(EVENT_DATE)
    )
