"""Alerts for outreach that continues after a lead has been reached, which indicates a lost stop signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions.attempts import is_connect
from followthrough.operators.events import extract_attempt_events
from followthrough.sources.store import Release, Store
from followthrough.streaming.changes import read_change_feed, append_changes, standing
from followthrough.streaming.increments import EVENT_DATE, MicroBatch, start_job
from followthrough.streaming.lookups import SortedLookupTable

ALERTS = "alerts"
STREAMED_ATTEMPTS = "streamed_attempts"
STREAMED_CONNECTS = "streamed_connects"

_ATTEMPT_TO_EVENT_COLUMNS = {"attempt_id": "event_id", "attempted_at": "event_time"}
_ALERT_SCHEMA = f"""
    event_id string, lead_id string, channel string, agent_id string, attempted_at timestamp_ntz,
    connect_attempt_id string, first_connect_at timestamp_ntz, {EVENT_DATE} date
"""


def start_after_connect_alerts(
    events: DataFrame,
    store: Store,
    stored_attempts: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit an alert for each new attempt made after its lead's first connect, whether stored or streamed.

    A late-arriving connect creates or corrects alerts for attempts already processed. Those attempts all occur after
    the connect, so the job's own attempts and alerts are only read from the micro-batch's earliest date onward.
    """
    stored_events = stored_attempts.withColumnsRenamed(_ATTEMPT_TO_EVENT_COLUMNS)
    stored_ids = SortedLookupTable(
        "stored_ids", stored_events.select("event_id"), "event_id"
    )
    stored_connects = SortedLookupTable(
        "stored_connects", _select_connects(stored_events), "lead_id"
    )

    def process_batch(batch: MicroBatch) -> None:
        draft = batch.draft
        existing_ids = batch.seek(stored_ids.read(draft), batch.rows.select("event_id"))
        new_attempts = batch.first_deliveries(
            STREAMED_ATTEMPTS, batch.keep(batch.exclude(batch.rows, existing_ids))
        )
        draft.append(
            STREAMED_CONNECTS, _select_connects(new_attempts), sort_by="lead_id"
        )

        batch_lead_ids = new_attempts.select("lead_id")
        connects = batch.seek(
            stored_connects.read(draft).unionByName(draft.read(STREAMED_CONNECTS)),
            batch_lead_ids,
        )
        first_connects = connects.groupBy("lead_id").agg(
            F.min(struct("event_time", "event_id")).alias("connect")
        )
        attempts = batch.join(
            batch.recent(draft.read(STREAMED_ATTEMPTS)), first_connects, ["lead_id"]
        )
        alerts = attempts.where(col("event_time") > col("connect.event_time")).select(
            *("event_id", "lead_id", "channel", "agent_id"),
            col("event_time").alias("attempted_at"),
            col("connect.event_id").alias("connect_attempt_id"),
            col("connect.event_time").alias("first_connect_at"),
            EVENT_DATE,
        )
        previous_changes = batch.narrow(
            batch.recent(read_change_feed(draft, ALERTS, _ALERT_SCHEMA)), batch_lead_ids
        )
        append_changes(draft, ALERTS, previous_changes, alerts, key=EVENT_DATE)

    return start_job(
        extract_attempt_events(events).withColumnsRenamed(_ATTEMPT_TO_EVENT_COLUMNS),
        store,
        process_batch,
        interval,
    )


def _select_connects(attempts: DataFrame) -> DataFrame:
    return attempts.where(is_connect()).select("lead_id", "event_time", "event_id")


def after_connect_alerts(release: Release) -> DataFrame:
    """Return the active alerts, each with the connect that should have ended the outreach."""
    return standing(read_change_feed(release, ALERTS, _ALERT_SCHEMA)).drop(EVENT_DATE)
