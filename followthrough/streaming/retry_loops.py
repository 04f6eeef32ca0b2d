"""A circuit breaker for SMS messages that are retried after a permanent carrier error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions.attempts import is_terminal_error
from followthrough.functions.wallclock import truncate_to_hour
from followthrough.operators.events import flatten
from followthrough.sources.store import Release, Store
from followthrough.streaming.changes import read_change_feed, append_changes, standing
from followthrough.streaming.increments import EVENT_DATE, MicroBatch, start_job

ALERTS = "alerts"
ERROR_HOURS = "error_hours"

_ALERT_SCHEMA = f"lead_id string, hour_start timestamp_ntz, {EVENT_DATE} date, last_retry_at timestamp_ntz"


def start_retry_loop_alerts(
    events: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that alerts on each hour in which a lead's permanent error recurs, with no lookback limit.

    Spark's state store holds the first and last error per lead, and per lead and hour. Errors are ordered by
    timestamp and event id, so redelivery is idempotent. A late-arriving error can only reclassify later errors as
    retries, so a micro-batch skips stored rows from before its earliest event date.
    """
    error = struct("attempted_at", "event_id")
    hour = col("hour_start")
    hour_rollup_keys = array(truncate_to_hour("attempted_at"), lit(None))
    error_bounds = (
        flatten(events)
        .where(is_terminal_error())
        .withColumn("hour_start", explode(hour_rollup_keys))
        .groupBy("lead_id", hour)
        .agg(F.min(error).alias("first_error"), F.max(error).alias("last_error"))
        .withColumn("event_time", hour)
    )

    def process_batch(batch: MicroBatch) -> None:
        draft = batch.draft
        batch_df = batch.rows.withColumn(EVENT_DATE, to_date(hour))
        hourly_errors = batch_df.where(hour.isNotNull()).select(
            "lead_id", hour, EVENT_DATE, "last_error"
        )
        draft.append(ERROR_HOURS, hourly_errors, sort_by=EVENT_DATE)
        first_errors = batch_df.where(hour.isNull()).select("lead_id", "first_error")
        alerts = (
            batch.join(batch.recent(draft.read(ERROR_HOURS)), first_errors, ["lead_id"])
            .where(col("last_error") > col("first_error"))
            .groupBy("lead_id", hour, EVENT_DATE)
            .agg(F.max("last_error.attempted_at").alias("last_retry_at"))
        )
        previous_alerts = batch.narrow(
            batch.recent(read_change_feed(draft, ALERTS, _ALERT_SCHEMA)),
            first_errors.select("lead_id"),
        )
        append_changes(draft, ALERTS, previous_alerts, alerts, key=EVENT_DATE)

    return start_job(error_bounds, store, process_batch, interval, output_mode="update")


def retry_loop_alerts(release: Release) -> DataFrame:
    """Return one row per lead and hour with a retry, including the timestamp of the latest retry in that hour."""
    return standing(read_change_feed(release, ALERTS, _ALERT_SCHEMA)).drop(EVENT_DATE)
