"""Hourly health metrics for the live event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions import attempts as attempt
from followthrough.functions.common import alias_all
from followthrough.functions.wallclock import MINUTE, elapsed, truncate_to_hour
from followthrough.operators.events import is_event_type
from followthrough.sources.store import Release, Store
from followthrough.streaming.increments import MicroBatch, start_job
from followthrough.vocabulary import EventKind

COUNTED_EVENTS = "counted_events"
HOURLY_HEALTH = "hourly_health"

_HOURLY_SCHEMA = """
    hour_start timestamp_ntz, leads bigint, attempts bigint, failed_attempts bigint, connects bigint,
    late_events bigint, max_lag_seconds double
"""


def start_hourly_health(
    events: DataFrame,
    store: Store,
    late_after_minutes: int = 15,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate new lead and attempt events by event-time hour, however late they are published."""
    is_attempt = is_event_type(EventKind.ATTEMPT)
    count_exprs = {
        "leads": count_if(~is_attempt),
        "attempts": count_if(is_attempt),
        "failed_attempts": count_if(is_attempt & attempt.is_failure()),
        "connects": count_if(is_attempt & attempt.is_connect()),
        "late_events": count_if(
            col("lag_seconds") > (late_after_minutes * MINUTE).total_seconds()
        ),
    }
    merge_exprs = {
        **{name: F.sum(name) for name in count_exprs},
        "max_lag_seconds": F.max("max_lag_seconds"),
    }

    def process_batch(batch: MicroBatch) -> None:
        new_events = batch.first_deliveries(COUNTED_EVENTS, batch.rows)
        batch_metrics = new_events.groupBy(truncate_to_hour("event_time")).agg(
            *count_exprs.values(), F.max("lag_seconds")
        )
        combined_metrics = hourly_health(batch.draft).union(batch_metrics)
        batch.draft.replace(
            HOURLY_HEALTH,
            combined_metrics.groupBy("hour_start").agg(*alias_all(merge_exprs)),
        )

    publish_lag = elapsed("event_time", "published_at")
    monitored_events = events.where(
        is_event_type(EventKind.LEAD, EventKind.ATTEMPT)
    ).select(
        "event_id",
        "event_time",
        "kind",
        "attempt_info.status",
        publish_lag.alias("lag_seconds"),
    )
    return start_job(monitored_events, store, process_batch, interval)


def hourly_health(release: Release) -> DataFrame:
    """Return volumes, carrier failures, connects and publishing lag for each hour that has events."""
    return release.read(HOURLY_HEALTH, if_absent=_HOURLY_SCHEMA)
