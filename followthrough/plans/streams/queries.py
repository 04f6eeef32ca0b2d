"""Queries that replay an archive through each streaming job incrementally, restarting between increments.

Each query returns the job's published output after the entire archive has been processed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions.wallclock import tick
from followthrough.operators.validation import union_table_results
from followthrough.plans.outputs import open_store
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.store import Release
from followthrough.sources.tables import Tables
from followthrough.streaming import (
    absence,
    after_connect,
    compliance,
    event_log,
    file_ingest,
    health,
    live_ledger,
    repeats,
    retry_loops,
)
from followthrough.streaming.replay import replay


def _backfill(
    tables: Tables,
    output_dir: str | None,
    start: Callable[..., StreamingQuery],
    **job_kwargs
) -> Release:
    """Replay the archived events through a job in publication order, and return the resulting release."""
    store = open_store(tables.events.sparkSession, output_dir)
    replay(tables.events, tick("published_at"), partial(start, **job_kwargs), store)
    return store.current


def stream_file_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV file exactly once, tagging every line with its file, line number, batch and arrival time."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, output_dir)
    lines_df = union_table_results(tables.lead_lines, tables.attempt_lines)
    # Files have no arrival time, so any ordering that keeps a file's lines together is sufficient.
    replay(lines_df, F.hash("file_name"), file_ingest.start_file_ingest, store)
    return file_ingest.landed_lines(store.current)


def stream_event_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated events to the event log, routing invalid events to the dead-letter table instead."""
    release = _backfill(Tables(spark, data_dir), output_dir, event_log.start_event_log)
    return event_log.recorded_events(release).select(
        "event_id", "kind", "lead_id", "event_time", "parked_reason"
    )


def stream_live_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Maintain a ledger of streamed leads, updating it on late attempts, new duplicate leads and heartbeats."""
    release = _backfill(
        Tables(spark, data_dir),
        output_dir,
        live_ledger.start_live_ledger,
        policy=policy,
    )
    return live_ledger.live_ledger(release, policy).select(
        *(
            "lead_id",
            "source",
            "received_at",
            "attempts",
            "reachable_attempts",
            "primary_outcome",
            "sla_status",
        ),
        *(
            "flag_duplicate_journey",
            "critical_exception",
            "next_expected_action",
            "next_action_due_at",
        ),
        *("next_action_status", "as_of"),
    )


def stream_missed_touch_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Alert on each streamed lead that gets no touch within the first-touch SLA."""
    release = _backfill(
        Tables(spark, data_dir),
        output_dir,
        absence.start_missed_touch_alerts,
        policy=policy,
    )
    return absence.missed_touch_alerts(release)


def stream_deadline_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Alert on each missed deadline for a streamed lead. A connect or a completed cadence cancels the deadline."""
    release = _backfill(
        Tables(spark, data_dir),
        output_dir,
        absence.start_deadline_alerts,
        policy=policy,
    )
    return absence.deadline_alerts(release)


def stream_compliance_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Alert on each streamed call or text that lacks consent, falls in quiet hours or has no matching lead."""
    tables = Tables(spark, data_dir)
    kwargs = {
        "stored_leads": tables.leads,
        "zip_timezones": tables.zip_timezones,
        "policy": policy,
    }
    return compliance.compliance_alerts(
        _backfill(tables, output_dir, compliance.start_compliance_alerts, **kwargs)
    )


def stream_repeat_person_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Alert on each streamed lead with an earlier lead for the same person within the dedupe window."""
    tables = Tables(spark, data_dir)
    kwargs = {"stored_leads": tables.leads, "policy": policy}
    return repeats.repeat_person_alerts(
        _backfill(tables, output_dir, repeats.start_repeat_person_alerts, **kwargs)
    )


def stream_hourly_health(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly feed health metrics: leads, attempts, failures, connects and publishing lag."""
    return health.hourly_health(
        _backfill(Tables(spark, data_dir), output_dir, health.start_hourly_health)
    )


def stream_retry_loop_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each lead and hour in which a text was retried unsuccessfully after a permanent carrier error."""
    release = _backfill(
        Tables(spark, data_dir), output_dir, retry_loops.start_retry_loop_alerts
    )
    return retry_loops.retry_loop_alerts(release)


def stream_after_connect_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Alert on each streamed call or text to a lead that has already been reached."""
    tables = Tables(spark, data_dir)
    release = _backfill(
        tables,
        output_dir,
        after_connect.start_after_connect_alerts,
        stored_attempts=tables.attempts,
    )
    return after_connect.after_connect_alerts(release)
