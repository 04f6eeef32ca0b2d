"""Alerts for expected events that do not arrive in time.

For the leads in a micro-batch, each job computes the alerts that would fire if no further events
arrived. Alerts that are not yet due are persisted in a timers table, so they survive a restart and
can be triggered by a heartbeat alone. Spark's event-time timeouts are not used because they require a
watermark, which drops the late events that should cancel or retract an alert.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions import attempts as attempt
from followthrough.functions.common import is_true
from followthrough.functions.wallclock import (
    MICROSECOND,
    MINUTE,
    tick,
    timestamp_ntz_literal,
)
from followthrough.operators.activity import activity_aggregates
from followthrough.operators.events import is_lead_or_attempt, flatten
from followthrough.operators.ledger import with_deadline, with_outcome
from followthrough.operators.skew import take_first_n_per_group
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.store import Release, Store
from followthrough.streaming.changes import read_change_feed, append_changes, standing
from followthrough.streaming.increments import (
    EVENT_DATE,
    MicroBatch,
    start_job,
    get_max_event_time,
)
from followthrough.vocabulary import FAILURE_PREFIX

ALERTS = "alerts"
TIMERS = "timers"
TURNING_POINTS = "turning_points"

_MISSED_TOUCH_SCHEMA = (
    "lead_id string, source string, received_at timestamp_ntz, due_at timestamp_ntz"
)
_EXPIRED_DEADLINE_SCHEMA = (
    "lead_id string, next_expected_action string, next_action_due_at timestamp_ntz"
)


def _update_and_fire_timers(
    batch: MicroBatch,
    batch_lead_ids: DataFrame,
    new_timers: DataFrame,
    min_fire_time: Column,
) -> None:
    """Replace the given leads' timers and alerts with `new_timers`, and fire every timer whose `fires_at` is reached.

    `min_fire_time` is a lower bound on when any alert for these leads can have fired. Earlier alerts are not read.
    """
    draft = batch.draft
    unchanged_timers = batch.exclude(
        draft.read(TIMERS, if_absent=new_timers.schema), batch_lead_ids
    )
    has_fired = col("fires_at") <= get_max_event_time(draft)
    timers = batch.keep(unchanged_timers.unionByName(new_timers))
    draft.replace(TIMERS, timers.where(~has_fired))
    fired_alerts = (
        timers.where(has_fired)
        .withColumn(EVENT_DATE, to_date("fires_at"))
        .drop("fires_at")
    )
    recent_changes = read_change_feed(draft, ALERTS, fired_alerts.schema).where(
        col(EVENT_DATE) >= to_date(min_fire_time)
    )
    append_changes(
        draft,
        ALERTS,
        batch.narrow(recent_changes, batch_lead_ids),
        fired_alerts,
        key=EVENT_DATE,
    )


def _earliest(df: DataFrame, timestamp_col: Column) -> Column:
    return timestamp_ntz_literal(df.agg(F.min(timestamp_col)).first()[0])


def start_missed_touch_alerts(
    events: DataFrame,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert for each lead that has no touch within the first-touch SLA.

    Spark's state store holds one small row per lead. Its min/max aggregates are idempotent under redelivery.
    """
    lead_event = when(
        col("received_at").isNotNull(), struct("received_at", "event_id", "source")
    )
    lead_state = (
        flatten(events)
        .groupBy("lead_id")
        .agg(
            F.min(lead_event).alias("lead"),
            activity_aggregates()["first_touch_at"].alias("first_touch_at"),
            F.max("event_time").alias("event_time"),
        )
    )
    due_at = col("lead.received_at") + policy.sla_minutes * MINUTE
    # The SLA is evaluated in whole minutes, so a touch less than 30 seconds past the deadline is still on time.
    fires_at = due_at + MINUTE / 2

    def process_batch(batch: MicroBatch) -> None:
        at_risk_leads = batch.rows.where(
            col("lead").isNotNull() & ~is_true(col("first_touch_at") < fires_at)
        )
        new_timers = at_risk_leads.select(
            "lead_id",
            "lead.source",
            "lead.received_at",
            due_at.alias("due_at"),
            fires_at.alias("fires_at"),
        )
        min_received_at = _earliest(batch.rows, col("lead.received_at"))
        _update_and_fire_timers(
            batch, batch.rows.select("lead_id"), new_timers, min_received_at
        )

    return start_job(lead_state, store, process_batch, interval, output_mode="update")


def missed_touch_alerts(release: Release) -> DataFrame:
    """Return the active missed-touch alerts."""
    return standing(read_change_feed(release, ALERTS, _MISSED_TOUCH_SCHEMA)).drop(
        EVENT_DATE
    )


def start_deadline_alerts(
    events: DataFrame,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit an alert for every action whose deadline passes while it is still the lead's next expected action."""

    def process_batch(batch: MicroBatch) -> None:
        relevant_events = batch.draft.append(
            TURNING_POINTS, turning_points(batch.rows, policy), sort_by="lead_id"
        )
        batch_lead_ids = relevant_events.select("lead_id")
        history = batch.keep(
            batch.seek(batch.draft.read(TURNING_POINTS), batch_lead_ids).distinct()
        )
        new_timers = find_unmet_deadlines(history, policy).withColumn(
            "fires_at", col("next_action_due_at") + MICROSECOND
        )
        _update_and_fire_timers(
            batch,
            batch_lead_ids,
            new_timers,
            _earliest(history, coalesce("received_at", "attempted_at")),
        )

    return start_job(
        flatten(events).drop("source", "phone", "consent_call", "property_zip"),
        store,
        process_batch,
        interval,
    )


def deadline_alerts(release: Release) -> DataFrame:
    """Return the active deadline alerts."""
    return standing(read_change_feed(release, ALERTS, _EXPIRED_DEADLINE_SCHEMA)).drop(
        EVENT_DATE
    )


def turning_points(events: DataFrame, policy: Policy) -> DataFrame:
    """Reduce each lead's flattened events to those that can affect an alert, regardless of what arrives later.

    Keeps the lead event, the first touches of each type, and the first and last failure in each tumbling
    window the length of the retry deadline. Any failure between those two is followed by another within the
    deadline. For a lead in a retry loop, the output therefore grows with elapsed time, not attempt count.
    """
    # Lead events have no channel or status, so they form their own group.
    non_failures = events.where(
        is_lead_or_attempt() & ~is_true(attempt.is_failure())
    ).distinct()
    group_keys = ["lead_id", "channel", attempt.is_connect()]
    first_events = take_first_n_per_group(
        non_failures, group_keys, ["event_time", "event_id"], policy.longest_cadence
    ).drop("nth", "event_time")
    failures = (
        events.where(attempt.is_failure())
        .groupBy(
            "lead_id",
            "channel",
            tick("attempted_at", policy.dead_end_retry_minutes * MINUTE),
        )
        .agg(
            array_distinct(array(F.min("attempted_at"), F.max("attempted_at"))).alias(
                "ends"
            )
        )
        .select(
            "lead_id",
            "channel",
            explode("ends").alias("attempted_at"),
            lit(FAILURE_PREFIX).alias("status"),
        )
    )
    return first_events.unionByName(failures, allowMissingColumns=True)


def find_unmet_deadlines(history: DataFrame, policy: Policy) -> DataFrame:
    """Return every next action that was still pending after its deadline, or will be if no more events arrive.

    Applies the ledger rules to the running aggregates after each event in `history`. The lead event
    represents the period before the first attempt.
    """
    lead_window = Window.partitionBy("lead_id")
    running_window = lead_window.orderBy("since")
    lead_event = when(
        col("received_at").isNotNull(), struct("received_at", "event_id", "consent_sms")
    )
    states = history.withColumn(
        "since", coalesce("attempted_at", timestamp_ntz_literal(datetime.min))
    ).select(
        "lead_id",
        "since",
        lead("since").over(running_window).alias("until"),
        F.min(lead_event).over(lead_window).alias("lead"),
        *(
            agg_expr.over(running_window).alias(name)
            for name, agg_expr in activity_aggregates().items()
        ),
    )
    ended_in_time = is_true(
        col("until") <= greatest("since", "received_at", "next_action_due_at")
    )
    return (
        states.where(col("lead").isNotNull())
        .select("*", "lead.*")
        .transform(with_outcome, policy)
        .transform(with_deadline, policy)
        .where(col("pending_action").isNotNull() & ~ended_in_time)
        .select(
            "lead_id",
            col("pending_action").alias("next_expected_action"),
            "next_action_due_at",
        )
        .distinct()
    )
