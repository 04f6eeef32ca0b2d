"""Per-lead history: the ordered sequence of attempts and the lifecycle stage transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    hour,
    inline,
    least,
    lit,
    struct,
    when,
)

from followthrough.functions import attempts as attempt
from followthrough.functions.common import is_true
from followthrough.functions.rules import has_sms_consent
from followthrough.functions.wallclock import (
    MINUTE,
    try_cast_int,
    elapsed_rounded,
    is_outside_hours,
    timestamp_ntz_literal,
)
from followthrough.operators.activity import (
    partition_by_lead,
    nth_attempt_time,
    activity_aggregates,
    with_activity,
)
from followthrough.operators.skew import SlicedRows
from followthrough.operators.zones import ZoneMap
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.schemas import ATTEMPTS
from followthrough.vocabulary import Stage


def _number_attempts(attempts: DataFrame, leads: DataFrame) -> SlicedRows:
    return partition_by_lead(attempts).join(leads).with_position("attempt_number")


def _minutes_since_received() -> Column:
    return try_cast_int(elapsed_rounded("received_at", "attempted_at", MINUTE)).alias(
        "minutes_since_received"
    )


def get_lead_attempts(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return all attempts for the given leads, with a per-lead sequence number and minutes since receipt."""
    return (
        _number_attempts(attempts, leads.select("lead_id", "received_at"))
        .result()
        .select(
            *(
                "attempt_id",
                "lead_id",
                "attempt_number",
                "attempted_at",
                "channel",
                "status",
                "agent_id",
            ),
            _minutes_since_received(),
        )
    )


def build_attempt_detail(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    further: Sequence[str] = (),
) -> DataFrame:
    """Enrich each attempt with its per-lead sequence number, timing, interpretation and risk flags.

    `further` lists extra columns of `attempts` to pass through in addition to the attempt log schema.
    """
    zone_map = ZoneMap(zip_timezones, policy)
    lead_attributes = zone_map.locate(leads).select(
        "lead_id", "received_at", "consent_sms", "lead_timezone"
    )
    sequenced_attempts = (
        _number_attempts(attempts, lead_attributes)
        .with_previous()
        .with_total(
            "first_connect_at", activity_aggregates()["first_connect_at"], combine=F.min
        )
    )
    return (
        zone_map.with_local_hour(sequenced_attempts.result())
        .withColumns(attempt.interpretation_columns())
        .select(
            *ATTEMPTS.columns,
            "attempt_number",
            _minutes_since_received(),
            try_cast_int(
                elapsed_rounded("previous.attempted_at", "attempted_at", MINUTE)
            ).alias("minutes_since_prev_attempt"),
            "lead_local_hour",
            "what_it_meant",
            "should_have_triggered",
            is_outside_hours("lead_local_hour", policy.allowed_hours).alias(
                "outside_quiet_hours"
            ),
            is_outside_hours(hour("attempted_at"), policy.staffed_hours).alias(
                "is_outside_ops_hours"
            ),
            (attempt.is_text() & ~has_sms_consent()).alias("sms_without_consent"),
            is_true(col("attempted_at") > col("first_connect_at")).alias(
                "after_connect"
            ),
            *further,
        )
    )


def build_stage_history(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each lead's entry and exit times per lifecycle stage, excluding zero-duration stages.

    Stages only advance, so a stage lasts from its own milestone until the earliest milestone of any
    later stage. Milestones before receipt are clamped to the receipt time.
    """
    second_touches = nth_attempt_time(
        attempts.where(attempt.is_touch()), 2, "second_touch_at"
    )
    milestones = with_activity(leads, attempts).join(second_touches, "lead_id", "left")
    start_cols = {
        Stage.RECEIVED: "received_at",
        Stage.ROUTED: "first_attempt_at",
        Stage.FIRST_TOUCH: "first_touch_at",
        Stage.FOLLOW_UP: "second_touch_at",
        Stage.OUTCOME: "first_connect_at",
    }
    clamped = {
        name: when(col(name).isNotNull(), greatest(name, "received_at"))
        for name in start_cols.values()
    }

    intervals = []
    left_at = timestamp_ntz_literal(None)
    for stage, start_col in reversed(start_cols.items()):
        intervals.append(
            struct(
                lit(stage).alias("stage"),
                col(start_col).alias("entered_at"),
                left_at.alias("left_at"),
            )
        )
        left_at = least(left_at, start_col)
    return (
        milestones.withColumns(clamped)
        .select("lead_id", inline(array(*reversed(intervals))))
        .where(
            col("entered_at").isNotNull()
            & ~is_true(col("left_at") <= col("entered_at"))
        )
    )
