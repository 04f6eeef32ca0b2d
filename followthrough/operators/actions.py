"""Convert the ledger's recommendations into dialer actions and CRM status updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, convert_timezone, lit, when

from followthrough.functions.common import first_match, is_true
from followthrough.functions.contacts import is_dialable
from followthrough.functions.timezones import hour_of_day, next_time_of_day
from followthrough.functions.wallclock import is_outside_hours
from followthrough.operators.ledger import outcomes, with_crm_status, with_deadline
from followthrough.operators.people import with_duplicate_flags, with_phone_key
from followthrough.operators.zones import ZoneMap
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.vocabulary import CALL, SMS, Action


def gate_actions(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each pending action with either its earliest allowed time or the reason for skipping it.

    A deadline outside the customer's allowed hours is deferred to the start of the next allowed window, expressed
    in the log's time zone.
    """
    zone_map = ZoneMap(zip_timezones, policy)
    pending_df = (
        with_deadline(
            outcomes(zone_map.locate(with_phone_key(leads)), attempts, policy), policy
        )
        .where(col("pending_action").isNotNull())
        .withColumn(
            "channel",
            when(col("pending_action") == Action.FOLLOW_UP_TEXT, SMS).otherwise(CALL),
        )
    )
    skip_reason = first_match(
        (~is_dialable(), "invalid_phone"),
        ((col("channel") == CALL) & ~is_true("consent_call"), "no_call_consent"),
    )
    next_window_start = next_time_of_day("due_locally", hour=policy.allowed_hours[0])
    allowed_at = first_match(
        (col("skip_reason").isNotNull(), None),
        (
            is_outside_hours(hour_of_day("due_locally"), policy.allowed_hours),
            convert_timezone(
                col("lead_timezone"), lit(policy.log_zone), next_window_start
            ),
        ),
        otherwise=col("next_action_due_at"),
    )
    return (
        zone_map.with_local_second(pending_df, "due_locally", "next_action_due_at")
        .withColumn("skip_reason", skip_reason)
        .select(
            "lead_id",
            "channel",
            "next_action_due_at",
            allowed_at.alias("allowed_at"),
            "skip_reason",
        )
    )


def status_changes(
    leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the leads whose CRM status differs from the status derived from their history."""
    expected_status_df = with_crm_status(
        outcomes(with_duplicate_flags(leads), attempts, policy)
    )
    changes = expected_status_df.select(
        "lead_id", "status", "lifecycle_status_should_be"
    ).toDF("lead_id", "old_status", "new_status")
    return changes.where(~col("old_status").eqNullSafe(col("new_status")))


def apply_status_changes(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply status updates to the leads, leaving all other columns unchanged. This operation is idempotent."""
    joined_df = leads.join(changes.select("lead_id", "new_status"), "lead_id", "left")
    return joined_df.withColumn("status", coalesce("new_status", "status")).select(
        *leads.columns
    )
