"""Per-lead business rules shared by batch jobs, what-if analyses and streaming jobs.

Each rule references ledger columns by name: lead attributes, activity counts and milestones
from `operators.activity`, and the outputs of earlier rules.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, when

from followthrough import vocabulary as words
from followthrough.functions.common import (
    ColumnLike,
    as_column,
    first_match,
    is_true,
    lookup_value,
)
from followthrough.functions.contacts import is_dialable
from followthrough.functions.wallclock import HOUR, MINUTE, elapsed_rounded
from followthrough.policy import Policy
from followthrough.vocabulary import (
    ABANDONED,
    CONNECTED,
    DEAD_END,
    EXHAUSTED,
    UNTOUCHED,
    Action,
    ActionStatus,
    CriticalException,
    CrmStatus,
    Outcome,
    Sla,
    Stage,
)


def has_sms_consent() -> Column:
    """Return whether the lead consented to SMS. Null is treated as no consent."""
    return is_true("consent_sms")


def consent_label() -> Column:
    """Return the dashboard label for the lead's SMS consent."""
    return lookup_value("consent_sms", words.CONSENT_LABELS, words.CONSENT_NOT_CAPTURED)


def required_touches(policy: Policy) -> Column:
    """Return the number of touches in the lead's required cadence."""
    return when(has_sms_consent(), len(policy.cadence_with_sms)).otherwise(
        len(policy.cadence_without_sms)
    )


def expected_cadence(policy: Policy) -> Column:
    """Format the lead's required cadence as a journey string."""
    with_sms, without_sms = (
        words.STEP_SEPARATOR.join(words.STEP_CHANNELS[channel] for channel in cadence)
        for cadence in (policy.cadence_with_sms, policy.cadence_without_sms)
    )
    return when(has_sms_consent(), with_sms).otherwise(without_sms)


def has_connected() -> Column:
    """Return whether any attempt led to a conversation with the lead."""
    return col("first_connect_at").isNotNull()


def classify_outcome(min_touches: ColumnLike) -> Column:
    """Classify the lead's outcome given its required number of touches."""
    touches = col("reachable_attempts")
    return first_match(
        (has_connected(), CONNECTED.label),
        (
            touches > 0,
            when(touches >= as_column(min_touches), EXHAUSTED.label).otherwise(
                ABANDONED.label
            ),
        ),
        (col("attempts") > 0, DEAD_END.label),
        otherwise=UNTOUCHED.label,
    )


def has_outcome(*outcomes: Outcome) -> Column:
    """Return whether `primary_outcome` is one of `outcomes`."""
    return col("primary_outcome").isin([outcome.label for outcome in outcomes])


def outcome_attribute(name: str) -> Column:
    """Look up the `group`, `area` or `owner` of the lead's outcome."""
    attribute_map = create_map(
        *(
            lit(text)
            for outcome in words.OUTCOMES
            for text in (outcome.label, getattr(outcome, name))
        )
    )
    return attribute_map[col("primary_outcome")]


def is_process_failure() -> Column:
    """Return whether outreach never started, or stopped before connecting or completing the cadence."""
    return has_outcome(
        *(
            outcome
            for outcome in words.OUTCOMES
            if outcome.group == words.PROCESS_FAILURE
        )
    )


def stage() -> Column:
    """Return the furthest lifecycle stage the lead has reached."""
    touches = col("reachable_attempts")
    return first_match(
        (has_connected(), Stage.OUTCOME),
        (touches > 1, Stage.FOLLOW_UP),
        (touches > 0, Stage.FIRST_TOUCH),
        (col("attempts") > 0, Stage.ROUTED),
        otherwise=Stage.RECEIVED,
    )


def minutes_to_first_touch() -> Column:
    """Return rounded minutes from receipt to first touch. Negative if the touch came first, null if there is none."""
    return elapsed_rounded("received_at", "first_touch_at", MINUTE)


def sla_status(limit_minutes: Column | int) -> Column:
    """Return the first-touch SLA status. Minutes are rounded, so 15m29s meets a 15-minute limit."""
    within_sla = col("minutes_to_first_touch") <= limit_minutes
    return first_match(
        (within_sla, Sla.MET), (~within_sla, Sla.LATE), otherwise=Sla.NO_TOUCH
    )


def speed_bucket(policy: Policy) -> Column:
    """Return the bucket label for the time to first touch."""
    minutes = col("minutes_to_first_touch")
    cases = (
        (minutes.isNotNull() if upper_bound is None else minutes <= upper_bound, label)
        for label, upper_bound in policy.speed_buckets
    )
    return first_match(*cases, otherwise=words.NO_TOUCH_BUCKET)


def handling_flags() -> dict[str, Column]:
    """Return the boolean flags derived from `primary_outcome` and `sla_status`."""
    sla = col("sla_status")
    return {
        "handling_success": (sla == Sla.MET) & ~is_process_failure(),
        "cadence_eligible": has_outcome(ABANDONED, EXHAUSTED),
        "cadence_complete": has_outcome(EXHAUSTED),
        "flag_late_first_touch": sla == Sla.LATE,
    }


def texted_without_consent() -> Column:
    """Return whether the lead was texted without consent, including failed attempts."""
    return (col("texts") > 0) & ~has_sms_consent()


def contacted_after_connect() -> Column:
    """Return whether outreach continued after the first connect."""
    return is_true(col("last_attempt_at") > col("first_connect_at"))


def has_unusable_contact() -> Column:
    """Return whether the lead's email is missing or its phone number is not dialable."""
    return col("email").isNull() | ~is_true(is_dialable())


def duplicate_flags() -> dict[str, Column]:
    """Flag leads with a duplicate and leads with an earlier duplicate, using `leads_for_person` and `first_seen`."""
    has_duplicate = is_true(col("leads_for_person") > 1)
    return {
        "flag_duplicate_journey": has_duplicate,
        "flag_repeat_lead": has_duplicate & (col("received_at") > col("first_seen")),
    }


def pending_action_columns(policy: Policy) -> dict[str, Column]:
    """Build `pending_action` and `next_action_due_at`. Both are null after a connect or a completed cadence."""
    needs_text = (
        has_sms_consent()
        & (col("texts") == 0)
        & lit(words.SMS in policy.cadence_with_sms)
    )
    deadline_rules = {
        Action.FIRST_CALL: ("received_at", policy.sla_minutes),
        Action.CALL_INSTEAD: ("last_attempt_at", policy.dead_end_retry_minutes),
        Action.FOLLOW_UP_TEXT: ("first_attempt_at", policy.text_due_minutes),
        Action.FOLLOW_UP_CALL: ("received_at", policy.second_call_due_minutes),
    }

    def compute_deadline(action: str) -> Column:
        start_col, minutes = deadline_rules[action]
        return col(start_col) + minutes * MINUTE

    def map_pending_action(to_column: Callable[[str], Column]) -> Column:
        follow_up = when(needs_text, to_column(Action.FOLLOW_UP_TEXT)).otherwise(
            to_column(Action.FOLLOW_UP_CALL)
        )
        by_outcome = {
            UNTOUCHED.label: to_column(Action.FIRST_CALL),
            DEAD_END.label: to_column(Action.CALL_INSTEAD),
            ABANDONED.label: follow_up,
        }
        return lookup_value("primary_outcome", by_outcome)

    return {
        "pending_action": map_pending_action(lit),
        "next_action_due_at": map_pending_action(compute_deadline),
    }


def action_status(policy: Policy) -> Column:
    """Return the next action's status at `as_of`. Overdue tier thresholds are exclusive."""
    due_at = col("next_action_due_at")
    delay = col("as_of") - due_at
    tiers = sorted(policy.overdue_tiers, key=lambda tier: tier[1], reverse=True)
    return first_match(
        *((delay > hours * HOUR, label) for label, hours in tiers),
        (due_at.isNotNull(), ActionStatus.NOT_YET_DUE),
        otherwise=ActionStatus.COMPLETE,
    )


def is_overdue() -> Column:
    """Return whether `as_of` is strictly past the deadline."""
    return is_true(col("as_of") > col("next_action_due_at"))


def next_action() -> Column:
    """Return the pending outreach action, falling back to any remediation the lead needs."""
    remediation = first_match(
        (col("flag_consent_violation"), Action.STOP_TEXTING),
        (col("flag_contact_after_connect"), Action.CLOSE_OUT),
        (col("flag_duplicate_journey"), Action.SUPPRESS_DUPLICATE),
    )
    no_action = when(has_connected(), Action.NONE_CONNECTED).otherwise(
        Action.NONE_EXHAUSTED
    )
    return coalesce("pending_action", remediation, no_action)


def was_over_contacted() -> Column:
    """Return whether the person has duplicate leads or was contacted again after connecting."""
    return col("flag_duplicate_journey") | col("flag_contact_after_connect")


def critical_exception() -> Column:
    """Return the lead's highest-severity legal or customer risk."""
    return first_match(
        (has_outcome(UNTOUCHED), CriticalException.NO_OUTREACH),
        (col("flag_consent_violation"), CriticalException.CONSENT),
        (has_outcome(DEAD_END), CriticalException.UNRECOVERABLE),
        (was_over_contacted(), CriticalException.OVER_CONTACT),
        otherwise=CriticalException.NONE,
    )


def crm_status() -> Column:
    """Return the expected CRM status. A terminal outcome is more informative, so it overrides the repeat flag."""
    fallback_status = when(col("flag_repeat_lead"), CrmStatus.MERGED).otherwise(
        CrmStatus.NEEDS_ATTENTION
    )
    terminal_statuses = {
        CONNECTED.label: CrmStatus.CONNECTED,
        EXHAUSTED.label: CrmStatus.NURTURE,
    }
    return lookup_value("primary_outcome", terminal_statuses, fallback_status)


def promise_kept() -> Column:
    """Return whether handling succeeded with no consent violation, over-contact or duplicate lead."""
    return (
        col("handling_success") & ~col("flag_consent_violation") & ~was_over_contacted()
    )
