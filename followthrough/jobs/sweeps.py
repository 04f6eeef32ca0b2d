"""Refresh the exception queue using wall-clock time, so that leads become overdue even if the dialer has stopped."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from followthrough.functions.rules import is_overdue
from followthrough.functions.wallclock import timestamp_ntz_literal
from followthrough.operators.activity import with_journeys
from followthrough.operators.ledger import aged, evaluate_leads
from followthrough.operators.views import QUEUE_COLUMNS, build_overdue_queue
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.scratch import materialize
from followthrough.sources.store import Draft, Store
from followthrough.vocabulary import ActionStatus

QUEUE = "exception_queue"
ESCALATIONS = "escalations"


def sweep_queue(
    leads: DataFrame,
    attempts: DataFrame,
    sweep_times: Sequence[datetime],
    store: Store,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the queue and log lead status changes at each sweep time. Return the full escalation log.

    Each sweep commits one release. Times at or before the latest sweep are skipped, so reruns are idempotent. The
    ledger is built once, and journeys and aging are computed only for leads that are overdue by the last sweep time.
    """
    if not sweep_times:
        raise ValueError("there must be at least one time to sweep at")
    pending_times = sorted(
        {
            time
            for time in sweep_times
            if time.isoformat() > store.current.notes.get("swept_at", "")
        }
    )
    if pending_times:
        required_columns = [
            "lead_id",
            "received_at",
            *(name for name in QUEUE_COLUMNS if name != "what_happened"),
        ]
        overdue_leads = materialize(
            evaluate_leads(leads, attempts, policy, pending_times[-1])
            .where(is_overdue())
            .select(required_columns)
        )
        overdue_with_journeys = materialize(with_journeys(overdue_leads, attempts))
        for as_of in pending_times:
            with store.release() as draft:
                _run_sweep(
                    aged(overdue_with_journeys, timestamp_ntz_literal(as_of), policy),
                    draft,
                )
                draft.notes["swept_at"] = as_of.isoformat()
    return store.read(ESCALATIONS)


def _run_sweep(ledger: DataFrame, draft: Draft) -> None:
    queue = build_overdue_queue(ledger, [*QUEUE_COLUMNS, "next_action_status", "as_of"])
    status = col("next_action_status")
    previous_queue = draft.read(QUEUE, if_absent=queue.schema).select(
        "lead_id", status.alias("queued_as")
    )
    previous_status = coalesce(
        "queued_as", lit(ActionStatus.NOT_YET_DUE if QUEUE in draft else None)
    )
    escalated_leads = (
        draft.replace(QUEUE, queue)
        .join(previous_queue, "lead_id", "left")
        .where(~previous_status.eqNullSafe(status))
    )
    status_columns = [
        status,
        "next_expected_action",
        "next_action_due_at",
        "hours_overdue",
        "queue_position",
    ]
    draft.append(
        ESCALATIONS,
        escalated_leads.select(
            "as_of",
            "lead_id",
            "source",
            previous_status.alias("previous_status"),
            *status_columns
        ),
    )
