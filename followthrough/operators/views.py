"""Lead-level views of the ledger: filters, the overdue queue, the sorted view and lookup by lead ID."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from followthrough.functions.lead_ids import normalize_lead_id
from followthrough.functions.rules import is_overdue
from followthrough.operators.activity import log_clock, with_journeys
from followthrough.operators.history import build_attempt_detail
from followthrough.operators.ledger import aged, compute_handling_columns, with_advice
from followthrough.operators.people import resolve_people, with_phone_key
from followthrough.operators.skew import (
    broadcast_or_salted_join,
    with_global_row_number,
)
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.scratch import materialize

QUEUE_COLUMNS = (
    *("source", "current_stage", "critical_exception", "what_happened"),
    *(
        "next_expected_action",
        "next_action_due_at",
        "hours_overdue",
        "likely_investigation_area",
    ),
)

# Columns that answer four questions: what was expected, what happened, what is overdue and what comes next.
FOUR_QUESTION_COLUMNS = (
    *(
        "source",
        "expected_cadence",
        "what_happened",
        "sla_status",
        "next_action_status",
        "hours_overdue",
    ),
    *(
        "next_expected_action",
        "likely_investigation_area",
        "crm_status_today",
        "lifecycle_status_should_be",
    ),
)
_EVALUATION_COLUMNS = (
    "primary_outcome",
    "flag_duplicate_journey",
    "next_expected_action",
    "next_action_status",
)


@dataclass(frozen=True)
class LedgerFilter:
    """The dashboard's six filters, combined with AND. A filter set to None is ignored.

    Lead IDs may omit their prefix. The received date range is inclusive, and either bound may be None.
    """

    lead_ids: Collection[str] | None = None
    sources: Collection[str] | None = None
    received: tuple[date | None, date | None] | None = None
    outcomes: Collection[str] | None = None
    action_statuses: Collection[str] | None = None
    sms_consents: Collection[str] | None = None

    def condition(self) -> Column:
        """Combine the filters into a single predicate on ledger rows."""
        allowed_values = {
            "lead_id": (
                None
                if self.lead_ids is None
                else [normalize_lead_id(term) for term in self.lead_ids]
            ),
            "source": self.sources,
            "primary_outcome": self.outcomes,
            "next_action_status": self.action_statuses,
            "sms_consent": self.sms_consents,
        }
        predicates = [
            col(name).isin(list(values))
            for name, values in allowed_values.items()
            if values is not None
        ]
        start_date, end_date = self.received or (None, None)
        if start_date:
            predicates.append(col("received_date") >= start_date)
        if end_date:
            predicates.append(col("received_date") <= end_date)
        return reduce(lambda acc, predicate: acc & predicate, predicates, lit(True))


ALL_LEADS = LedgerFilter()
FILTERED_COLUMNS = (
    "lead_id",
    "source",
    "received_date",
    "primary_outcome",
    "next_action_status",
    "sms_consent",
)


def _in_order(
    ledger: DataFrame,
    order_by: Sequence[str],
    position_col: str,
    columns: Sequence[str],
) -> DataFrame:
    order_by = list(dict.fromkeys([*order_by, "lead_id"]))
    projected = materialize(ledger.select(*dict.fromkeys([*order_by, *columns])))
    return with_global_row_number(projected, order_by, position_col).select(
        "lead_id", position_col, *columns
    )


def build_overdue_queue(
    ledger: DataFrame, columns: Sequence[str] = QUEUE_COLUMNS
) -> DataFrame:
    """Return leads whose next action is overdue, with `queue_position` 1 for the earliest deadline."""
    return _in_order(
        ledger.where(is_overdue()), ["next_action_due_at"], "queue_position", columns
    )


def build_overdue_queue_with_journeys(
    evaluated_leads: DataFrame, attempts: DataFrame, selection: LedgerFilter = ALL_LEADS
) -> DataFrame:
    """Build the queue as in `build_overdue_queue`, computing journeys only for the selected overdue leads.

    The input does not need a journey column. Queue positions are assigned before `selection` is applied.
    """
    required_columns = dict.fromkeys(
        name for name in (*FILTERED_COLUMNS, *QUEUE_COLUMNS) if name != "what_happened"
    )
    overdue = materialize(evaluated_leads.where(is_overdue()).select(*required_columns))
    queue = with_global_row_number(
        overdue, ["next_action_due_at", "lead_id"], "queue_position"
    ).where(selection.condition())
    queue_with_journeys = with_journeys(
        queue, attempts, only=overdue.where(selection.condition())
    )
    return queue_with_journeys.select("lead_id", "queue_position", *QUEUE_COLUMNS)


def build_sorted_view(ledger: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    """Select `FOUR_QUESTION_COLUMNS` and number the rows by ascending `sort_by`, breaking ties by lead ID."""
    return _in_order(ledger, sort_by, "sort_position", FOUR_QUESTION_COLUMNS)


def investigate_leads(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    terms: Collection[str],
    policy: Policy = DEFAULT_POLICY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Evaluate the leads matching the search terms and join the results to their attempts.

    The ID filter is pushed down to both scans. Only the as-of time and the duplicate phone check
    read the remaining rows, and neither needs to shuffle them.
    """
    id_filter = LedgerFilter(lead_ids=terms).condition()
    keyed_leads = with_phone_key(leads)
    matched_leads = keyed_leads.where(id_filter)
    matched_attempts = attempts.where(id_filter)

    def join_on_phone(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return broadcast_or_salted_join(
            df, lookup, len(terms), ["phone_e164"], ["lead_id"], how
        )

    people = resolve_people(
        join_on_phone(
            keyed_leads, matched_leads.select("phone_e164").distinct(), "left_semi"
        )
    )
    duplicate_flags = people.select(
        "phone_e164", (col("leads_for_person") > 1).alias("flag_duplicate_journey")
    )
    lead_handling = compute_handling_columns(
        join_on_phone(matched_leads, duplicate_flags, "inner"), matched_attempts, policy
    )
    evaluations = aged(
        with_advice(lead_handling), log_clock(attempts, as_of), policy
    ).select("lead_id", "attempts", *_EVALUATION_COLUMNS)
    return look_up_leads(
        materialize(evaluations),
        build_attempt_detail(matched_leads, matched_attempts, zip_timezones, policy),
        terms,
    )


def look_up_leads(
    ledger: DataFrame, attempt_detail: DataFrame, terms: Collection[str]
) -> DataFrame:
    """Return the `investigate_leads` result from a precomputed ledger and attempt history.

    Each search term matches at most one lead.
    """
    id_filter = LedgerFilter(lead_ids=terms).condition()
    evaluations = ledger.where(id_filter).select(
        "lead_id", "attempts", *_EVALUATION_COLUMNS
    )
    history = broadcast_or_salted_join(
        attempt_detail.where(id_filter),
        evaluations,
        len(terms),
        ["lead_id"],
        ["attempt_id"],
    )
    never_attempted = evaluations.where(col("attempts") == 0).withColumn(
        "attempt_number", lit(0).cast("long")
    )
    return history.unionByName(never_attempted, allowMissingColumns=True).select(
        *("lead_id", "attempt_number", *_EVALUATION_COLUMNS),
        *(
            "attempt_id",
            "attempted_at",
            "channel",
            "status",
            "lead_local_hour",
            "what_it_meant",
        ),
    )
