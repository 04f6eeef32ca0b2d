"""A ledger maintained incrementally from the event stream.

A micro-batch rewrites only its own leads and any leads whose duplicate flag it changes. A lead's
stored aggregates are merged with those of its new attempts, so its history is never re-read.
Time-dependent columns are derived at read time, so a heartbeat rewrites nothing.
The ledger is sorted by lead ID and two narrow lookup tables by phone, so lookups avoid full scans.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions.common import is_true, alias_all, coalesce_zero
from followthrough.functions.contacts import phone_key
from followthrough.operators.activity import (
    COUNTS,
    MILESTONES,
    merged_activity_aggregates,
    activity_aggregates,
)
from followthrough.operators.events import is_lead_or_attempt, flatten
from followthrough.operators.ledger import aged, with_advice, with_handling
from followthrough.operators.views import QUEUE_COLUMNS, build_overdue_queue
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.store import Release, Store
from followthrough.streaming.changes import (
    CHANGE_COLUMN,
    net,
    read_change_feed,
    append_changes,
    standing,
)
from followthrough.streaming.increments import MicroBatch, start_job, get_max_event_time

APPLIED_EVENTS = "applied_events"
LIVE_LEDGER = "live_ledger"
PEOPLE = "people"
PHONE_HOLDERS = "phone_holders"

_PERSON_SCHEMA = "phone_e164 string, leads bigint"
_PHONE_HOLDER_SCHEMA = "phone_e164 string, lead_id string"

# Column names and types of a stored ledger row.
_LEAD_EVENT_COLUMN_TYPES = {
    "received_at": "timestamp_ntz",
    "announced_by": "string",
    "source": "string",
    "phone_e164": "string",
    "consent_sms": "boolean",
}
_FACT_COLUMN_TYPES = {
    "lead_id": "string",
    **_LEAD_EVENT_COLUMN_TYPES,
    **dict.fromkeys(COUNTS, "bigint"),
    **dict.fromkeys(MILESTONES, "timestamp_ntz"),
}
_EVALUATION_COLUMN_TYPES = {
    **dict.fromkeys(
        ["current_stage", "primary_outcome", "sla_status", "likely_investigation_area"],
        "string",
    ),
    **dict.fromkeys(
        ["handling_success", "cadence_eligible", "cadence_complete"], "boolean"
    ),
    **dict.fromkeys(["flag_duplicate_journey", "is_critical_exception"], "boolean"),
    **dict.fromkeys(["critical_exception", "next_expected_action"], "string"),
    "next_action_due_at": "timestamp_ntz",
}
_ROW_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in (_FACT_COLUMN_TYPES | _EVALUATION_COLUMN_TYPES).items()
)


def start_live_ledger(
    events: DataFrame,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the ledger. Early attempts are stored but hidden until their lead event arrives."""

    def upsert_batch(batch: MicroBatch) -> None:
        new_events = batch.first_deliveries(
            APPLIED_EVENTS, batch.rows.where(is_lead_or_attempt())
        )
        batch_lead_ids = new_events.select("lead_id")
        ledger_feed = read_change_feed(batch.draft, LIVE_LEDGER, _ROW_SCHEMA)
        existing_rows = batch.keep(net(batch.seek(ledger_feed, batch_lead_ids)))
        facts = batch.keep(_merge_facts(existing_rows, new_events))

        duplicate_flags = _update_person_lead_counts(batch, facts)
        phone_index = read_change_feed(batch.draft, PHONE_HOLDERS, _PHONE_HOLDER_SCHEMA)
        leads_to_reflag = standing(
            batch.seek(
                phone_index, duplicate_flags.where("has_turned").select("phone_e164")
            )
        )
        related_lead_ids = batch.keep(
            batch.exclude(leads_to_reflag, batch_lead_ids).select("lead_id")
        )
        related_rows = net(batch.seek(ledger_feed, related_lead_ids))
        batch.draft.append(
            PHONE_HOLDERS,
            net(_build_phone_changes(facts)),
            condense=net,
            sort_by="phone_e164",
        )

        flagged_leads = batch.join(
            facts.select(*_FACT_COLUMN_TYPES).union(
                related_rows.select(*_FACT_COLUMN_TYPES)
            ),
            duplicate_flags,
            ["phone_e164"],
            "left",
        )
        flagged_leads = flagged_leads.withColumn(
            "flag_duplicate_journey", is_true("has_several")
        )
        new_rows = with_advice(with_handling(flagged_leads, policy)).select(
            *_FACT_COLUMN_TYPES, *_EVALUATION_COLUMN_TYPES
        )
        append_changes(
            batch.draft,
            LIVE_LEDGER,
            existing_rows.unionByName(related_rows),
            new_rows,
            key="lead_id",
        )

    ledger_events = (
        flatten(events)
        .withColumn("phone_e164", phone_key())
        .drop("phone", "consent_call", "property_zip")
    )
    return start_job(ledger_events, store, upsert_batch, interval)


def _merge_facts(existing_rows: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge new events into existing rows, returning each lead's earliest lead event, aggregates and `old_phone`."""
    earliest_lead_event = F.min(
        when(col("received_at").isNotNull(), struct(*_LEAD_EVENT_COLUMN_TYPES))
    ).alias("announcement")
    columns = ("lead_id", "announcement.*", *COUNTS, *MILESTONES)
    batch_facts = (
        new_events.withColumnRenamed("event_id", "announced_by")
        .groupBy("lead_id")
        .agg(earliest_lead_event, *alias_all(activity_aggregates()))
    )
    return (
        existing_rows.select(*_FACT_COLUMN_TYPES, col("phone_e164").alias("old_phone"))
        .unionByName(batch_facts.select(*columns), allowMissingColumns=True)
        .groupBy("lead_id")
        .agg(
            earliest_lead_event,
            *alias_all(merged_activity_aggregates()),
            F.max("old_phone").alias("old_phone"),
        )
        .select(*columns, "old_phone")
    )


def _build_phone_changes(facts: DataFrame) -> DataFrame:
    """Build change rows that retract each lead's old phone number and insert its current one.

    The two usually match. The number changes when an earlier lead event with a different phone arrives late.
    """
    inserts = facts.select("phone_e164", "lead_id", lit(1).alias(CHANGE_COLUMN))
    return inserts.union(facts.select("old_phone", "lead_id", lit(-1))).dropna()


def _update_person_lead_counts(batch: MicroBatch, facts: DataFrame) -> DataFrame:
    """Update each affected person's lead count. Return whether they have multiple leads and whether that changed."""
    count_deltas = _build_phone_changes(facts).select(
        "phone_e164", col(CHANGE_COLUMN).alias("moved")
    )
    previous_changes = batch.seek(
        read_change_feed(batch.draft, PEOPLE, _PERSON_SCHEMA),
        count_deltas.select("phone_e164"),
    )
    previous_count = coalesce_zero(F.sum(col("leads") * col(CHANGE_COLUMN)))
    grouped_by_phone = previous_changes.unionByName(
        count_deltas, allowMissingColumns=True
    ).groupBy("phone_e164")
    lead_counts = batch.keep(
        grouped_by_phone.agg(
            (previous_count + F.sum("moved")).alias("leads"),
            previous_count.alias("before"),
        )
    )
    append_changes(
        batch.draft,
        PEOPLE,
        previous_changes,
        lead_counts.drop("before"),
        key="phone_e164",
    )
    has_multiple_leads = col("leads") > 1
    flag_changed = has_multiple_leads != (col("before") > 1)
    return lead_counts.select(
        "phone_e164",
        has_multiple_leads.alias("has_several"),
        flag_changed.alias("has_turned"),
    )


def live_ledger(release: Release, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per received lead, as of the latest event time. Supports the same headline metrics as any ledger."""
    received_lead_changes = read_change_feed(release, LIVE_LEDGER, _ROW_SCHEMA).where(
        col("received_at").isNotNull()
    )
    return aged(
        standing(received_lead_changes), get_max_event_time(release), policy
    ).drop("announced_by", "phone_e164")


def read_live_queue(release: Release, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the leads in the live ledger whose next action is overdue, oldest deadline first."""
    return build_overdue_queue(
        live_ledger(release, policy),
        [name for name in QUEUE_COLUMNS if name != "what_happened"],
    )
