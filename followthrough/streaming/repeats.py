"""Detection of repeat leads from the same person, in time to suppress duplicate outreach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when
from pyspark.sql.streaming import StreamingQuery

from followthrough.operators.events import extract_lead_events, deduplicate_lead_events
from followthrough.operators.people import (
    LEAD_ORDER,
    partition_by_person,
    is_within_dedupe_window,
    with_phone_key,
)
from followthrough.operators.skew import take_first_n_per_group
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.store import Release, Store
from followthrough.streaming.changes import (
    CHANGE_COLUMN,
    net,
    read_change_feed,
    append_changes,
    standing,
)
from followthrough.streaming.increments import MicroBatch, start_job
from followthrough.streaming.lookups import SortedLookupTable

ALERTS = "alerts"
# Two copies of the same change feed, one sorted by lead ID and one by phone.
STREAMED_LEADS = "streamed_leads"
STREAMED_PEOPLE = "streamed_people"

_STREAMED_LEAD_SCHEMA = (
    "lead_id string, phone_e164 string, received_at timestamp_ntz, event_id string"
)
_ALERT_SCHEMA = """
    lead_id string, phone_e164 string, received_at timestamp_ntz,
    previous_lead_id string, previous_received_at timestamp_ntz
"""


def start_repeat_person_alerts(
    events: DataFrame,
    store: Store,
    stored_leads: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit an alert for each new lead whose person has an earlier lead, stored or streamed, within the dedupe window.

    A late-arriving lead can become the predecessor of leads already processed, so a person's alerts are recomputed
    from the earliest `received_at` that the micro-batch changes.
    """
    keyed_leads = with_phone_key(stored_leads).select(
        "lead_id", "phone_e164", "received_at"
    )
    stored_ids = SortedLookupTable(
        "stored_ids", keyed_leads.select("lead_id"), "lead_id"
    )
    stored_people = SortedLookupTable("stored_people", keyed_leads, "phone_e164")
    is_affected = col("received_at") >= col("changed_from")

    def process_batch(batch: MicroBatch) -> None:
        draft = batch.draft
        changes = _record_new_leads(batch, stored_ids.read(draft))
        draft.append(STREAMED_PEOPLE, changes, condense=net, sort_by="phone_e164")
        affected_people = changes.groupBy("phone_e164").agg(
            F.min("received_at").alias("changed_from")
        )
        in_phone_ranges = batch.bounds(changes.select("phone_e164"))

        def join_affected_people(df: DataFrame) -> DataFrame:
            return batch.join(
                df.where(in_phone_ranges), affected_people, ["phone_e164"]
            )

        streamed_leads = standing(
            join_affected_people(
                read_change_feed(draft, STREAMED_PEOPLE, _STREAMED_LEAD_SCHEMA)
            )
        )
        related_leads = streamed_leads.unionByName(
            join_affected_people(stored_people.read(draft)), allowMissingColumns=True
        )
        # Among a person's leads before `changed_from`, only the latest can be the predecessor of an affected lead.
        candidate_leads = take_first_n_per_group(
            related_leads,
            ["phone_e164", when(is_affected, col("lead_id"))],
            [*map(desc, LEAD_ORDER)],
        )
        alerts = (
            partition_by_person(batch.keep(candidate_leads))
            .with_previous()
            .result()
            .where(
                is_affected
                & col("event_id").isNotNull()
                & is_within_dedupe_window(policy)
            )
            .select(
                *("lead_id", "phone_e164", "received_at"),
                col("previous.lead_id").alias("previous_lead_id"),
                col("previous.received_at").alias("previous_received_at"),
            )
        )
        previous_changes = (
            join_affected_people(read_change_feed(draft, ALERTS, _ALERT_SCHEMA))
            .where(is_affected)
            .select(*alerts.columns, CHANGE_COLUMN)
        )
        append_changes(draft, ALERTS, previous_changes, alerts, key="phone_e164")

    lead_events = with_phone_key(extract_lead_events(events)).select(
        "lead_id", "phone_e164", "received_at", "event_id"
    )
    return start_job(lead_events, store, process_batch, interval)


def _record_new_leads(batch: MicroBatch, stored_ids: DataFrame) -> DataFrame:
    """Upsert the earliest lead event for each lead not in `stored_ids`, and return the resulting changes."""
    batch_lead_ids = batch.rows.select("lead_id")
    existing_ids = batch.seek(stored_ids, batch_lead_ids)
    previous_changes = batch.seek(
        read_change_feed(batch.draft, STREAMED_LEADS, _STREAMED_LEAD_SCHEMA),
        batch_lead_ids,
    )
    earliest_events = deduplicate_lead_events(
        batch.rows.unionByName(standing(previous_changes))
    )
    new_leads = batch.exclude(earliest_events, existing_ids)
    return append_changes(
        batch.draft, STREAMED_LEADS, previous_changes, new_leads, key="lead_id"
    )


def repeat_person_alerts(release: Release) -> DataFrame:
    """Return the active repeat-person alerts, each with the person's previous lead."""
    return standing(read_change_feed(release, ALERTS, _ALERT_SCHEMA))
