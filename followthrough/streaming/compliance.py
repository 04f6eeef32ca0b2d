"""Streaming compliance checks of each call and text against the lead's consent and local quiet hours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions import attempts as attempt
from followthrough.functions.common import all_matches, is_true
from followthrough.functions.rules import has_sms_consent
from followthrough.functions.wallclock import is_outside_hours
from followthrough.operators.events import is_lead_or_attempt, flatten
from followthrough.operators.skew import take_first_n_per_group
from followthrough.operators.zones import ZoneMap
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.store import Release, Store
from followthrough.streaming.changes import read_change_feed, append_changes, standing
from followthrough.streaming.increments import MicroBatch, start_job
from followthrough.streaming.lookups import SortedLookupTable

ALERTS = "alerts"
CHECKED_EVENTS = "checked_events"
HELD_EVENTS = "held_events"

_ALERT_SCHEMA = (
    "event_id string, rule string, lead_id string, attempted_at timestamp_ntz"
)
_COMPLIANCE_COLUMNS = ("lead_id", "consent_sms", "consent_call", "property_zip")


def start_compliance_alerts(
    events: DataFrame,
    store: Store,
    stored_leads: DataFrame,
    zip_timezones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit an alert for every rule that an attempt violates.

    An attempt with no stored lead or lead event is flagged "unknown_lead". Events for leads not in `stored_leads`
    are buffered. When a lead event arrives, that lead's attempts are re-evaluated and its alerts are corrected.
    """
    zone_map = ZoneMap(zip_timezones, policy)
    consent_lookup = SortedLookupTable(
        "stored_permissions", stored_leads.select(*_COMPLIANCE_COLUMNS), "lead_id"
    )
    is_lead_event = col("received_at").isNotNull()

    def process_batch(batch: MicroBatch) -> None:
        draft = batch.draft
        new_events = batch.first_deliveries(
            CHECKED_EVENTS, batch.rows.where(is_lead_or_attempt())
        )
        batch_lead_ids = new_events.select("lead_id")
        new_lead_ids = new_events.where(is_lead_event).select("lead_id")
        matched_leads = batch.keep(
            batch.seek(consent_lookup.read(draft), batch_lead_ids)
        )
        events_to_recheck = batch.seek(
            draft.read(HELD_EVENTS, if_absent=new_events.schema), new_lead_ids
        )
        draft.append(
            HELD_EVENTS,
            batch.exclude(new_events, matched_leads.select("lead_id")),
            sort_by="lead_id",
        )
        attempts = new_events.unionByName(events_to_recheck).where(~is_lead_event)

        # Stored leads have a null `received_at` here, so they sort first and take precedence over lead events.
        lead_events = batch.seek(draft.read(HELD_EVENTS), batch_lead_ids).where(
            is_lead_event
        )
        candidates = lead_events.unionByName(matched_leads, allowMissingColumns=True)
        leads = take_first_n_per_group(
            candidates, ["lead_id"], ["received_at", "event_id"]
        ).select(*_COMPLIANCE_COLUMNS)

        enriched_attempts = batch.join(
            attempts.drop(*_COMPLIANCE_COLUMNS[1:]),
            zone_map.locate(leads),
            ["lead_id"],
            "left",
        )
        new_lead_alert_changes = batch.seek(
            read_change_feed(draft, ALERTS, _ALERT_SCHEMA), new_lead_ids
        )
        previous_changes = new_lead_alert_changes.join(
            events_to_recheck, "event_id", "left_semi"
        )
        append_changes(
            draft,
            ALERTS,
            previous_changes,
            _find_violations(zone_map.with_local_hour(enriched_attempts), policy),
            key="lead_id",
        )

    return start_job(
        flatten(events).drop("source", "phone"), store, process_batch, interval
    )


def _find_violations(attempts: DataFrame, policy: Policy) -> DataFrame:
    violations = all_matches(
        [
            (attempt.is_text() & ~has_sms_consent(), "sms_without_consent"),
            (attempt.is_call() & ~is_true("consent_call"), "call_without_consent"),
            (is_outside_hours("lead_local_hour", policy.allowed_hours), "quiet_hours"),
        ]
    )
    rules = when(col("lead_timezone").isNull(), lit(["unknown_lead"])).otherwise(
        violations
    )
    return attempts.select(
        "event_id", explode(rules).alias("rule"), "lead_id", "attempted_at"
    )


def compliance_alerts(release: Release) -> DataFrame:
    """Return the active compliance alerts, one per attempt and violated rule."""
    return standing(read_change_feed(release, ALERTS, _ALERT_SCHEMA))
