"""Incrementally merge a batch of events into a stored ledger, without a full rebuild.

A stored row can change in three ways, and each recomputes only what is necessary:

    new attempts             the row is rebuilt from that lead's attempts
    new duplicate lead       its duplicate flags and advice are updated
    as-of time advances      its deadline status is recomputed on read

Only the first two cases are written, to a revisions table alongside the starting ledger. Every lookup into a stored
table uses `broadcast_or_salted_join`, so a typical batch scans those tables but never shuffles them.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
)

from followthrough.functions.common import first_match, alias_all
from followthrough.functions.rules import duplicate_flags, has_unusable_contact
from followthrough.functions.wallclock import timestamp_ntz_literal
from followthrough.operators.events import (
    extract_lead_events,
    deduplicate_lead_events,
    extract_attempt_events,
)
from followthrough.operators.ledger import (
    LEDGER_COLUMNS,
    aged,
    select_published_columns,
    build_ledger,
    evaluate_flagged_leads,
    with_advice,
    with_crm_status,
)
from followthrough.operators.people import with_phone_key
from followthrough.operators.skew import broadcast_or_salted_join
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.schemas import ATTEMPTS, LEADS, TableSpec
from followthrough.sources.scratch import materialize
from followthrough.sources.store import Draft, Release, Store, compute_checksum

STARTING_LEDGER = "starting_ledger"
REVISED_ROWS = "revised_rows"
ADDED_LEADS = "added_leads"
ADDED_ATTEMPTS = "added_attempts"

# A stored lead counts as updated if one of these columns changes.
_CHANGE_TRACKING_COLUMNS = ("attempts", "flag_duplicate_journey", "next_action_status")


def merge_events(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    events: DataFrame,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge the events into the store's ledger and return the result of `read_merged_ledger`.

    The first run builds the starting ledger from `leads` and `attempts`. Later runs raise ValueError if their ids
    have changed. Rows added from events are stored alongside the ledger, so replaying events is idempotent and
    repeated lead events for the same lead are ignored. An attempt for an unknown lead is stored too, and is counted
    once the lead arrives.
    """
    *attempts_checksum, max_attempted_at = compute_checksum(
        attempts, ATTEMPTS.key, F.max("attempted_at")
    )
    source_checksums = [compute_checksum(leads, LEADS.key), attempts_checksum]
    if STARTING_LEDGER not in store.current:
        with store.release() as draft:
            draft.notes["source"] = source_checksums
            draft.replace(
                STARTING_LEDGER,
                build_ledger(leads, attempts, zip_timezones, policy, max_attempted_at),
            )
    if store.current.notes.get("source") != source_checksums:
        raise ValueError(
            f"the stored leads or attempts have changed since {store.root} was started; use a new folder"
        )

    batch_size = events.count()
    with store.release() as draft:
        leads, attempts = _read_existing_rows(
            leads, LEADS, draft, ADDED_LEADS
        ), _read_existing_rows(attempts, ATTEMPTS, draft, ADDED_ATTEMPTS)
        lead_events = extract_lead_events(events)
        attempt_events = extract_attempt_events(events)
        attempt_key = [ATTEMPTS.key]
        existing_attempt_ids = broadcast_or_salted_join(
            attempts.select(attempt_key),
            attempt_events.select(attempt_key).distinct(),
            batch_size,
            attempt_key,
            attempt_key,
            "left_semi",
        )
        new_attempts = _append_new_rows(
            attempt_events.distinct(),
            existing_attempt_ids,
            ATTEMPTS,
            draft,
            ADDED_ATTEMPTS,
        )
        latest_attempt_at = (
            draft.read(ADDED_ATTEMPTS)
            .agg(
                greatest(F.max("attempted_at"), timestamp_ntz_literal(max_attempted_at))
            )
            .first()[0]
        )
        (
            draft.notes["clock"],
            as_of,
        ) = latest_attempt_at and latest_attempt_at.isoformat(), timestamp_ntz_literal(
            latest_attempt_at
        )

        affected_leads = _find_affected_leads(
            leads, lead_events, new_attempts, batch_size
        )
        new_leads = _append_new_rows(
            deduplicate_lead_events(lead_events),
            affected_leads,
            LEADS,
            draft,
            ADDED_LEADS,
        )
        changed_leads = with_phone_key(
            affected_leads.where("has_new_attempts")
            .select(*LEADS.columns)
            .union(new_leads)
        )
        leads = leads.withColumn("is_new", lit(False)).union(
            new_leads.withColumn("is_new", lit(True))
        )
        attempts = attempts.union(new_attempts)
        changed_lead_attempts = broadcast_or_salted_join(
            attempts,
            changed_leads.select("lead_id"),
            batch_size,
            ["lead_id"],
            ["attempt_id"],
            "left_semi",
        )
        flagged_leads, flag_updates = _recompute_duplicate_flags(
            with_phone_key(leads), changed_leads, batch_size
        )
        rebuilt_rows = evaluate_flagged_leads(
            flagged_leads,
            materialize(changed_lead_attempts),
            as_of,
            policy,
            zip_timezones,
            journeys=True,
        )

        starting_ledger = draft.read(STARTING_LEDGER)
        update_count = flag_updates.count()
        revised_rows = draft.read(REVISED_ROWS, if_absent=starting_ledger.schema)
        new_duplicates = _join_on_lead_id(
            starting_ledger, flag_updates, update_count, "left_semi"
        ).join(revised_rows, "lead_id", "left_anti")
        retained_rows = _join_on_lead_id(
            revised_rows.unionByName(new_duplicates),
            changed_leads,
            batch_size,
            "left_anti",
        )
        draft.replace(
            REVISED_ROWS,
            select_published_columns(rebuilt_rows).union(
                _apply_duplicate_flags(retained_rows, flag_updates, update_count)
            ),
        )
    return read_merged_ledger(store.current, policy)


def read_merged_ledger(release: Release, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the merged ledger at the last merge's as-of time, with `change_type` relative to the starting ledger."""
    tracked_values = struct(*_CHANGE_TRACKING_COLUMNS)
    original_values = col("earlier")
    starting_ledger = release.read(STARTING_LEDGER).withColumn(
        "earlier", tracked_values
    )
    revised_rows = release.read(REVISED_ROWS)
    revised_count = revised_rows.count()
    as_of_iso = release.notes["clock"]
    replaced_rows = _join_on_lead_id(
        starting_ledger.select("lead_id", "earlier"),
        revised_rows,
        revised_count,
        "left_semi",
    )
    merged_rows = _join_on_lead_id(
        starting_ledger, revised_rows, revised_count, "left_anti"
    ).unionByName(revised_rows.join(replaced_rows, "lead_id", "left"))
    change_type = first_match(
        (original_values.isNull(), "inserted"),
        (original_values != tracked_values, "updated"),
        otherwise="unchanged",
    )
    as_of = timestamp_ntz_literal(as_of_iso and datetime.fromisoformat(as_of_iso))
    return aged(merged_rows, as_of, policy).select(
        *LEDGER_COLUMNS, change_type.alias("change_type")
    )


def _join_on_lead_id(
    df: DataFrame, lookup: DataFrame, max_lookup_rows: int, how: str
) -> DataFrame:
    return broadcast_or_salted_join(
        df, lookup.select("lead_id"), max_lookup_rows, ["lead_id"], ["lead_id"], how
    )


def _read_existing_rows(
    base_df: DataFrame, spec: TableSpec, draft: Draft, added_table: str
) -> DataFrame:
    """Union the base rows with those that previous merges appended to `added_table`."""
    return base_df.select(*spec.columns).union(
        draft.read(added_table, if_absent=spec.schema)
    )


def _append_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    spec: TableSpec,
    draft: Draft,
    added_table: str,
) -> DataFrame:
    """Append the incoming rows whose key is not in `existing_df` to `added_table`, and return them."""
    return draft.append(
        added_table,
        incoming_df.select(*spec.columns).join(
            existing_df.select(spec.key), spec.key, "left_anti"
        ),
    )


def _find_affected_leads(
    leads: DataFrame, lead_events: DataFrame, new_attempts: DataFrame, batch_size: int
) -> DataFrame:
    """Find existing leads with a lead event or a new attempt in a single scan, and add `has_new_attempts`."""
    attempted_ids = new_attempts.select("lead_id", lit(True).alias("is_attempt"))
    referenced_ids = attempted_ids.union(lead_events.select("lead_id", lit(False)))
    affected_ids = referenced_ids.groupBy("lead_id").agg(
        bool_or("is_attempt").alias("has_new_attempts")
    )
    return materialize(
        broadcast_or_salted_join(
            leads, affected_ids, batch_size, ["lead_id"], ["lead_id"]
        )
    )


def _recompute_duplicate_flags(
    leads: DataFrame, changed_leads: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the changed leads with contact flags, and duplicate flag updates for the existing leads they affect.

    Only a person's earliest existing lead can change, because the rest are already flagged as duplicates and repeats.
    """

    def join_by_phone(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return broadcast_or_salted_join(
            df, lookup, batch_size, ["phone_e164"], ["lead_id"], how
        )

    same_phone_leads = join_by_phone(
        leads, changed_leads.select("phone_e164").distinct(), "left_semi"
    )
    same_phone_leads = materialize(
        same_phone_leads.select("phone_e164", "lead_id", "received_at", "is_new")
    )
    person_stats = materialize(
        same_phone_leads.groupBy("phone_e164").agg(
            count("*").alias("leads_for_person"),
            F.min("received_at").alias("first_seen"),
            when(
                bool_or("is_new"), F.min(when(~col("is_new"), col("received_at")))
            ).alias("former_first"),
        )
    )
    flagged_leads = join_by_phone(changed_leads, person_stats, "left").withColumns(
        duplicate_flags()
    )
    duplicate_leads = join_by_phone(
        same_phone_leads, person_stats.dropna(subset=["former_first"]), "inner"
    )
    new_flags = struct(*alias_all(duplicate_flags())).alias("new")
    return (
        flagged_leads.withColumn("flag_unusable_contact", has_unusable_contact()),
        materialize(
            duplicate_leads.where(col("received_at") == col("former_first")).select(
                "lead_id", new_flags
            )
        ),
    )


def _apply_duplicate_flags(
    ledger: DataFrame, flag_updates: DataFrame, update_count: int
) -> DataFrame:
    """Apply duplicate flag updates to stored ledger rows, then recompute their advice and CRM status."""
    pending_action = when(
        col("next_action_due_at").isNotNull(), col("next_expected_action")
    )
    return (
        broadcast_or_salted_join(
            ledger, flag_updates, update_count, ["lead_id"], ["lead_id"], "left"
        )
        .withColumns(
            {name: coalesce(col("new")[name], name) for name in duplicate_flags()}
        )
        .withColumn("pending_action", pending_action)
        .transform(with_advice)
        .transform(with_crm_status)
        .select(*LEDGER_COLUMNS)
    )
