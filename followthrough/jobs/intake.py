"""Idempotent ingestion of partner deliveries, with no silent data loss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from followthrough.operators import deliveries as delivery
from followthrough.operators.reconciliation import COMPLETE_BATCH, reconcile_batches
from followthrough.operators.validation import is_clean
from followthrough.sources.schemas import LEADS
from followthrough.sources.store import Release, Store

ACCEPTED_DELIVERIES = "accepted_deliveries"
QUARANTINED_DELIVERIES = "parked_deliveries"
BATCH_RECONCILIATION = "batch_reconciliation"
BATCH_ALERTS = "batch_alerts"


def read_validation_results(release: Release) -> DataFrame:
    """Return every ingested delivery with its `accepted` flag and any quarantine reasons."""
    id_cols = ["delivery_id", "source", "lead_id", "ingested_at"]
    quarantined = release.read(QUARANTINED_DELIVERIES).select(
        *id_cols, lit(False).alias("accepted"), "reasons"
    )
    return quarantined.union(
        release.read(ACCEPTED_DELIVERIES).select(*id_cols, lit(True), array())
    )


def ingest_deliveries(deliveries: DataFrame, store: Store) -> DataFrame:
    """Validate new deliveries, appending valid ones as typed rows and quarantining the rest raw with reasons."""
    with store.release() as draft:
        if ACCEPTED_DELIVERIES in draft:
            deliveries = deliveries.join(
                read_validation_results(draft), "delivery_id", "left_anti"
            )
        validated = delivery.validate_deliveries(deliveries)
        draft.append(ACCEPTED_DELIVERIES, delivery.select_accepted(validated))
        draft.append(QUARANTINED_DELIVERIES, delivery.select_quarantined(validated))
    return read_validation_results(store.current)


def replay_quarantined(
    store: Store, repairs: delivery.Repairs = delivery.STANDARD_REPAIRS
) -> DataFrame:
    """Repair quarantined deliveries, accept those that now pass validation, and return the result for each.

    The rest stay quarantined with their original values and remaining errors. Both tables are updated
    atomically in one release, so a delivery is always in exactly one of them.
    """
    with store.release() as draft:
        revalidated = delivery.repair_and_revalidate(
            draft.read(QUARANTINED_DELIVERIES), repairs
        )
        draft.append(
            ACCEPTED_DELIVERIES, delivery.select_accepted(revalidated).drop("delivered")
        )
        draft.replace(
            QUARANTINED_DELIVERIES,
            delivery.undo_repairs(delivery.select_quarantined(revalidated)),
        )
    return revalidated.select(
        "delivery_id", *repairs, is_clean().alias("released"), "reasons"
    )


def upsert_leads(
    seed_leads: DataFrame, deliveries: DataFrame, store: Store
) -> DataFrame:
    """Ingest deliveries, upsert those accepted since the last merge into the lead table, and return the table.

    Every run also inserts any `seed_leads` missing from the table.
    """
    ingest_deliveries(deliveries, store)
    source = delivery.with_provenance(seed_leads)
    with store.release() as draft:
        leads = delivery.with_missing_leads(
            draft.read(LEADS.name, if_absent=source.schema), source
        )
        unmerged = draft.read_since(
            ACCEPTED_DELIVERIES, draft.notes.get("merged_through", 0)
        )
        draft.notes["merged_through"] = draft.number
        return draft.replace(LEADS.name, delivery.merge_deliveries(leads, unmerged))


def audit_batches(
    manifests: DataFrame, hops: DataFrame, deliveries: DataFrame, store: Store
) -> DataFrame:
    """Publish and return the reconciliation result for each batch, and publish alerts for incomplete batches."""
    with store.release() as draft:
        batches = draft.replace(
            BATCH_RECONCILIATION, reconcile_batches(manifests, hops, deliveries)
        )
        draft.replace(BATCH_ALERTS, batches.where(col("verdict") != COMPLETE_BATCH))
    return batches
