"""Queries that track lead loss between the partner and the dialer, and build action feeds from the ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from followthrough.jobs import intake
from followthrough.jobs.writeback import write_back_statuses
from followthrough.operators import deliveries, reconciliation
from followthrough.operators.actions import gate_actions
from followthrough.operators.deliveries import STANDARD_REPAIRS, Repairs
from followthrough.plans.outputs import open_store
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.tables import Tables


def manifest_reconciliation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each batch manifest against the records received, and publish mismatches as alerts."""
    tables = Tables(spark, data_dir)
    return intake.audit_batches(
        tables.manifests, tables.hops, tables.deliveries, open_store(spark, output_dir)
    )


def delivery_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid deliveries as typed records and quarantine the rest with all their validation errors."""
    return intake.ingest_deliveries(
        Tables(spark, data_dir).deliveries, open_store(spark, output_dir)
    )


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    repairs: Repairs = STANDARD_REPAIRS
) -> DataFrame:
    """Refresh the quarantine, apply repairs to its records and release those that then pass validation."""
    store = open_store(spark, output_dir)
    intake.ingest_deliveries(Tables(spark, data_dir).deliveries, store)
    return intake.replay_quarantined(store, repairs)


def dead_letter_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined deliveries per partner and validation error, with the age of the oldest unresolved one."""
    return deliveries.summarize_dead_letters(Tables(spark, data_dir).deliveries)


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried deliveries to one row per partner record. People are not deduplicated across partners."""
    return deliveries.deduplicate_deliveries(Tables(spark, data_dir).deliveries)


def delivery_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid deliveries into a stored copy of the lead table, inserting new leads and applying corrections."""
    tables = Tables(spark, data_dir)
    return intake.upsert_leads(
        tables.leads, tables.deliveries, open_store(spark, output_dir)
    )


def hop_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partner's sent, ingested, routed and attempted leads, with the drop-off at every hop."""
    tables = Tables(spark, data_dir)
    return reconciliation.reconcile_hops(
        tables.leads, tables.attempts, tables.manifests, tables.hops
    )


def hop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each partner's latency into delivery, routing and dialing, to locate the bottleneck."""
    tables = Tables(spark, data_dir)
    return reconciliation.measure_hop_latency(
        tables.leads, tables.attempts, tables.hops
    )


def untouched_lead_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each uncontacted lead as never queued, skipped, unassigned, or routed but never dialed."""
    tables = Tables(spark, data_dir)
    return reconciliation.explain_untouched(tables.leads, tables.attempts, tables.hops)


def backlog_age(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report each partner's backlog size and the age of its oldest lead, which throughput metrics do not show."""
    tables = Tables(spark, data_dir)
    return reconciliation.measure_backlog(tables.leads, tables.attempts, policy, as_of)


def routing_queue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the routing queue's hourly depth and oldest message, to distinguish consumer lag from message loss."""
    return reconciliation.replay_queue(Tables(spark, data_dir).hops)


def gated_actions(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Schedule each pending action within the lead's local calling hours, or suppress it with a reason."""
    tables = Tables(spark, data_dir)
    return gate_actions(tables.leads, tables.attempts, tables.zip_timezones, policy)


def crm_status_writeback(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Publish the feed of CRM status corrections and apply it to a stored copy of the lead table."""
    tables = Tables(spark, data_dir)
    return write_back_statuses(
        tables.leads, tables.attempts, open_store(spark, output_dir), policy
    )
