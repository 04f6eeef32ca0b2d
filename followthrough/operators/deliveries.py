"""Validation, repair, deduplication and upsert of partner deliveries into the lead table."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from followthrough.functions.common import is_true
from followthrough.functions.wallclock import HOUR, elapsed
from followthrough.operators.people import with_phone_key
from followthrough.operators.skew import (
    take_first_n_per_group,
    fits_broadcast,
    salted_join,
)
from followthrough.operators.validation import (
    is_clean,
    parse_typed_columns,
    build_validation_errors,
)
from followthrough.sources.schemas import LEADS

# Sort key for delivery arrival order. The landing offset (delivery_id) only breaks timestamp ties.
ARRIVAL_ORDER = ("ingested_at", "delivery_id")
IDEMPOTENCY_KEY = ("source", "partner_lead_id")
PROVENANCE_TYPES = {
    "delivery_id": "bigint",
    "batch_id": "bigint",
    "ingested_at": "timestamp_ntz",
}
UNKNOWN_SOURCE = "(unknown)"

Repairs = Mapping[str, Callable[[Column], Column]]

# Repairs for two unambiguous formatting errors: lead types such as " Buyer", and ZIP+4 codes.
STANDARD_REPAIRS: Repairs = {
    "lead_type": lambda col: lower(trim(col)),
    "property_zip": lambda col: regexp_replace(col, r"\A(\d{5})-\d{4}\z", "$1"),
}


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add or refresh `reasons`, the sorted list of validation errors for each raw delivery."""
    return deliveries.withColumn("reasons", build_validation_errors(LEADS))


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation, with columns parsed to their schema types."""
    return (
        validated.where(is_clean())
        .withColumns(parse_typed_columns(LEADS))
        .drop("reasons")
    )


def select_quarantined(validated: DataFrame) -> DataFrame:
    """Return the deliveries that failed validation, with their raw values."""
    return validated.where(~is_clean())


def repair_and_revalidate(quarantined: DataFrame, repairs: Repairs) -> DataFrame:
    """Repair and revalidate quarantined deliveries, saving the original values in the `delivered` struct."""
    with_originals = quarantined.withColumn("delivered", struct(*repairs))
    return validate_deliveries(
        with_originals.withColumns(
            {name: repair(F.col(name)) for name, repair in repairs.items()}
        )
    )


def undo_repairs(revalidated: DataFrame) -> DataFrame:
    """Restore the original values of revalidated rows, keeping their updated `reasons`."""
    repaired_cols = revalidated.schema["delivered"].dataType.fieldNames()
    return revalidated.withColumns(
        {name: F.col("delivered")[name] for name in repaired_cols}
    ).drop("delivered")


def summarize_dead_letters(deliveries: DataFrame) -> DataFrame:
    """Count quarantined and unresolved deliveries per partner and error, with the age of the oldest unresolved one.

    A delivery is unresolved until a later valid delivery arrives with the same idempotency key.
    """
    validated = validate_deliveries(deliveries)
    latest_valid = (
        validated.where(is_clean())
        .groupBy(*IDEMPOTENCY_KEY)
        .agg(F.max("ingested_at").alias("mended_at"))
    )
    unresolved_since = when(
        ~is_true(F.col("mended_at") > F.col("ingested_at")), F.col("ingested_at")
    )
    as_of = deliveries.agg(F.max("ingested_at")).scalar()
    return (
        salted_join(validated, latest_valid, IDEMPOTENCY_KEY, ["delivery_id"], "left")
        .withColumn("reason", explode("reasons"))
        .fillna({"source": UNKNOWN_SOURCE})
        .groupBy("source", "reason")
        .agg(
            count("*").alias("parked"),
            count(unresolved_since).alias("unresolved"),
            F.min(unresolved_since).alias("oldest"),
        )
        .withColumn("oldest_age_hours", elapsed("oldest", as_of, HOUR))
        .drop("oldest")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery per idempotency key, with its copy count and latest ingestion time.

    Deliveries with an incomplete idempotency key cannot be identified as duplicates, so each one is kept.
    """
    has_incomplete_key = F.col("source").isNull() | F.col("partner_lead_id").isNull()
    records = deliveries.groupBy(
        *IDEMPOTENCY_KEY, when(has_incomplete_key, F.col("delivery_id")).alias("alone")
    ).agg(
        F.min(struct(*ARRIVAL_ORDER, "lead_id", "batch_id")).alias("first"),
        count("*").alias("copies"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return records.select(
        *(
            "first.delivery_id",
            *IDEMPOTENCY_KEY,
            "first.lead_id",
            "first.batch_id",
            "first.ingested_at",
        ),
        *("copies", "last_ingested_at"),
    )


def with_provenance(leads: DataFrame) -> DataFrame:
    """Conform leads to the merged table schema, filling missing provenance columns with nulls."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in PROVENANCE_TYPES.items()
        if name not in leads.columns
    }
    return (
        with_phone_key(leads)
        .withColumns(missing)
        .select(*LEADS.columns, "phone_e164", *PROVENANCE_TYPES)
    )


def with_missing_leads(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return `target`, a stored copy of the lead table, plus any `source` leads missing from it."""
    return target.unionByName(source.join(target, "lead_id", "left_anti"))


def merge_deliveries(target: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert the latest accepted delivery for each lead into the lead table.

    A delivery never overwrites a row written by a later one, so the merge is idempotent and independent of
    batching and order.
    """

    def select_versions(leads: DataFrame) -> DataFrame:
        delivered = leads.dropna(subset=["delivery_id"])
        return delivered.select(
            F.col("lead_id").alias("rival_id"), version.alias("rival_arrival")
        )

    version = struct(*ARRIVAL_ORDER)
    target = with_provenance(target)
    incoming = with_provenance(accepted)
    latest = take_first_n_per_group(
        incoming, ["lead_id"], [desc(name) for name in ARRIVAL_ORDER]
    ).drop("nth")
    same_lead = F.col("lead_id") == F.col("rival_id")
    other_version = F.col("rival_arrival")
    incoming_versions = select_versions(latest)
    if fits_broadcast(incoming_versions, at_most=accepted.count()):
        incoming_versions = broadcast(incoming_versions)
    unchanged = target.join(
        incoming_versions, same_lead & (other_version > version), "left_anti"
    )
    upserts = latest.join(
        select_versions(target), same_lead & (other_version >= version), "left_anti"
    )
    return unchanged.union(upserts)
