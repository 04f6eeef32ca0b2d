"""Explicit schemas for all inputs, and constraints for the two core tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from followthrough.vocabulary import CHANNELS, LEAD_TYPES


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, with columns in file order, and its row-level constraints.

    Non-nullable columns are required. The first column is the primary key.
    """

    name: str
    file_name: str
    schema: StructType
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The primary key."""
        return self.columns[0]

    @property
    def time_column(self) -> str:
        """The name of the first timestamp column."""
        return next(
            column.name
            for column in self.schema
            if column.dataType == TimestampNTZType()
        )


LEADS = TableSpec(
    name="leads",
    file_name="leads.csv",
    schema=StructType(
        [
            StructField("lead_id", StringType(), nullable=False),
            StructField("source", StringType(), nullable=False),
            StructField("received_at", TimestampNTZType(), nullable=False),
            StructField("first_name", StringType(), nullable=False),
            StructField("last_name", StringType(), nullable=False),
            StructField("phone", StringType(), nullable=False),
            StructField("email", StringType()),
            StructField("consent_sms", BooleanType()),
            StructField("consent_call", BooleanType(), nullable=False),
            StructField("property_zip", StringType(), nullable=False),
            StructField("lead_type", StringType(), nullable=False),
            StructField("status", StringType(), nullable=False),
        ]
    ),
    allowed_values={"lead_type": LEAD_TYPES},
    max_lengths={"property_zip": 5},
)

ATTEMPTS = TableSpec(
    name="outreach_attempts",
    file_name="outreach_log.csv",
    schema=StructType(
        [
            StructField("attempt_id", StringType(), nullable=False),
            StructField("lead_id", StringType(), nullable=False),
            StructField("channel", StringType(), nullable=False),
            StructField("attempted_at", TimestampNTZType(), nullable=False),
            StructField("status", StringType(), nullable=False),
            StructField("agent_id", StringType(), nullable=False),
        ]
    ),
    allowed_values={"channel": CHANNELS},
)

# Partition column for a full refresh of both tables, computed from the row's date as year * 100 + month (yyyyMM).
STORED_MONTH = "month"

CSV_LINES = "file_name string, line_no bigint, line_text string"

DELIVERIES = (
    "delivery_id bigint, partner_lead_id string, batch_id bigint, ingested_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in LEADS.columns)
)

MANIFESTS = (
    "batch_id bigint, source string, sent_at timestamp_ntz, expected_rows bigint"
)

ROUTING_HOPS = """
    lead_id string, batch_id bigint, ingested_at timestamp_ntz, routed_at timestamp_ntz,
    destination string, skip_reason string
"""

EVENTS = """
    event_id string, kind string, lead_id string, event_time timestamp_ntz, published_at timestamp_ntz,
    lead_info struct<
        source: string, first_name: string, last_name: string, phone: string, email: string,
        consent_sms: boolean, consent_call: boolean, property_zip: string, lead_type: string, status: string>,
    attempt_info struct<channel: string, status: string, agent_id: string, duration_seconds: int>
"""

ZIP_TIMEZONES = "property_zip string, time_zone string"

POLICY_SCENARIOS = """
    scenario string, sla_minutes int, touches_with_sms int, touches_without_sms int,
    log_time_zone string, allowed_from_hour int, allowed_until_hour int
"""

KPI_TARGETS = "metric string, target_value double"

PARTNER_PRICES = (
    "source string, cost_per_lead double, close_rate double, revenue_per_close double"
)
