"""Readers for the input tables in a data folder."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from followthrough.sources import schemas
from followthrough.sources.csv_files import read_lines
from followthrough.sources.folders import Folder
from followthrough.sources.literals import create_literal_table
from followthrough.sources.store import Store

# Default time zones for zips outside Central time, used when the data folder has no zip lookup table.
STARTER_ZIP_ZONES = (
    ("28269", "America/New_York"),
    ("30318", "America/New_York"),
    ("32801", "America/New_York"),
    ("43215", "America/New_York"),
    ("85032", "America/Phoenix"),
    ("89108", "America/Los_Angeles"),
)


class Tables:
    """Reads each table from the folder's current release, falling back to `<name>.parquet`.

    Each table's files are listed once, so all queries using one instance see the same rows. Callers that don't need
    leads or attempts after a given time can pass `until` to prune later month partitions of a loaded store.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, until: datetime = datetime.max
    ) -> None:
        self._spark = spark
        self._last_month = 100 * until.year + until.month
        self._folder = Folder(spark, data_dir)
        self._published = Store(spark, data_dir).current

    def _has(self, name: str) -> bool:
        return name in self._published or self._folder.has(f"{name}.parquet")

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        paths = (
            self._published.folders(name)
            if name in self._published
            else [f"{self._folder.path}/{name}.parquet"]
        )
        df = self._spark.read.schema(schema).parquet(*paths)
        if schemas.STORED_MONTH in df.columns:
            return df.where(col(schemas.STORED_MONTH) <= self._last_month).drop(
                schemas.STORED_MONTH
            )
        return df

    def _lines(self, name: str, spec: schemas.TableSpec) -> DataFrame:
        if self._has(name):
            return self._read(name, schemas.CSV_LINES)
        return read_lines(self._spark, self._folder.path, spec.file_name)

    @cached_property
    def leads(self) -> DataFrame:
        """One row per lead, as delivered."""
        return self._read(schemas.LEADS.name, schemas.LEADS.schema)

    @cached_property
    def attempts(self) -> DataFrame:
        """The outreach log: one row per call or text."""
        return self._read(schemas.ATTEMPTS.name, schemas.ATTEMPTS.schema)

    @cached_property
    def lead_lines(self) -> DataFrame:
        """Raw lead CSV lines, from the staging table if it exists, otherwise from the files."""
        return self._lines("lead_csv_lines", schemas.LEADS)

    @cached_property
    def attempt_lines(self) -> DataFrame:
        """Raw outreach log CSV lines, from the staging table if it exists, otherwise from the files."""
        return self._lines("attempt_csv_lines", schemas.ATTEMPTS)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Unvalidated partner records, one row per delivery."""
        return self._read("lead_deliveries", schemas.DELIVERIES)

    @cached_property
    def manifests(self) -> DataFrame:
        """Partner-reported batch manifests, one row per batch notification."""
        return self._read("batch_manifests", schemas.MANIFESTS)

    @cached_property
    def hops(self) -> DataFrame:
        """The routing log, one row each time a lead passes through the router's queue."""
        return self._read("routing_hops", schemas.ROUTING_HOPS)

    @cached_property
    def events(self) -> DataFrame:
        """The archived live feed, one row per event delivery."""
        return self._read("lead_events", schemas.EVENTS)

    @cached_property
    def scenarios(self) -> DataFrame:
        """Alternative policy settings to compare."""
        return self._read("policy_scenarios", schemas.POLICY_SCENARIOS)

    @cached_property
    def zip_timezones(self) -> DataFrame:
        """The zip-to-time-zone lookup table, defaulting to `STARTER_ZIP_ZONES`."""
        if self._has("zip_timezones"):
            return self._read("zip_timezones", schemas.ZIP_TIMEZONES)
        return create_literal_table(
            self._spark, schemas.ZIP_TIMEZONES, STARTER_ZIP_ZONES
        )

    @cached_property
    def targets(self) -> DataFrame:
        """KPI targets. Empty if the table does not exist."""
        if self._has("kpi_targets"):
            return self._read("kpi_targets", schemas.KPI_TARGETS)
        return create_literal_table(self._spark, schemas.KPI_TARGETS)

    @cached_property
    def prices(self) -> DataFrame:
        """Lead cost and revenue by partner. Empty if the table does not exist."""
        if self._has("partner_prices"):
            return self._read("partner_prices", schemas.PARTNER_PRICES)
        return create_literal_table(self._spark, schemas.PARTNER_PRICES)
