"""Queries over CSV extracts that have not been loaded yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from followthrough.jobs import loading
from followthrough.operators import validation
from followthrough.operators.people import with_phone_key
from followthrough.plans.outputs import open_store
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.schemas import ATTEMPTS, LEADS
from followthrough.sources.tables import Tables


def load_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    multiline: bool = False,
    time_formats: Sequence[str] = loading.EXPORTED_TIME_FORMATS,
    sort_by_lead: bool = False,
) -> DataFrame:
    """Replace both tables with the folder's `leads.csv` and `outreach_log.csv`, unless any row is bad."""
    return loading.refresh_tables(
        data_dir, open_store(spark, output_dir), multiline, time_formats, sort_by_lead
    )


def load_extracts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load each subfolder's CSV files atomically, and report the file, line and reasons for every failure."""
    tables = Tables(spark, data_dir)
    return loading.load_valid_extracts(
        tables.lead_lines, tables.attempt_lines, open_store(spark, output_dir)
    )


def read_lead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lead files into typed rows with a phone key, including invalid lines."""
    return with_phone_key(
        validation.parse_lines(Tables(spark, data_dir).lead_lines, LEADS)
    )


def read_attempt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the outreach log files into typed rows, including invalid lines."""
    return validation.parse_lines(Tables(spark, data_dir).attempt_lines, ATTEMPTS)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected columns to detect schema drift a positional load would miss."""
    tables = Tables(spark, data_dir)
    return validation.union_table_results(
        validation.compare_headers(tables.lead_lines, LEADS),
        validation.compare_headers(tables.attempt_lines, ATTEMPTS),
    )


def extract_violations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish all format, type, null, domain and key constraint violations, by file and line."""
    tables = Tables(spark, data_dir)
    return loading.report_violations(
        tables.lead_lines, tables.attempt_lines, open_store(spark, output_dir)
    )


def strict_extract_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load only the files with no invalid lines, and report the result for every file."""
    tables = Tables(spark, data_dir)
    return loading.load_valid_files(
        tables.lead_lines, tables.attempt_lines, open_store(spark, output_dir)
    )


def extract_to_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Quarantine invalid lines, load the valid ones and build the partner scorecard from their ledger."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, output_dir)
    return loading.load_valid_lines(
        tables.lead_lines, tables.attempt_lines, tables.zip_timezones, store, policy
    )
