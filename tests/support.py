"""Test helpers for writing synthetic tables and comparing results."""

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from followthrough.plans.catalog import discover_queries, build_sql_statement
from followthrough.sources import schemas
from followthrough.sources.folders import Folder

SCHEMAS = {
    "leads": schemas.LEADS.schema,
    "outreach_attempts": schemas.ATTEMPTS.schema,
    "lead_csv_lines": schemas.CSV_LINES,
    "attempt_csv_lines": schemas.CSV_LINES,
    "lead_deliveries": schemas.DELIVERIES,
    "batch_manifests": schemas.MANIFESTS,
    "routing_hops": schemas.ROUTING_HOPS,
    "lead_events": schemas.EVENTS,
    "zip_timezones": schemas.ZIP_TIMEZONES,
    "policy_scenarios": schemas.POLICY_SCENARIOS,
    "kpi_targets": schemas.KPI_TARGETS,
    "partner_prices": schemas.PARTNER_PRICES,
}


def at(text):
    return datetime.fromisoformat(text)


def may_timestamp(day_and_time):
    return at(f"2026-05-{day_and_time}")


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [
        row if isinstance(row, dict) else dict(zip(row_type.names, row, strict=True))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(row_type))


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema),
        schema if isinstance(schema, str) else schema.toNullable(),
    )


def write_tables(folder, tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pyarrow.parquet.write_table(
            make_arrow_table(rows, SCHEMAS[name]), f"{folder}/{name}.parquet"
        )
    return str(folder)


def collect_dicts(result):
    """Collect a Spark DataFrame or Arrow table as a list of dicts."""
    return (
        result if isinstance(result, pyarrow.Table) else result.toArrow()
    ).to_pylist()


def values(result, columns):
    return sorted(
        tuple(row.values()) for row in collect_dicts(result.select(columns.split()))
    )


def run_examples(spark, data_dir, examples):
    """Run (query, settings, columns, expected rows) examples concurrently and return their futures by title."""
    queries = discover_queries()

    def run_example(name, settings, columns, _):
        return values(queries[name](spark, data_dir, **settings), columns)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            title: pool.submit(run_example, *example)
            for title, example in examples.items()
        }


def index_by_key(result, key):
    rows = collect_dicts(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pyarrow.table(connection.sql(sql))


def run_reference_sql(data_dir, name):
    return run_sql(data_dir, build_sql_statement(name))


def assert_same_rows(actual, expected):
    """Assert that both results have the same column order and the same rows, ignoring row order."""

    def sort_rows(result):
        rows = result if isinstance(result, list) else collect_dicts(result)
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row.values() if not isinstance(value, float)]
            ),
        )

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written in the block, including temporary tables."""
    original_init = DataFrameWriter.__init__
    plans = []

    def record_plan_and_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan_and_init):
        yield plans


def sum_scan_metric(df, metric):
    """Run a query and sum a metric, such as "numFiles", over its file scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if scan.metrics().contains("numFiles")
    )


@contextmanager
def stopped_before_publishing(after=0):
    """Allow `after` releases to publish, then fail the job with its tables written but not published."""
    original_publish = Folder.add_text
    call_counter = itertools.count()

    def publish_or_fail(*args):
        if next(call_counter) >= after:
            raise OSError("stopped on purpose")
        original_publish(*args)

    with mock.patch.object(Folder, "add_text", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
