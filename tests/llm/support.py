"""Helpers for running the corpus queries' reference SQL and capturing the query plans of intermediate writes."""

from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow
from pyspark.sql import DataFrameWriter

from followthrough.llm.tables import SCHEMAS
from tests.support import get_executed_plan


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pyarrow.table(connection.sql(sql))


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def assert_native(*plans):
    for plan in plans:
        assert not any(
            node in plan
            for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
        ), plan
