"""Publish sets of Parquet tables atomically, so readers never see a run's partial output.

A run writes each table to a new folder, then commits a small manifest to `_releases` that lists the
active folders. Nothing is overwritten or deleted. A run that fails midway leaves the previous
release intact, and a job can read a table while writing its next version.

    <root>/outreach_ledger/00000002-5f3a9c1e/part-....parquet
    <root>/_releases/00000002.json

A store supports one writer at a time. If two write concurrently, the second to commit fails.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from followthrough.sources.folders import Folder
from followthrough.sources.literals import create_literal_table

# After this many appends to a table, their small folders are compacted into one.
APPENDS_PER_FOLDER = 64
# A table whose rows can cancel out through `condense` is fully rewritten once it has this many compacted folders.
MERGES_PER_SNAPSHOT = 8
# Keep pages small, because a point lookup in a sorted table reads a whole page per key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


class Release:
    """A consistent snapshot of the published tables, with job metadata (`notes`) for the next run."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        tables: dict,
        notes: dict[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self.tables[name]["folders"]
        ]

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table. If it is missing and `if_absent` provides a schema, return an empty DataFrame."""
        if name in self:
            return self._scan(name, self.folders(name))
        if if_absent is None:
            raise KeyError(f"no table {name!r} is published in {self.root}")
        return create_literal_table(self.spark, if_absent)

    def read_since(self, name: str, number: int) -> DataFrame:
        """Read the rows written after release `number`, including any older rows rewritten by compaction."""
        new_paths = [
            path
            for path in self.folders(name)
            if int(path.rpartition("/")[2].partition("-")[0]) > number
        ]
        return (
            self._scan(name, new_paths)
            if new_paths
            else create_literal_table(self.spark, self._schema(name))
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = self._schema(name)
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .select(*map(_quote_identifier, schema.names))
        )

    def register_views(self, *names: str, database: str | None = None) -> None:
        """Register tables as temporary views, or as catalog views if `database` is given."""
        for name in names:
            if database is None:
                self.read(name).createOrReplaceTempView(name)
            else:
                query = " UNION ALL ".join(
                    f"SELECT * FROM parquet.{_quote_identifier(path)}"
                    for path in self.folders(name)
                )
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
                )


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until commit."""

    def replace(
        self, name: str, rows: DataFrame, sort_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents and read the written rows back. `sort_by` clusters the data for lookups."""
        return self._write(
            name,
            _repartition_by_key_range(rows, sort_by),
            beside=[],
            appends=0,
            sort_by=sort_by,
        )

    def replace_partitioned(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        unlisted: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents, partitioning the output by `partition_by`.

        The partition column and the `unlisted` columns are returned but omitted from the published schema.
        """
        written_df = self._write(
            name, rows, beside=[], appends=0, partition_by=partition_by
        )
        self.tables[name]["schema"] = rows.drop(
            partition_by, *unlisted
        ).schema.jsonValue()
        return written_df

    def append(
        self,
        name: str,
        rows: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Append rows to the table and read the written rows back.

        If given, `condense` is applied to earlier appends when they are compacted into one folder.
        """
        if name not in self:
            return self._write(name, rows, beside=[], appends=1, sort_by=sort_by)
        folders = self.tables[name]["folders"]
        num_to_compact = self.tables[name]["appends"]
        if num_to_compact >= APPENDS_PER_FOLDER:
            if condense and len(folders) - num_to_compact >= MERGES_PER_SNAPSHOT:
                num_to_compact = len(folders)
            compacted_df = self._scan(name, self.folders(name)[-num_to_compact:])
            compacted_df = _repartition_by_key_range(
                condense(compacted_df) if condense else compacted_df, sort_by
            )
            self._write(
                name,
                compacted_df,
                beside=folders[:-num_to_compact],
                appends=0,
                sort_by=sort_by,
            )
        metadata = self.tables[name]
        return self._write(
            name,
            rows,
            beside=metadata["folders"],
            appends=metadata["appends"] + 1,
            sort_by=sort_by,
        )

    def revert(self, release: Release) -> None:
        """Roll the draft's tables back to an earlier release. Existing DataFrames remain readable."""
        self.tables = deepcopy(release.tables)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        beside: list[str],
        appends: int,
        sort_by: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        folder = f"{self.number:08d}-{uuid.uuid4().hex[:8]}"
        writer = (
            rows.sortWithinPartitions(sort_by).write.options(**_SMALL_PAGE_OPTIONS)
            if sort_by
            else rows.write
        )
        writer.parquet(f"{self.root}/{name}/{folder}", partitionBy=partition_by)
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "folders": [*beside, folder],
            "appends": appends,
        }
        return self._scan(name, self.folders(name)[-1:])


class Store:
    """A versioned table store. `current` is the latest release as of this instance's creation or last commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root).path
        self._releases = Folder(spark, f"{self.root}/_releases")
        self.current = Release(spark, self.root, number=0, tables={}, notes={})
        if latest_manifest := self._releases.last_name("*.json"):
            self.current = Release(
                spark,
                self.root,
                **json.loads(self._releases.read_text(latest_manifest)),
            )

    def read(self, name: str) -> DataFrame:
        """Read a table from the current release."""
        return self.current.read(name)

    @contextmanager
    def release(self) -> Iterator[Draft]:
        """Yield a draft based on the current release, and commit it if the block exits without an error."""
        base = self.current
        draft = Draft(
            self.spark,
            self.root,
            base.number + 1,
            deepcopy(base.tables),
            deepcopy(base.notes),
        )
        yield draft
        manifest = {
            "number": draft.number,
            "tables": draft.tables,
            "notes": draft.notes,
        }
        self._releases.add_text(f"{draft.number:08d}.json", json.dumps(manifest))
        self.current = Release(self.spark, self.root, **manifest)

    def superseded_folders(self) -> list[str]:
        """List folders the current release doesn't reference, for a retention job to delete between runs."""
        active_paths = {
            path for name in self.current.tables for path in self.current.folders(name)
        }
        tables = (
            Folder(self.spark, f"{self.root}/{name}") for name in self.current.tables
        )
        return sorted(
            {f"{table.path}/{folder}" for table in tables for folder in table.names()}
            - active_paths
        )


def compute_checksum(rows: DataFrame, column: str = "*", *further: Column) -> list:
    """Return the row count and an XOR of the hashes of `column`, for change detection in a release's `notes`.

    Any `further` aggregates are computed in the same pass and appended to the result.
    """
    return list(rows.agg(count("*"), bit_xor(xxhash64(column)), *further).first())


def _repartition_by_key_range(rows: DataFrame, key: str | None) -> DataFrame:
    """Range-partition by `key`, if given. A row hash acts as a salt so a hot key can span multiple partitions."""
    return rows.repartitionByRange(key, xxhash64(*rows.columns)) if key else rows


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
