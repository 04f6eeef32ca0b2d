"""Incrementally deduplicate lines across documents using sorted runs of line hashes.

A run is a bucketed, sorted Parquet table that maps each hash to the document that owns it. Each batch is filtered
against every run with a sort-merge anti join, which avoids shuffling the runs, and the remaining hashes are written as
a new run. When a level reaches `fanout` runs, they are compacted into one run at the next level, so the number of
joins per batch grows only logarithmically.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
)

from followthrough.llm.text import WHITESPACE, ascii_lower, document_key, let, lines
from followthrough.session import get_shuffle_partitions
from followthrough.sources.folders import Folder
from followthrough.sources.scratch import materialize, create_scratch_folder

MIN_KEY_LENGTH = 10
_RUN_SCHEMA = "hash binary, owner bigint"
_RUN_NAME_PATTERN = re.compile(r"run-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-[0-9a-f]+")


class Run(NamedTuple):
    """Metadata for a sorted run of the keys added by batches `first` through `last`."""

    first: int
    last: int
    level: int
    buckets: int
    path: str


class LineDedupIndex:
    """An index of all line keys seen so far, persisted in a folder so that a later application can resume from it.

    A line's key is its trimmed, ASCII-lowercased text. Lines with keys shorter than `min_length` characters are never
    removed. The index is append-only, so an interrupted batch can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int,
        fanout: int = 3,
        min_length: int = MIN_KEY_LENGTH,
    ) -> None:
        if fanout < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._buckets = buckets
        self._fanout = fanout
        self._min_length = min_length

    def add_batch(self, batch_id: int, documents: DataFrame) -> DataFrame:
        """Index a batch and return each row's `doc_id`, `n_lines`, `n_dropped` and deduplicated `text`.

        A key is owned by the lowest `doc_id` in the first batch that contains it. The owner keeps all its lines with
        that key, and they are removed from every other document. Rows that share an id count as one document, but each
        produces an output row. Null ids sort last, a null or empty text counts as one empty line, and other columns
        are ignored. Batch ids start at 0, and a batch may be empty.
        """
        return remove_lines(documents, self.claim(batch_id, documents))

    def claim(self, batch_id: int, documents: DataFrame) -> DataFrame:
        """Add the batch's run and return each `document` and `line` number whose key is owned by another document."""
        line_keys = materialize(self._keyed_lines(documents))
        existing_runs = (
            run for run in self._finished() if run.first == run.last == batch_id
        )
        owners = self._read(
            next(existing_runs, None) or self._add_run(batch_id, line_keys)
        )
        is_owner = (line_keys["hash"] == owners["hash"]) & line_keys[
            "document.doc_id"
        ].eqNullSafe(owners["owner"])
        return line_keys.join(owners, is_owner, "left_anti").select("document", "line")

    def live_runs(self) -> list[Run]:
        """Return the runs not superseded by compaction, oldest first. Superseded runs are used only for retries."""
        live: list[Run] = []
        for run in sorted(self._finished(), key=lambda run: (run.first, -run.last)):
            if not live or run.first > live[-1].last:
                live.append(run)
        return live

    def compact(self) -> None:
        """Merge the newest `fanout` runs into the next level, repeating while they fill a level."""
        while (
            len(runs := self.live_runs()[-self._fanout :]) == self._fanout
            and runs[0].level == runs[-1].level
        ):
            merged = self._spark.read.schema(_RUN_SCHEMA).parquet(
                *(run.path for run in runs)
            )
            self._write(
                merged.repartition(self._buckets, "hash"),
                runs[0].first,
                runs[-1].last,
                runs[0].level + 1,
            )

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose `hash` is not in any run, partitioned to match the run buckets."""
        keys = keys.repartition(self._buckets, "hash")
        for run in self.live_runs():
            keys = keys.join(self._read(run).hint("merge"), "hash", "left_anti")
        return keys

    def _keyed_lines(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(document_key().alias("document"), "text")
        exploded = texts.select(
            "document", posexplode(lines("text")).alias("line", "content")
        )
        trimmed = btrim("content", lit(WHITESPACE))
        eligible_lines = exploded.where(length(trimmed) >= self._min_length)
        return eligible_lines.select(
            "document", "line", unhex(md5(ascii_lower(trimmed))).alias("hash")
        )

    def _add_run(self, batch_id: int, line_keys: DataFrame) -> Run:
        expected_id = max((run.last + 1 for run in self._finished()), default=0)
        if batch_id != expected_id:
            raise ValueError(
                f"the next batch of {self._folder.path} is {expected_id}, not {batch_id}"
            )
        self.compact()
        candidate_owners = line_keys.groupBy("hash").agg(
            F.min("document.doc_id").alias("owner")
        )
        return self._write(self.unseen(candidate_owners), batch_id, batch_id, level=0)

    def _finished(self) -> list[Run]:
        matches = filter(None, map(_RUN_NAME_PATTERN.fullmatch, self._folder.names()))
        committed = (
            match for match in matches if self._folder.has(f"{match[0]}/_SUCCESS")
        )
        return [
            Run(*map(int, match.groups()), f"{self._folder.path}/{match[0]}")
            for match in committed
        ]

    def _write(self, keys: DataFrame, first: int, last: int, level: int) -> Run:
        """Write a run. Bucketing requires a catalog table; it is external, so dropping it keeps the files."""
        run_id = uuid.uuid4().hex
        path = f"{self._folder.path}/run-{first:06}-{last:06}-level-{level}-buckets-{self._buckets}-{run_id}"
        writer = (
            keys.write.format("parquet").bucketBy(self._buckets, "hash").sortBy("hash")
        )
        writer.saveAsTable(f"line_run_{run_id}", path=path)
        self._spark.sql(f"DROP TABLE line_run_{run_id}")
        return Run(first, last, level, self._buckets, path)

    def _read(self, run: Run) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        location = re.sub(r"(['\\])", r"\\\1", run.path)
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def remove_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Rewrite the documents without the duplicate lines returned by `LineDedupIndex.claim`."""
    texts = documents.select("doc_id", document_key().alias("document"), "text")
    lines_to_drop = duplicates.groupBy("document").agg(
        collect_set("line").alias("gone")
    )
    drop_indices = coalesce("gone", array().cast("array<int>"))
    rewritten = let(
        lines("text"), lambda all_lines: _drop_lines(all_lines, drop_indices)
    ).alias("rewritten")
    return (
        texts.join(lines_to_drop, "document", "left")
        .select("doc_id", rewritten)
        .select("doc_id", "rewritten.*")
    )


def _drop_lines(all_lines: Column, drop_indices: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), size(all_lines) - 1), drop_indices)
    return struct(
        size(all_lines).cast("long").alias("n_lines"),
        size(drop_indices).cast("long").alias("n_dropped"),
        array_join(transform(keep_indices, lambda index: all_lines[index]), "\n").alias(
            "text"
        ),
    )


def dedupe_lines(
    documents: DataFrame,
    batches: int = 4,
    fanout: int = 3,
    min_length: int = MIN_KEY_LENGTH,
    folder: str | None = None,
) -> DataFrame:
    """Deduplicate lines across a whole table, keeping each key in the document with the lowest `doc_id`.

    Documents are added to a `LineDedupIndex` in ascending `doc_id` ranges. The output matches
    `LineDedupIndex.add_batch` and does not depend on the number of `batches`. Texts are rewritten once, after the last
    batch. Pass a new `folder` to persist the index for later batches.
    """
    spark = documents.sparkSession
    doc_id = col("doc_id")
    index = LineDedupIndex(
        spark,
        folder or create_scratch_folder(spark).path,
        get_shuffle_partitions(documents),
        fanout,
        min_length,
    )
    if index.live_runs():
        raise ValueError(
            f"{folder} already holds runs; add to them with LineRuns.add_batch"
        )
    quantiles = [batch_id / batches for batch_id in range(batches)]
    boundaries = sorted(
        set(documents.agg(percentile_approx(doc_id, quantiles)).first()[0] or [])
    )[1:]

    duplicates, remaining = [], documents
    for boundary in boundaries:
        duplicates.append(
            index.claim(len(duplicates), remaining.where(doc_id < boundary))
        )
        remaining = documents.where((doc_id >= boundary) | doc_id.isNull())
    return remove_lines(
        documents,
        reduce(DataFrame.union, duplicates, index.claim(len(duplicates), remaining)),
    )
