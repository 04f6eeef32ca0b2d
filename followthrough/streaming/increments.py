"""Micro-batch processing that writes a stream to a `Store`, with exactly one release per micro-batch."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, to_date
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions.wallclock import timestamp_ntz_literal
from followthrough.operators.skew import fits_broadcast, broadcast_or_salted_join
from followthrough.sources.folders import Folder
from followthrough.sources.scratch import materialize_in, create_scratch_folder
from followthrough.sources.store import Draft, Release, Store
from followthrough.streaming.lookups import key_bounds

CHECKPOINT = "_checkpoint"
EVENT_DATE = "event_date"


def get_max_event_time(release: Release) -> Column:
    """Return the maximum event time that the job has seen, including heartbeats."""
    max_event_time = release.notes.get("clock")
    return timestamp_ntz_literal(
        max_event_time and datetime.fromisoformat(max_event_time)
    )


class MicroBatch:
    """A micro-batch and the context needed to process it.

    Attributes:
        rows: the micro-batch's input rows.
        draft: the uncommitted release that receives its output.
        keep: materializes a DataFrame until the end of the micro-batch.
        bounds: a memoized `key_bounds`.
    """

    def __init__(
        self,
        rows: DataFrame,
        draft: Draft,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.rows = rows
        self.draft = draft
        self.keep = materialize
        self.bounds = cache(key_bounds)
        event_time = (
            col("event_time")
            if "event_time" in rows.columns
            else timestamp_ntz_literal(None)
        )
        row_count, self._earliest, self._latest = rows.agg(
            count("*"), F.min(event_time), F.max(event_time)
        ).first()
        self._most_keys = 2 * row_count
        if self._latest:
            draft.notes["clock"] = max(
                self._latest.isoformat(), draft.notes.get("clock", "")
            )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join a DataFrame of any size to a narrow lookup table with at most two rows per micro-batch row.

        A typical micro-batch is small enough to broadcast, so stored tables are scanned but not shuffled.
        A large one, such as a backfill, uses a shuffle join with its hot keys salted.
        """
        return broadcast_or_salted_join(
            rows, lookup, self._most_keys, join_keys, rows.columns, how
        )

    def narrow(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join `rows` to `keys`, which come from the micro-batch and may contain duplicates."""
        return self._filter(rows, keys, "left_semi")

    def seek(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join a table sorted by the single column of `keys`, reading only the Parquet pages that may match."""
        return self.narrow(rows.where(self.bounds(keys)), keys)

    def exclude(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Anti-join `rows` to `keys`, returning the complement of `narrow`."""
        return self._filter(rows, keys, "left_anti")

    def _filter(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        lookup = keys if fits_broadcast(keys, self._most_keys) else keys.distinct()
        return self.join(rows, lookup, keys.columns, how).select(*rows.columns)

    def recent(self, rows: DataFrame) -> DataFrame:
        """Return rows with an `event_date` on or after this micro-batch's earliest date. Older rows are not read."""
        return rows.where(
            col(EVENT_DATE) >= to_date(timestamp_ntz_literal(self._earliest))
        )

    def first_deliveries(self, table: str, events: DataFrame) -> DataFrame:
        """Deduplicate events against a table, then append and return the new ones.

        A redelivery is an exact copy, so only stored events within this micro-batch's date range are
        read. An `event_date` column is stored for this purpose, because Spark can skip Parquet row groups
        by a date but not by a `timestamp_ntz`.
        """
        dated_events = events.distinct().withColumn(EVENT_DATE, to_date("event_time"))
        min_date, max_date = (
            to_date(timestamp_ntz_literal(timestamp))
            for timestamp in (self._earliest, self._latest)
        )
        stored_events = self.draft.read(table, if_absent=dated_events.schema)
        existing_ids = stored_events.where(
            col(EVENT_DATE).between(min_date, max_date)
        ).select("event_id")
        if fits_broadcast(existing_ids, self._most_keys):
            existing_ids = broadcast(
                self.narrow(existing_ids, events.select("event_id"))
            )
        return self.draft.append(
            table,
            dated_events.join(existing_ids, "event_id", "left_anti"),
            sort_by=EVENT_DATE,
        ).drop(EVENT_DATE)


def start_job(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch and publish its writes as one release.

    The release records the batch ID, so processing is idempotent when Spark replays a micro-batch after a restart.
    With an `interval`, such as "1 minute", the job runs until stopped. Without one, it processes all
    available data and terminates.
    """
    if "batch_id" in store.current.notes and not Folder(store.spark, store.root).has(
        CHECKPOINT
    ):
        # Batch IDs would restart from 0, and new micro-batches would be skipped as replays.
        raise RuntimeError(
            f"{store.root} holds the tables of a stream but not its checkpoint"
        )

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        with create_scratch_folder(store.spark) as scratch_folder:
            materialize = partial(materialize_in, scratch_folder, store.spark)
            if output_mode == "update":
                # A stateful operator must be evaluated exactly once, even in a replay, to commit its state.
                rows = materialize(rows)
            if batch_id > store.current.notes.get("batch_id", -1):
                with store.release() as draft:
                    draft.notes["batch_id"] = batch_id
                    process_batch(MicroBatch(rows, draft, materialize))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store.root}/{CHECKPOINT}").start()
