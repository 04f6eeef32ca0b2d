"""Exactly-once ingestion of incoming CSV files, with lineage metadata for every line."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from followthrough.functions.wallclock import timestamp_ntz_literal
from followthrough.operators.validation import is_data_line, union_table_results
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.csv_files import number_lines, with_file_position
from followthrough.sources.schemas import ATTEMPTS, CSV_LINES, LEADS
from followthrough.sources.store import Release, Store
from followthrough.streaming.increments import MicroBatch, start_job

LANDED_FILES = "landed_files"
LANDED_LINES = "landed_lines"

_FILE_KEY = ["table_name", "file_name"]
_INGEST_METADATA_SCHEMA = "ingest_batch bigint, ingested_at timestamp_ntz"


def watch_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of lead and outreach log files found recursively under a folder, without line numbers."""
    text_streams = (
        spark.readStream.text(
            folder, recursiveFileLookup=True, pathGlobFilter=spec.file_name
        )
        for spec in (LEADS, ATTEMPTS)
    )
    return union_table_results(*map(with_file_position, text_streams))


def start_file_ingest(
    lines: DataFrame,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the data lines of each new file to the landing table, skipping files that were already ingested.

    The stream must deliver whole files: numbered lines with their `table_name`, or the output of `watch_csv_folder`.
    """

    def process_batch(batch: MicroBatch) -> None:
        draft = batch.draft
        numbered_lines = (
            batch.rows
            if "line_no" in lines.columns
            else number_lines(batch.rows, batch.keep)
        )

        # Local time moves backward when daylight saving time ends, but ingestion timestamps must be monotonic.
        now = datetime.now(ZoneInfo(policy.log_zone)).replace(tzinfo=None).isoformat()
        draft.notes["ingested_at"] = max(now, draft.notes.get("ingested_at", ""))
        ingest_metadata = {
            "ingest_batch": lit(draft.number).cast("long"),
            "ingested_at": timestamp_ntz_literal(
                datetime.fromisoformat(draft.notes["ingested_at"])
            ),
        }

        ingested_files = draft.read(
            LANDED_FILES,
            if_absent=f"table_name string, file_name string, {_INGEST_METADATA_SCHEMA}",
        )
        new_file_keys = (
            numbered_lines.select(*_FILE_KEY)
            .distinct()
            .join(ingested_files, _FILE_KEY, "left_anti")
        )
        new_files = draft.append(
            LANDED_FILES, new_file_keys.withColumns(ingest_metadata)
        )
        data_lines = numbered_lines.where(is_data_line()).select(
            *_FILE_KEY, "line_no", "line_text"
        )
        draft.append(
            LANDED_LINES, batch.join(data_lines, new_files, _FILE_KEY).distinct()
        )

    return start_job(lines, store, process_batch, interval)


def landed_lines(release: Release) -> DataFrame:
    """Return every ingested data line with its table, file, line number, batch and ingestion time."""
    return release.read(
        LANDED_LINES,
        if_absent=f"table_name string, {CSV_LINES}, {_INGEST_METADATA_SCHEMA}",
    )
