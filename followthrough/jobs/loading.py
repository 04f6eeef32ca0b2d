"""Load CSV extracts into the lead and attempt tables, at four levels of strictness.

refresh_tables       one invalid row fails the whole load
load_valid_extracts  one invalid row fails its extract, which is a folder of files
load_valid_files     one invalid row fails its file
load_valid_lines     invalid rows are quarantined and the rest are loaded
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    year,
)

from followthrough.jobs.parallel import run_concurrently
from followthrough.jobs.publishing import LEDGER
from followthrough.operators import validation
from followthrough.operators.kpis import build_scorecard
from followthrough.operators.ledger import build_ledger
from followthrough.operators.people import with_phone_key
from followthrough.operators.skew import salted_join
from followthrough.operators.validation import LINE_KEY, union_table_results
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources import csv_files
from followthrough.sources.literals import create_literal_table
from followthrough.sources.schemas import ATTEMPTS, LEADS, STORED_MONTH, TableSpec
from followthrough.sources.scratch import materialize
from followthrough.sources.store import Draft, Store

VIOLATIONS = "extract_violations"
FILE_REPORT = "file_report"
QUARANTINED_LINES = "parked_lines"
SCORECARD = "extract_scorecard"
FAILURE_REPORT = "load_failure_report"

QUARANTINED_LEAD_REASON = "parked_lead:lead_id"

# Format that database exports use for timestamps with fractional seconds.
EXPORTED_TIME_FORMATS = ("yyyy-MM-dd H:mm:ss.SSSSSS",)


def _to_table_schema(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    table = df.select(*spec.columns, *extra_columns)
    return with_phone_key(table) if spec is LEADS else table


def _write_table(draft: Draft, df: DataFrame, spec: TableSpec) -> DataFrame:
    return draft.replace(spec.name, _to_table_schema(df, spec))


def refresh_tables(
    extract_dir: str,
    store: Store,
    multiline: bool = False,
    time_formats: Sequence[str] = EXPORTED_TIME_FORMATS,
    sort_by_lead: bool = False,
) -> DataFrame:
    """Overwrite both tables from the extract's two CSV files, unless either contains an invalid row.

    Returns each table's `row_count` and `bad_rows`, and whether the extract was `loaded`. Blank lines and malformed
    quoting also count as invalid. Parsed rows are written once, partitioned by month, and audited after the write.
    If any is invalid, only `extract_violations` is published, listing each violation's file, line and reason.

    Args:
        multiline: allow line breaks inside quoted values.
        time_formats: timestamp formats to accept in addition to the default.
        sort_by_lead: sort each month by lead id globally rather than per file. This costs one shuffle at load time,
            but id lookups read only a few row groups and aggregations do most of their work map-side.
    """
    audit_columns = [*LINE_KEY, "reasons"]

    def stage_table(spec: TableSpec) -> tuple[DataFrame, int]:
        records = csv_files.read_records(
            store.spark, f"{extract_dir}/{spec.file_name}", multiline
        )
        validated_df = validation.check_values(
            validation.split_lines(records, spec), spec, time_formats
        )
        month = 100 * year(spec.time_column) + F.month(spec.time_column)
        df = _to_table_schema(validated_df, spec, *audit_columns).withColumn(
            STORED_MONTH, month
        )
        # Including the primary key in the sort spreads a hot lead's attempts across several files.
        sorted_df = (df.orderBy if sort_by_lead else df.sortWithinPartitions)(
            STORED_MONTH, "lead_id", spec.key
        )
        written_df = draft.replace_partitioned(
            spec.name, sorted_df, STORED_MONTH, unlisted=audit_columns
        )
        return written_df, records.where(validation.is_data_line()).count()

    with store.release() as draft:
        (leads, lead_count), (attempts, attempt_count) = run_concurrently(
            store.spark, stage_table, [(LEADS,), (ATTEMPTS,)]
        )
        report = {
            row.table_name: row
            for row in validation.count_bad_rows(leads, attempts).collect()
        }
        _check_row_count(LEADS, lead_count, report[LEADS.name].row_count)
        _check_row_count(ATTEMPTS, attempt_count, report[ATTEMPTS.name].row_count)
        is_loadable = not any(row.bad_rows for row in report.values())
        if not is_loadable:
            draft.revert(store.current)
            draft.replace(VIOLATIONS, validation.list_violations(leads, attempts))
        elif VIOLATIONS in draft:
            draft.replace(VIOLATIONS, draft.read(VIOLATIONS).limit(0))
    schema = "table_name string, row_count bigint, bad_rows bigint, loaded boolean"
    return create_literal_table(
        store.spark, schema, [(*row, is_loadable) for row in report.values()]
    )


def _check_row_count(spec: TableSpec, rows_read: int, rows_written: int) -> None:
    if rows_written != rows_read:
        raise RuntimeError(
            f"{spec.name}: read {rows_read} rows but wrote {rows_written}"
        )


def _validate_lines(
    lead_lines: DataFrame,
    attempt_lines: DataFrame,
    draft: Draft,
    within: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse every line once and write the violation report. Return both tables' parsed lines and the report."""

    def parse_and_validate(lines: DataFrame, spec: TableSpec) -> DataFrame:
        return materialize(
            validation.check_values(validation.split_lines(lines, spec), spec)
        )

    leads, attempts = run_concurrently(
        draft.spark,
        parse_and_validate,
        [(lead_lines, LEADS), (attempt_lines, ATTEMPTS)],
    )
    return (
        leads,
        attempts,
        draft.replace(VIOLATIONS, validation.list_violations(leads, attempts, within)),
    )


def _filter_by_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.where(col("table_name") == spec.name).drop("table_name")


def report_violations(
    lead_lines: DataFrame, attempt_lines: DataFrame, store: Store
) -> DataFrame:
    """Publish and return every rule violation in the extracts, by file and line, without loading any data."""
    with store.release() as draft:
        _validate_lines(lead_lines, attempt_lines, draft)
    return store.read(VIOLATIONS)


def load_valid_extracts(
    lead_lines: DataFrame, attempt_lines: DataFrame, store: Store
) -> DataFrame:
    """Load each extract atomically and report every invalid line. Files with no violations are reported as line 0.

    An extract consists of the files in one folder, and key constraints are checked per extract. `extract_leads` and
    `extract_outreach_attempts` retain the rows of each `extract` from the last run in which it passed validation.
    """
    extract_dir = regexp_extract("file_name", r"(?s)\A(.*)/", 1)
    lead_lines, attempt_lines = (
        lines.withColumn("extract", extract_dir)
        for lines in (lead_lines, attempt_lines)
    )

    def load_table(spec: TableSpec, parsed_df: DataFrame) -> None:
        table_name = f"extract_{spec.name}"
        valid_extracts = file_status.where("loaded").select("extract").distinct()
        incoming_df = _to_table_schema(
            salted_join(parsed_df, valid_extracts, ["extract"], LINE_KEY, "left_semi"),
            spec,
            "extract",
        )
        existing_df = draft.read(table_name, if_absent=incoming_df.schema)
        retained_df = salted_join(
            existing_df, valid_extracts, ["extract"], [spec.key], "left_anti"
        )
        rows_written = (
            draft.replace(table_name, incoming_df.unionByName(retained_df)).count()
            - retained_df.count()
        )
        _check_row_count(
            spec,
            _filter_by_table(file_status, spec)
            .where("loaded")
            .agg(F.sum("data_rows"))
            .first()[0]
            or 0,
            rows_written,
        )

    with store.release() as draft:
        leads, attempts, violations = _validate_lines(
            lead_lines, attempt_lines, draft, within=["extract"]
        )
        lines = union_table_results(lead_lines, attempt_lines)
        file_key = ["table_name", "file_name"]
        row_counts = lines.groupBy(*file_key, "extract").agg(
            count_if(validation.is_data_line()).alias("data_rows")
        )
        failed_extracts = violations.select(
            extract_dir.alias("extract"), lit(False).alias("loaded")
        ).distinct()
        file_status = materialize(
            row_counts.join(failed_extracts, "extract", "left").fillna({"loaded": True})
        )
        run_concurrently(
            store.spark, load_table, [(LEADS, leads), (ATTEMPTS, attempts)]
        )

        invalid_lines = materialize(
            lines.drop("extract").join(
                validation.collect_reasons_per_line(violations), [*file_key, "line_no"]
            )
        )
        valid_files = file_status.join(
            violations.select(*file_key).distinct(), file_key, "left_anti"
        )
        report = salted_join(
            invalid_lines, file_status, file_key, ["line_no"]
        ).unionByName(
            valid_files.withColumns({"line_no": lit(0), "reasons": array()}),
            allowMissingColumns=True,
        )
        columns = [*file_key, "line_no", "line_text", "reasons", "data_rows", "loaded"]
        return draft.replace(FAILURE_REPORT, report.select(columns))


def load_valid_files(
    lead_lines: DataFrame, attempt_lines: DataFrame, store: Store
) -> DataFrame:
    """Overwrite both tables from the files that have no invalid lines, and return a per-file report.

    Leads are loaded first, because an attempt is also invalid if the file containing its lead was rejected.
    """

    def load_table(
        spec: TableSpec,
        lines: DataFrame,
        parsed_df: DataFrame,
        invalid_lines: DataFrame,
    ) -> DataFrame:
        failed_files = invalid_lines.groupBy("file_name").agg(
            count_distinct("line_no").alias("bad_rows"),
            F.min("line_no").alias("first_bad_line"),
        )
        failed_files = materialize(failed_files)
        _write_table(
            draft,
            salted_join(
                parsed_df, failed_files, ["file_name"], ["line_no"], "left_anti"
            ),
            spec,
        )
        row_counts = lines.groupBy("file_name").agg(
            count_if(validation.is_data_line()).alias("data_rows")
        )
        report = row_counts.join(failed_files, "file_name", "left").fillna(
            {"bad_rows": 0}
        )
        return report.withColumn("loaded", col("bad_rows") == 0)

    with store.release() as draft:
        leads, attempts, violations = _validate_lines(lead_lines, attempt_lines, draft)
        lead_report = load_table(
            LEADS, lead_lines, leads, _filter_by_table(violations, LEADS)
        )
        orphan_lines = validation.find_orphan_lines(attempts, draft.read(LEADS.name))
        invalid_attempts = (
            _filter_by_table(violations, ATTEMPTS).select(*LINE_KEY).union(orphan_lines)
        )
        attempt_report = load_table(ATTEMPTS, attempt_lines, attempts, invalid_attempts)
        return draft.replace(
            FILE_REPORT, union_table_results(lead_report, attempt_report)
        )


def load_valid_lines(
    lead_lines: DataFrame,
    attempt_lines: DataFrame,
    zip_timezones: DataFrame,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Quarantine invalid lines with their reasons, load the rest, publish the ledger and return its scorecard.

    Every data line is either loaded or quarantined. An otherwise valid attempt is quarantined if its lead was
    quarantined.
    """
    with store.release() as draft:
        leads, attempts, violations = _validate_lines(lead_lines, attempt_lines, draft)
        reasons_per_line = validation.collect_reasons_per_line(violations)

        def get_valid_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
            return lines.join(
                _filter_by_table(violations, spec), list(LINE_KEY), "left_anti"
            )

        def get_invalid_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
            return lines.select(*LINE_KEY, "line_text").join(
                _filter_by_table(reasons_per_line, spec), list(LINE_KEY)
            )

        valid_leads = _write_table(draft, get_valid_lines(leads, LEADS), LEADS)
        orphan_lines = materialize(
            get_valid_lines(
                validation.find_orphan_lines(attempts, valid_leads), ATTEMPTS
            )
        )
        valid_attempts = _write_table(
            draft,
            get_valid_lines(attempts, ATTEMPTS).join(
                orphan_lines, list(LINE_KEY), "left_anti"
            ),
            ATTEMPTS,
        )

        orphan_attempts = attempts.join(orphan_lines, list(LINE_KEY)).select(
            *LINE_KEY, "line_text", lit([QUARANTINED_LEAD_REASON])
        )
        quarantined_attempts = get_invalid_lines(attempts, ATTEMPTS).union(
            orphan_attempts
        )
        draft.replace(
            QUARANTINED_LINES,
            union_table_results(get_invalid_lines(leads, LEADS), quarantined_attempts),
        )

        ledger = draft.replace(
            LEDGER, build_ledger(valid_leads, valid_attempts, zip_timezones, policy)
        )
        return draft.replace(
            SCORECARD, build_scorecard(ledger, "source", attempts=F.sum("attempts"))
        )
