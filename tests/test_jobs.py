"""Test batch job outputs, idempotency and recovery from interrupted runs."""

import pytest
from pyspark.sql.functions import desc

from followthrough.jobs import intake, loading
from followthrough.jobs.ledger_merge import REVISED_ROWS, merge_events
from followthrough.jobs.publishing import LEDGER
from followthrough.jobs.writeback import STATUS_CHANGES
from followthrough.operators.actions import apply_status_changes
from followthrough.operators.ledger import build_ledger
from followthrough.operators.validation import count_bad_rows
from followthrough.operators.views import LedgerFilter
from followthrough.plans.controls import queries as controls
from followthrough.plans.dashboard.queries import (
    dashboard_refresh,
    filtered_dashboard,
    kpi_summary,
    lead_lookup,
)
from followthrough.plans.ledger.queries import (
    incremental_ledger_merge,
    ledger_at_cutoff,
)
from followthrough.plans.loading import queries as loads
from followthrough.sources.csv_files import write_table
from followthrough.sources.schemas import ATTEMPTS, LEADS
from followthrough.sources.store import Store, compute_checksum
from followthrough.sources.tables import Tables
from tests.made_up import attempt_event, make_empty_tables, lead, lead_event
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_df,
    may_timestamp,
    get_executed_plan,
    collect_dicts,
    sum_scan_metric,
    run_reference_sql,
    stopped_before_publishing,
    values,
    write_tables,
    written_plans,
)


@pytest.fixture
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "published")


def test_loaded_extract_matches_source_and_is_queryable(
    spark, odd, odd_dir, tmp_path, output
):
    write_table(odd.leads, f"{tmp_path}/leads.csv", LEADS)
    write_table(odd.attempts, f"{tmp_path}/outreach_log.csv", ATTEMPTS)
    for is_sorted in (False, True):
        report = loads.load_extract(
            spark,
            str(tmp_path),
            output_dir=output,
            multiline=True,
            sort_by_lead=is_sorted,
        )
        assert sorted(map(tuple, report.collect())) == [
            ("leads", odd.leads.count(), 0, True),
            ("outreach_attempts", odd.attempts.count(), 0, True),
        ]
    store = Store(spark, output)
    assert_same_rows(
        store.read("leads"),
        run_reference_sql(odd_dir, "keyed_leads").select(
            [*LEADS.columns, "phone_e164"]
        ),
    )
    assert_same_rows(store.read("outreach_attempts"), odd.attempts)
    assert_same_rows(
        kpi_summary(spark, output).select("metric", "value"),
        run_reference_sql(odd_dir, "kpi_summary").select([0, 1]),
    )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    early_df, late_df = (
        ledger_at_cutoff(session, output, cutoff=at(day))
        for day in ("2025-12-01", "2030-01-01")
    )
    assert (
        0 < sum_scan_metric(early_df, "numFiles") < sum_scan_metric(late_df, "numFiles")
    )


def test_invalid_rows_fail_load_and_preserve_existing_tables(store, tmp_path):
    # Synthetic extracts. Each line after the valid ones has one kind of error.
    def write_and_load(name, lead_lines, attempt_lines):
        (tmp_path / name).mkdir()
        for spec, lines in ((LEADS, lead_lines), (ATTEMPTS, attempt_lines)):
            (tmp_path / name / spec.file_name).write_text(
                "\n".join([",".join(spec.columns), *lines]) + "\n"
            )
        return sorted(
            map(tuple, loading.refresh_tables(str(tmp_path / name), store).collect())
        )

    def lead_line(number, old="", new=""):
        return f'L-{number},alpha,2026-05-04 9:00,A,Z,3125550101,"",,TRUE,02108,buyer,new'.replace(
            old, new
        )

    def attempt_line(number, old="", new=""):
        return f"T-{number},L-1,call,2026-05-04 09:05,busy,A-1".replace(old, new)

    assert write_and_load("sound", [lead_line(1)], [attempt_line(1)]) == [
        ("leads", 1, 0, True),
        ("outreach_attempts", 1, 0, True),
    ]
    corruptions = [
        ("buyer", "renter"),
        ("02108", "021080"),
        ("3125550101", ""),
        ("9:00", "9h"),
        (",new", ""),
        ("new", "new,x"),
    ]
    bad_leads = [
        lead_line(2),
        lead_line(2),
        *(lead_line(10 + n, *edit) for n, edit in enumerate(corruptions)),
    ]
    bad_attempts = [
        attempt_line(2, "L-1", "L-404"),
        attempt_line(3, "call", "email"),
        attempt_line(4, "L-1,call", ",fax"),
    ]
    assert write_and_load(
        "spoiled", [lead_line(1), *bad_leads], [attempt_line(1), *bad_attempts]
    ) == [
        ("leads", 9, 8, False),
        ("outreach_attempts", 4, 3, False),
    ]
    [stored_lead] = collect_dicts(Store(store.spark, store.root).read("leads"))
    assert (
        stored_lead["email"],
        stored_lead["consent_sms"],
        stored_lead["property_zip"],
    ) == ("", None, "02108")


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_null_duplicate_and_orphan_ids_are_counted_with_one_lead_id_shuffle(
    request, session
):
    def make_parsed_df(schema, rows):
        numbered_rows = [
            (*row, "made_up.csv", line_no) for line_no, row in enumerate(rows)
        ]
        full_schema = (
            f"{schema}, reasons array<string>, file_name string, line_no bigint"
        )
        return make_df(request.getfixturevalue(session), numbered_rows, full_schema)

    reasons = ["not_null:status"]
    leads = [
        ("L-1", []),
        ("L-2", []),
        ("L-2", reasons),
        ("L-3", reasons),
        (None, reasons),
        (None, []),
    ]
    valid = [
        ("T-1", "L-1", []),
        ("T-2", "L-2", []),
        ("T-3", "L-3", []),
        (None, "L-1", []),
        (None, "L-1", []),
    ]
    invalid = [
        *[("T-4", "L-1", [])] * 20,
        ("T-4", "L-9", reasons),
        ("T-5", "L-9", []),
        ("T-6", None, []),
    ]
    report = count_bad_rows(
        make_parsed_df("lead_id string", leads),
        make_parsed_df("attempt_id string, lead_id string", valid + invalid),
    )
    assert get_executed_plan(report).count("Exchange hashpartitioning(lead_id") == 1
    assert list(map(tuple, report.collect())) == [
        ("leads", 6, 4),
        ("outreach_attempts", 28, 23),
    ]


def write_extract(folder, statuses, attempted=()):
    """Write a synthetic extract with one lead line per status (the last field). None writes a blank line."""
    common_fields = "alpha,2026-05-04 9:00,A,Z,3125550101,,,TRUE,02108,buyer"
    leads = [
        f"L-{n},{common_fields},{status}" if status else ""
        for n, status in enumerate(statuses)
    ]
    attempts = [f"T-{n},L-{n},call,2026-05-04 09:05,busy,A-1" for n in attempted]
    folder.mkdir(parents=True)
    for spec, lines in ((LEADS, leads), (ATTEMPTS, attempts)):
        (folder / spec.file_name).write_text(
            "\r\n".join([",".join(spec.columns), *lines, ""])
        )
    return str(folder)


@pytest.mark.parametrize("multiline", [False, True])
def test_malformed_quotes_and_blank_lines_fail_load_and_are_reported(
    store, tmp_path, multiline
):
    loading.refresh_tables(
        write_extract(tmp_path / "sound", ["kept"]), store, multiline
    )
    malformed_dir = write_extract(
        tmp_path / "broken", ["new", '"ne"w', None, 'n"e"w', '"open', "new"]
    )
    report = loading.refresh_tables(malformed_dir, store, multiline)
    assert index_by_key(report, "table_name")["leads"] == dict(
        table_name="leads", row_count=6, bad_rows=4, loaded=False
    )
    assert [row["status"] for row in collect_dicts(store.read("leads"))] == ["kept"]
    violations = sorted(
        (row["line_no"], row["file_name"], row["rule"])
        for row in collect_dicts(store.read(loading.VIOLATIONS))
    )
    assert violations == [
        (line_no, f"file:{malformed_dir}/leads.csv", "malformed")
        for line_no in (3, 4, 5, 6)
    ]


def test_failed_extract_retains_existing_rows_while_others_are_overwritten(
    spark, tmp_path, output
):
    for day, (statuses_1, statuses_2) in {
        "first": (["old"], ["old"]),
        "second": (["new", '"open'], ["new"]),
    }.items():
        write_extract(tmp_path / day / "one", statuses_1, attempted=[0])
        write_extract(tmp_path / day / "two", statuses_2, attempted=[0])
        report = loads.load_extracts(spark, str(tmp_path / day), output_dir=output)
    assert sorted(
        map(
            tuple,
            report.select(
                "file_name", "line_no", "reasons", "data_rows", "loaded"
            ).collect(),
        )
    ) == [
        ("one/leads.csv", 3, ["malformed:*"], 2, False),
        ("one/outreach_log.csv", 0, [], 1, False),
        ("two/leads.csv", 0, [], 1, True),
        ("two/outreach_log.csv", 0, [], 1, True),
    ]
    stored_df = (
        Store(spark, output)
        .read("extract_leads")
        .select("extract", "status", "phone_e164")
    )
    assert sorted(map(tuple, stored_df.collect())) == [
        ("one", "old", "+13125550101"),
        ("two", "new", "+13125550101"),
    ]


def test_rerun_ingests_or_rejects_new_source_lead(spark, tmp_path):
    leads = [lead(f"L-{n}", at("2026-05-04")) for n in (1, 2)]
    old_dir, new_dir = (
        write_tables(tmp_path / f"{n}", make_empty_tables() | {"leads": leads[:n]})
        for n in (1, 2)
    )

    def rerun(job):
        job(spark, old_dir, output_dir=f"{tmp_path}/{job.__name__}")
        return sorted(
            index_by_key(
                job(spark, new_dir, output_dir=f"{tmp_path}/{job.__name__}"), "lead_id"
            )
        )

    assert rerun(controls.crm_status_writeback) == ["L-2"]
    assert rerun(controls.delivery_upsert) == ["L-1", "L-2"]
    with pytest.raises(ValueError, match="have changed"):
        rerun(incremental_ledger_merge)


def test_strict_load_writes_exactly_the_rows_from_valid_files(spark, odd_dir, output):
    with stopped_before_publishing():
        loads.strict_extract_load(spark, odd_dir, output_dir=output)
    report = collect_dicts(loads.strict_extract_load(spark, odd_dir, output_dir=output))
    for table, query_name in (
        ("leads", "read_lead_files"),
        ("outreach_attempts", "read_attempt_files"),
    ):
        loaded_files = {
            row["file_name"]
            for row in report
            if row["loaded"] and row["table_name"] == table
        }
        expected = [
            dict(list(row.items())[3:])
            for row in collect_dicts(run_reference_sql(odd_dir, query_name))
            if row["file_name"] in loaded_files
        ]
        assert expected
        assert_same_rows(Store(spark, output).read(table), expected)


def test_lenient_load_loads_or_quarantines_every_line(odd, store):
    loading.load_valid_lines(
        odd.lead_lines, odd.attempt_lines, odd.zip_timezones, store
    )
    quarantined = collect_dicts(store.read(loading.QUARANTINED_LINES))
    assert all(row["reasons"] for row in quarantined) and ["parked_lead:lead_id"] in [
        row["reasons"] for row in quarantined
    ]
    for table, lines in (
        ("leads", odd.lead_lines),
        ("outreach_attempts", odd.attempt_lines),
    ):
        data_lines = set(map(tuple, lines.where("line_no > 1").collect()))
        rejected = [
            (row["file_name"], row["line_no"], row["line_text"])
            for row in quarantined
            if row["table_name"] == table
        ]
        assert (
            len(set(rejected))
            == len(rejected)
            == len(data_lines) - store.read(table).count()
            and set(rejected) <= data_lines
        )
    assert store.read(LEDGER).count() == store.read("leads").count()


def test_dashboard_datasets_are_correct_and_registered_after_interrupted_run(
    spark, odd_dir, output
):
    with stopped_before_publishing():
        dashboard_refresh(spark, odd_dir, output_dir=output)
    assert not Store(spark, output).current.tables
    dataset_sizes = index_by_key(
        dashboard_refresh(spark, odd_dir, output_dir=output), "dataset"
    )
    assert len(dataset_sizes) == 7
    for name in dataset_sizes:
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}"), run_reference_sql(odd_dir, name)
        )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    assert_same_rows(
        lead_lookup(session, "unread", dashboard_dir=output),
        run_reference_sql(odd_dir, "lead_lookup"),
    )
    assert (
        sum_scan_metric(
            lead_lookup(session, "unread", dashboard_dir=output, terms=["~"]),
            "numOutputRows",
        )
        == 0
    )


def test_filtered_dashboard_prunes_unused_columns_and_joins_attempts_once(
    spark, tmp_path, output
):
    # Synthetic rows. L-1 is filtered out but first in the queue, L-2 is duplicated, and one lead has a null ID.
    leads = [
        lead("L-1", may_timestamp("04 08:00"), source="other"),
        *[lead("L-2", may_timestamp("04 09:00"), source="chosen", property_zip="20000")]
        * 2,
        lead("L-3", may_timestamp("04 10:00"), source="chosen", property_zip="10000"),
        lead("L-4", may_timestamp("04 11:00"), source="chosen", property_zip="30000")
        | {"lead_id": None},
    ]
    attempts = [
        ("T-1", "L-2", "call", may_timestamp("04 09:05"), "completed", "A-1"),
        ("T-2", None, "call", may_timestamp("06 09:00"), "no_answer", "A-1"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        make_empty_tables() | {"leads": leads, "outreach_attempts": attempts},
    )
    selections = {
        "partner": LedgerFilter(sources=["chosen"]),
        "search": LedgerFilter(lead_ids=["2"]),
    }
    with written_plans() as plans:
        filtered_dashboard(
            spark,
            data_dir,
            output_dir=output,
            selections=selections,
            sort_by=["property_zip"],
        )

    store = Store(spark, output)
    queue = store.read("selected_exception_queue")
    sorted_view = store.read("selected_sorted_ledger_view")
    assert values(queue, "queue_position lead_id") == [(2, "L-3"), (3, None)]
    positions = values(
        sorted_view.where("selection = 'partner'"), "sort_position lead_id"
    )
    assert positions == [(1, "L-3"), (2, "L-2"), (3, "L-2"), (4, None)]
    detail = store.read("selected_attempt_detail")
    assert (detail.columns[:2], detail.columns[-1]) == (
        ["lead_id", "attempt_id"],
        "selection",
    )
    expected_attempts = [
        (name, "T-1", number) for name in selections for number in (1, 1, 2, 2)
    ]
    assert values(detail, "selection attempt_id attempt_number") == expected_attempts

    assert not any("quiet_zones" in plan for plan in plans)
    assert sum("attempt_number" in plan for plan in plans) == 1


def test_quarantine_and_replay_neither_drop_nor_duplicate_rows(odd, store):
    quarantined_count = (
        intake.ingest_deliveries(odd.deliveries, store).where("NOT accepted").count()
    )
    released_count = intake.replay_quarantined(store).where("released").count()
    assert (
        released_count > 0
        and intake.replay_quarantined(store).where("released").count() == 0
    )

    results = index_by_key(
        intake.ingest_deliveries(odd.deliveries, store), "delivery_id"
    )
    assert len(results) == odd.deliveries.count()
    still_quarantined = store.read(intake.QUARANTINED_DELIVERIES).drop("reasons")
    assert still_quarantined.count() == quarantined_count - released_count
    assert still_quarantined.exceptAll(odd.deliveries).isEmpty()
    needs_repair = "length(property_zip) > 5 OR lead_type NOT IN ('buyer', 'seller')"
    assert store.read(intake.ACCEPTED_DELIVERIES).where(needs_repair).isEmpty()


def test_delivery_upsert_is_independent_of_batching_and_order(odd, odd_dir, store):
    newest_first = odd.deliveries.orderBy(desc("ingested_at"), desc("delivery_id"))
    intake.upsert_leads(odd.leads, newest_first.limit(60), store)
    with stopped_before_publishing(after=1):
        intake.upsert_leads(odd.leads, odd.deliveries, store)
    for _ in range(2):
        merged = intake.upsert_leads(
            odd.leads, odd.deliveries, Store(store.spark, store.root)
        )
        assert_same_rows(merged, run_reference_sql(odd_dir, "delivery_upsert"))


def test_incomplete_batches_generate_alerts(spark, sample_dir, output):
    batches = collect_dicts(
        controls.manifest_reconciliation(spark, sample_dir, output_dir=output)
    )
    assert_same_rows(
        Store(spark, output).read(intake.BATCH_ALERTS),
        [row for row in batches if row["verdict"] != "complete"],
    )


def test_writeback_updates_only_status_and_is_idempotent(spark, odd, odd_dir, output):
    change_feed = controls.crm_status_writeback(spark, odd_dir, output_dir=output)
    next_actions = index_by_key(run_reference_sql(odd_dir, "next_actions"), "lead_id")
    expected = [
        row | {"status": next_actions[row["lead_id"]]["lifecycle_status_should_be"]}
        for row in collect_dicts(odd.leads)
    ]
    stored_leads = Store(spark, output).read("leads")
    assert_same_rows(stored_leads, expected)
    assert_same_rows(apply_status_changes(stored_leads, change_feed), expected)
    assert controls.crm_status_writeback(spark, odd_dir, output_dir=output).isEmpty()
    assert_same_rows(
        Store(spark, output).read(STATUS_CHANGES).drop("release"), change_feed
    )


def test_incremental_merge_matches_full_ledger_rebuild(spark, odd, odd_dir, store):
    def merge(events):
        return merge_events(
            odd.leads, odd.attempts, odd.zip_timezones, events, Store(spark, store.root)
        )

    leads = make_df(
        spark, collect_dicts(run_reference_sql(odd_dir, "merged_leads")), LEADS.schema
    )
    attempts = make_df(
        spark,
        collect_dicts(run_reference_sql(odd_dir, "merged_attempts")),
        ATTEMPTS.schema,
    )
    rebuilt_rows = collect_dicts(build_ledger(leads, attempts, odd.zip_timezones))

    merge(odd.events.where("kind = 'attempt'"))
    with stopped_before_publishing():
        merge(odd.events)
    changes = index_by_key(
        run_reference_sql(odd_dir, "incremental_ledger_merge"), "lead_id"
    )
    expected = [
        row | {"change_type": changes[row["lead_id"]]["change_type"]}
        for row in rebuilt_rows
    ]
    for _ in range(2):
        assert_same_rows(merge(odd.events), expected)


def test_merge_looks_up_stored_leads_once_by_id_and_once_by_phone(
    spark, tmp_path, output
):
    # Synthetic rows. L-2 and L-6 have null phones, L-3 is duplicated, and the latest attempt has a null lead_id.
    stored_leads = [
        lead("L-1", may_timestamp("04 08:00"), phone="312-555-0199"),
        lead("L-2", may_timestamp("04 09:00"), phone=None),
        *[lead("L-3", may_timestamp("04 10:00"))] * 2,
        lead("L-4", may_timestamp("04 11:00")),
    ]
    attempts = [
        ("T-1", "L-5", "call", may_timestamp("05 08:05"), "busy", "A-1"),
        ("T-2", None, "call", may_timestamp("09 12:00"), "busy", "A-1"),
    ]
    events = [
        *[
            lead_event(
                "E-1", lead("L-5", may_timestamp("05 08:00"), phone="312.555.0199")
            )
        ]
        * 2,
        lead_event("E-2", lead("L-6", may_timestamp("05 09:00"), phone=None)),
        lead_event("E-3", lead("L-3", may_timestamp("05 10:00"))),
        *[attempt_event("E-4", "L-2", may_timestamp("05 11:00"))] * 2,
        attempt_event("T-1", "L-4", may_timestamp("10 12:00")),
    ]
    tables = {
        "leads": stored_leads,
        "outreach_attempts": attempts,
        "lead_events": events,
    }
    data_dir = write_tables(tmp_path / "data", make_empty_tables() | tables)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with written_plans() as plans:
        merged = incremental_ledger_merge(session, data_dir, output_dir=output)

    assert values(merged, "lead_id change_type attempts flag_duplicate_journey") == [
        ("L-1", "updated", 0, True),
        ("L-2", "updated", 1, False),
        *[("L-3", "unchanged", 0, True)] * 2,
        ("L-4", "unchanged", 0, False),
        ("L-5", "inserted", 1, True),
        ("L-6", "inserted", 0, False),
    ]
    assert set(values(merged, "as_of")) == {(may_timestamp("09 12:00"),)}
    assert values(Store(spark, output).read(REVISED_ROWS), "lead_id") == [
        ("L-1",),
        ("L-2",),
        ("L-5",),
        ("L-6",),
    ]

    source = Tables(spark, data_dir)
    checksums = [
        compute_checksum(source.leads.select(LEADS.key)),
        compute_checksum(source.attempts.select(ATTEMPTS.key)),
    ]
    assert Store(spark, output).current.notes["source"] == checksums

    initial_plan, *merge_plans = plans
    assert "Subquery" not in initial_plan
    assert sum(plan.count("/leads.parquet") for plan in merge_plans) == 2
