"""Streaming tests for out-of-order events, crash recovery and idle periods. All events are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet
import pytest

from followthrough.operators.kpis import build_scorecard
from followthrough.plans.streams.queries import stream_file_ingest
from followthrough.sources import scratch
from followthrough.sources.schemas import CSV_LINES, EVENTS
from followthrough.sources.store import Store
from followthrough.sources.tables import Tables
from followthrough.streaming import (
    absence,
    after_connect,
    compliance,
    event_log,
    file_ingest,
    health,
    live_ledger,
    repeats,
    retry_loops,
)
from followthrough.streaming.replay import read_inbox
from tests.made_up import (
    attempt_event,
    heartbeat,
    lead,
    lead_event,
    make_edge_case_tables,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    index_by_key,
    make_df,
    collect_dicts,
    run_reference_sql,
    write_tables,
)


class CrashingStore(Store):
    """Store that fails just before or just after publishing, in both cases before Spark commits the micro-batch."""

    def __init__(self, spark, root, crash_point):
        super().__init__(spark, root)
        publish = self._releases.add_text

        def failing_publish(*args):
            if crash_point == "after":
                publish(*args)
            raise OSError("stopped on purpose")

        self._releases.add_text = failing_publish


class RestartingJobRunner:
    """Test harness that restarts a streaming job for each input batch."""

    def __init__(self, spark, folder, start, schema=EVENTS):
        self.spark = spark
        self.start = start
        self.schema = schema
        self.inbox = Path(folder, "inbox")
        self.output = f"{folder}/output"
        self.inbox.mkdir(parents=True)

    def deliver(self, *rows, crash=None):
        pyarrow.parquet.write_table(
            make_arrow_table(rows, self.schema),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        stream_df = read_inbox(self.spark, str(self.inbox), self.schema)
        if crash:
            with pytest.raises(Exception, match="stopped on purpose"):
                self.start(
                    stream_df, CrashingStore(self.spark, self.output, crash)
                ).awaitTermination()
        else:
            self.start(stream_df, Store(self.spark, self.output)).awaitTermination()
        return Store(self.spark, self.output).current


def build_jobs(tables):
    lead_kwargs = {"stored_leads": tables.leads}
    return {
        "stream_event_log": (event_log.start_event_log, event_log.recorded_events),
        "stream_live_ledger": (live_ledger.start_live_ledger, live_ledger.live_ledger),
        "stream_missed_touch_alerts": (
            absence.start_missed_touch_alerts,
            absence.missed_touch_alerts,
        ),
        "stream_deadline_alerts": (
            absence.start_deadline_alerts,
            absence.deadline_alerts,
        ),
        "stream_compliance_alerts": (
            partial(
                compliance.start_compliance_alerts,
                zip_timezones=tables.zip_timezones,
                **lead_kwargs,
            ),
            compliance.compliance_alerts,
        ),
        "stream_repeat_person_alerts": (
            partial(repeats.start_repeat_person_alerts, **lead_kwargs),
            repeats.repeat_person_alerts,
        ),
        "stream_hourly_health": (health.start_hourly_health, health.hourly_health),
        "stream_retry_loop_alerts": (
            retry_loops.start_retry_loop_alerts,
            retry_loops.retry_loop_alerts,
        ),
        "stream_after_connect_alerts": (
            partial(
                after_connect.start_after_connect_alerts,
                stored_attempts=tables.attempts,
            ),
            after_connect.after_connect_alerts,
        ),
    }


def test_results_are_unaffected_by_arrival_order_crashes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("followthrough.sources.store.APPENDS_PER_FOLDER", 2)
    tables = make_edge_case_tables(seed=2)
    data_dir = write_tables(tmp_path / "tables", tables)
    events = random.Random(0).sample(tables["lead_events"], len(tables["lead_events"]))

    def check_job(name, start_job, read_output):
        runner = RestartingJobRunner(spark, tmp_path / name, start_job)
        runner.deliver(*events[0::3], crash="after")
        runner.deliver(*events[1::3], crash="before")
        release = runner.deliver(*events[2::3])
        expected = run_reference_sql(data_dir, name)
        assert expected.num_rows
        assert_same_rows(read_output(release).select(*expected.column_names), expected)

    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(check_job, name, *job)
            for name, job in build_jobs(Tables(spark, data_dir)).items()
        ]:
            future.result()


def monday_timestamp(time):
    return at(f"2026-05-04 {time}")


def make_lead_event(lead_id, time, **overrides):
    return lead_event(
        f"E-{lead_id}-{time}", lead(lead_id, monday_timestamp(time), **overrides)
    )


def test_heartbeat_triggers_missed_touch_alert_and_late_event_retracts_it(
    spark, tmp_path
):
    runner = RestartingJobRunner(spark, tmp_path, absence.start_missed_touch_alerts)
    release = runner.deliver(
        make_lead_event("L-1", "09:00"), heartbeat("H-1", monday_timestamp("09:15:29"))
    )
    assert absence.missed_touch_alerts(release).isEmpty()
    [alert] = collect_dicts(
        absence.missed_touch_alerts(
            runner.deliver(heartbeat("H-2", monday_timestamp("09:15:30")))
        )
    )
    assert alert["due_at"] == monday_timestamp("09:15")
    release = runner.deliver(attempt_event("T-1", "L-1", monday_timestamp("09:15:29")))
    assert absence.missed_touch_alerts(release).isEmpty()
    assert sorted(
        row["change"] for row in collect_dicts(release.read(absence.ALERTS))
    ) == [-1, 1]


def test_deadline_persists_across_restarts_unless_cancelled_by_connect(spark, tmp_path):
    runner = RestartingJobRunner(spark, tmp_path, absence.start_deadline_alerts)
    first_calls = [
        attempt_event(f"T-{n}", f"L-{n}", monday_timestamp("09:15")) for n in (1, 2)
    ]
    runner.deliver(
        make_lead_event("L-1", "09:00"), make_lead_event("L-2", "09:00"), *first_calls
    )
    release = runner.deliver(
        attempt_event("T-3", "L-2", monday_timestamp("09:35"), status="completed")
    )
    assert absence.deadline_alerts(release).isEmpty()
    alerts_df = absence.deadline_alerts(
        runner.deliver(heartbeat("H-1", monday_timestamp("09:35:01")))
    )
    assert list(map(tuple, alerts_df.collect())) == [
        ("L-1", "Send the follow-up text", monday_timestamp("09:35"))
    ]


def test_live_ledger_updates_duplicate_flags_and_queues_overdue_leads(spark, tmp_path):
    def get_duplicate_ids(release):
        return sorted(
            row["lead_id"]
            for row in collect_dicts(live_ledger.live_ledger(release))
            if row["flag_duplicate_journey"]
        )

    runner = RestartingJobRunner(spark, tmp_path, live_ledger.start_live_ledger)
    assert (
        get_duplicate_ids(
            runner.deliver(make_lead_event("L-1", "09:00", phone="312.555.0100"))
        )
        == []
    )
    release = runner.deliver(make_lead_event("L-2", "09:10", phone="+13125550100"))
    assert (
        get_duplicate_ids(release) == ["L-1", "L-2"]
        and live_ledger.read_live_queue(release).isEmpty()
    )
    release = runner.deliver(
        make_lead_event("L-2", "08:50", phone="312.555.0199"),
        heartbeat("H-1", monday_timestamp("12:00")),
    )
    queue = index_by_key(live_ledger.read_live_queue(release), "queue_position")
    assert get_duplicate_ids(release) == [] and (
        queue[1]["lead_id"],
        queue[2]["lead_id"],
    ) == ("L-2", "L-1")
    assert tuple(build_scorecard(live_ledger.live_ledger(release)).first()) == (
        2,
        0,
        1,
        0,
        None,
        0,
        2,
    )


def test_attempt_is_reevaluated_when_its_lead_arrives(spark, tmp_path, empty_dir):
    start_job, read_output = build_jobs(Tables(spark, empty_dir))[
        "stream_compliance_alerts"
    ]
    runner = RestartingJobRunner(spark, tmp_path, start_job)
    sms_event = attempt_event("T-1", "L-1", monday_timestamp("09:30"), channel="sms")
    assert set(index_by_key(read_output(runner.deliver(sms_event)), "rule")) == {
        "unknown_lead"
    }
    release = runner.deliver(
        make_lead_event("L-1", "09:00", consent_sms=None, property_zip="89108")
    )
    assert set(index_by_key(read_output(release), "rule")) == {
        "sms_without_consent",
        "quiet_hours",
    }


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "sample_dir"), ("strained_spark", "odd_dir")]
)
def test_data_lines_are_ingested_once_with_per_file_metadata(request, session, folder):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    ingested = stream_file_ingest(spark, data_dir).toArrow()
    assert_same_rows(
        ingested.select(range(4)),
        [
            row
            for row in collect_dicts(run_reference_sql(data_dir, "extract_lines"))
            if row["line_no"] > 1
        ],
    )
    file_metadata = {
        (row["ingest_batch"], row["ingested_at"], row["file_name"])
        for row in collect_dicts(ingested)
    }
    batch_times = [time for _, time in sorted({entry[:2] for entry in file_metadata})]
    assert (
        len(file_metadata) == len({entry[2] for entry in file_metadata})
        and len(batch_times) == 3
        and batch_times == sorted(batch_times)
    )


def test_file_ingest_is_idempotent_across_redelivery_and_crashes(spark, tmp_path):
    file_a, file_b = (
        [("leads", name, line_no, "same text") for line_no in (1, 2, 3)]
        for name in ("a.csv", "b.csv")
    )
    runner = RestartingJobRunner(
        spark,
        tmp_path,
        file_ingest.start_file_ingest,
        f"table_name string, {CSV_LINES}",
    )
    runner.deliver(*file_a, *file_a, crash="after")
    runner.deliver(*file_a, *file_b, crash="before")
    ingested_df = file_ingest.landed_lines(runner.deliver(*file_b)).select(
        "file_name", "line_no", "ingest_batch"
    )
    assert sorted(map(tuple, ingested_df.collect())) == [
        ("a.csv", 2, 1),
        ("a.csv", 3, 1),
        ("b.csv", 2, 2),
        ("b.csv", 3, 2),
    ]


def test_ingests_csv_files_from_watched_folder(spark, store, tmp_path):
    for extract, name in (("monday", "leads.csv"), ("tuesday", "outreach_log.csv")):
        (tmp_path / "drop" / extract).mkdir(parents=True)
        (tmp_path / "drop" / extract / name).write_text(f"header\n{extract}\n\nlast")
        file_ingest.start_file_ingest(
            file_ingest.watch_csv_folder(spark, f"{tmp_path}/drop"), store
        ).awaitTermination()
    ingested_df = file_ingest.landed_lines(store.current).select(
        "table_name", "line_no", "line_text"
    )
    assert sorted(map(tuple, ingested_df.collect())) == [
        (table, line_no, text)
        for table, first_line in (("leads", "monday"), ("outreach_attempts", "tuesday"))
        for line_no, text in ((2, first_line), (3, ""), (4, "last"))
    ]


def test_rejects_existing_output_without_checkpoint(spark, store, tmp_path):
    with store.release() as draft:
        draft.notes["batch_id"] = 7
    with pytest.raises(RuntimeError, match="checkpoint"):
        event_log.start_event_log(read_inbox(spark, str(tmp_path)), store)


def test_running_job_processes_new_files_and_cleans_up_scratch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    runner = RestartingJobRunner(spark, tmp_path, absence.start_deadline_alerts)
    store = Store(spark, runner.output)
    query = absence.start_deadline_alerts(
        read_inbox(spark, str(runner.inbox)), store, interval="100 milliseconds"
    )
    try:
        for expected_count, event in enumerate(
            [
                make_lead_event("L-1", "09:00"),
                heartbeat("H-1", monday_timestamp("10:00")),
            ]
        ):
            make_df(spark, [event], EVENTS).write.mode("append").parquet(
                str(runner.inbox)
            )
            query.processAllAvailable()
            assert absence.deadline_alerts(store.current).count() == expected_count
    finally:
        query.stop()
    assert not list((tmp_path / "shared").iterdir())


def test_retry_loop_alerts_report_each_hour_with_a_repeat_error_per_lead(
    spark, tmp_path
):
    def make_error(lead_id, timestamp, id_suffix=""):
        return attempt_event(
            f"T-{lead_id}-{timestamp}{id_suffix}",
            lead_id,
            timestamp,
            "sms",
            "failed_err30006_landline",
        )

    def make_errors(lead_id, *times):
        return [make_error(lead_id, monday_timestamp(time)) for time in times]

    runner = RestartingJobRunner(spark, tmp_path, retry_loops.start_retry_loop_alerts)
    first_batch = [
        *make_errors("redelivered", "12:10", "12:10"),
        *make_errors("across", "10:55"),
        *make_errors("late", "09:30"),
    ]
    assert retry_loops.retry_loop_alerts(
        runner.deliver(*first_batch, make_error("far ahead", at("2027-05-04")))
    ).isEmpty()
    release = runner.deliver(
        *make_errors("redelivered", "12:10"),
        *make_errors("across", "11:02"),
        *make_errors("hourly", "01:00", "02:00", "03:00"),
        *(
            make_error("same instant", monday_timestamp("15:20"), id_suffix)
            for id_suffix in "ab"
        ),
        make_error("late", at("2026-04-29 08:00")),
    )
    assert sorted(map(tuple, retry_loops.retry_loop_alerts(release).collect())) == [
        ("across", monday_timestamp("11:00"), monday_timestamp("11:02")),
        ("hourly", monday_timestamp("02:00"), monday_timestamp("02:00")),
        ("hourly", monday_timestamp("03:00"), monday_timestamp("03:00")),
        ("late", monday_timestamp("09:00"), monday_timestamp("09:30")),
        ("same instant", monday_timestamp("15:00"), monday_timestamp("15:20")),
    ]


def test_late_arriving_connect_creates_and_updates_alerts(spark, tmp_path, empty_dir):
    start_job, read_output = build_jobs(Tables(spark, empty_dir))[
        "stream_after_connect_alerts"
    ]
    runner = RestartingJobRunner(spark, tmp_path, start_job)
    connect_event = attempt_event(
        "C-2", "L-1", monday_timestamp("10:00"), status="completed"
    )
    calls = [
        attempt_event(f"T-{time}", "L-1", monday_timestamp(time))
        for time in ("10:00", "11:00")
    ]
    alerts_df = read_output(runner.deliver(connect_event, *calls))
    assert alerts_df.select("event_id", "connect_attempt_id").collect() == [
        ("T-11:00", "C-2")
    ]
    alerts_df = read_output(
        runner.deliver(
            attempt_event("C-1", "L-1", at("2026-05-01 09:00"), "sms", "completed")
        )
    )
    assert {
        row.event_id: row.connect_attempt_id for row in alerts_df.collect()
    } == dict.fromkeys(["C-2", "T-10:00", "T-11:00"], "C-1")
