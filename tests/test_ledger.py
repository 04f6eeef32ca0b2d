"""Check the ledger against hand-computed results for 15 synthetic leads, and test its general invariants."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import desc

from followthrough import DEFAULT_POLICY, Policy
from followthrough.operators import kpis, ledger
from followthrough.operators.history import build_attempt_detail, build_stage_history
from followthrough.operators.views import (
    LedgerFilter,
    investigate_leads,
    build_overdue_queue,
    build_sorted_view,
)
from followthrough.sources.tables import Tables
from tests.made_up import lead
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    collect_dicts,
    write_tables,
)

LANDLINE = "failed_err30006_landline"


def may_timestamp(day_and_time):
    return day_and_time and at(f"2026-05-{day_and_time}")


LEADS = [
    lead("L-1", may_timestamp("04 09:00")),
    lead("L-2", may_timestamp("04 10:00")),
    lead("L-3", may_timestamp("06 11:00")),
    lead("L-4", may_timestamp("05 15:00"), property_zip="85032"),
    lead("L-5", may_timestamp("04 09:00")),
    lead("L-6", may_timestamp("04 09:00"), email=None, consent_sms=False),
    lead("L-7", may_timestamp("04 09:00"), consent_sms=None),
    lead("L-8", may_timestamp("04 09:00")),
    lead("L-9", may_timestamp("04 09:00"), phone="(312) 555-0109"),
    lead("L-10", may_timestamp("05 11:35"), source="beta", phone="+13125550109"),
    lead("L-11", may_timestamp("04 16:00"), source="beta", property_zip="30318"),
    lead(
        "L-12",
        may_timestamp("06 11:55"),
        source="beta",
        phone="1125550112",
        consent_sms=False,
    ),
    lead("L-13", may_timestamp("04 09:00"), source="beta", consent_sms=False),
    lead("L-14", may_timestamp("04 04:00"), source="beta", property_zip="89108"),
    lead("L-15", may_timestamp("06 14:00"), source="beta", property_zip="02108"),
]
ATTEMPT_LOG = [
    ("L-2", "sms", "04 10:05", LANDLINE),
    ("L-2", "sms", "04 10:12", LANDLINE),
    ("L-2", "sms", "04 10:19", LANDLINE),
    ("L-3", "call", "06 11:05:29", "no_answer"),
    ("L-4", "call", "05 15:15:29", "voicemail"),
    ("L-4", "sms", "05 15:30", "delivered"),
    ("L-5", "call", "04 09:15:30", "no_answer"),
    ("L-5", "sms", "04 09:30", "delivered"),
    ("L-5", "call", "04 15:00", "no_answer"),
    ("L-6", "call", "04 09:07", "no_answer"),
    ("L-6", "call", "04 20:59", "voicemail"),
    ("L-7", "call", "04 09:03", "no_answer"),
    ("L-7", "sms", "04 09:20", "delivered"),
    ("L-8", "call", "04 09:04", "completed"),
    ("L-8", "call", "04 15:00", "no_answer"),
    ("L-9", "call", "04 09:06", "no_answer"),
    ("L-9", "sms", "04 09:20", "delivered"),
    ("L-9", "call", "04 14:10", "completed"),
    ("L-10", "call", "05 11:40", "no_answer"),
    ("L-11", "call", "04 20:00", "completed"),
    ("L-12", "call", "06 12:00", "no_answer"),
    ("L-13", "sms", "04 09:10", LANDLINE),
    ("L-14", "call", "04 09:59", "no_answer"),
    ("L-14", "sms", "04 09:59", LANDLINE),
]
ATTEMPTS = [
    (f"T-{index:02}", lead_id, channel, may_timestamp(time), status, f"A-{index}")
    for index, (lead_id, channel, time, status) in enumerate(ATTEMPT_LOG)
]

# Outcome, minutes to first touch, next action prefix, due time, action status and hours overdue.
EXPECTED_EVALUATIONS = {
    "L-1": ("1. Untouched", None, "Route", "04 09:15", "Overdue 24h+", 51),
    "L-2": ("2. Dead-end", None, "Call instead", "04 10:24", "Overdue 24h+", 50),
    "L-3": ("3. Abandoned", 5, "Send", "06 11:25:29", "Overdue", 1),
    "L-4": ("3. Abandoned", 15, "Place", "05 21:00", "Overdue 1h+", 15),
    "L-5": ("4. Exhausted", 16, "None: cadence", None, "Complete", None),
    "L-6": ("4. Exhausted", 7, "None: cadence", None, "Complete", None),
    "L-7": ("4. Exhausted", 3, "Stop texting", None, "Complete", None),
    "L-8": ("5. Connected", 4, "Close out", None, "Complete", None),
    "L-9": ("5. Connected", 6, "Suppress", None, "Complete", None),
    "L-10": ("3. Abandoned", 5, "Send", "05 12:00", "Overdue 1h+", 24),
    "L-11": ("5. Connected", 240, "None: connected", None, "Complete", None),
    "L-12": ("3. Abandoned", 5, "Place", "06 17:55", "Not yet due", None),
    "L-13": ("2. Dead-end", None, "Call instead", "04 09:15", "Overdue 24h+", 51),
    "L-14": ("3. Abandoned", 359, "Place", "04 10:00", "Overdue 24h+", 50),
    "L-15": ("1. Untouched", None, "Route", "06 14:15", "Not yet due", None),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("cases"),
            {"leads": LEADS, "outreach_attempts": ATTEMPTS},
        ),
    )


@pytest.fixture(scope="module")
def built(tables):
    return ledger.build_ledger(
        tables.leads, tables.attempts, tables.zip_timezones
    ).cache()


@pytest.fixture(scope="module")
def rows(built):
    return index_by_key(built, "lead_id")


def numbers(rows):
    return sorted(int(row["lead_id"][2:]) for row in rows)


@pytest.mark.parametrize("lead_id", EXPECTED_EVALUATIONS)
def test_lead_evaluation_matches_expected(rows, lead_id):
    outcome, minutes, action_prefix, due, status, hours = EXPECTED_EVALUATIONS[lead_id]
    row = rows[lead_id]
    assert (row["primary_outcome"], row["minutes_to_first_touch"]) == (outcome, minutes)
    assert row["next_expected_action"].startswith(action_prefix)
    assert (
        row["next_action_due_at"],
        row["next_action_status"],
        row["hours_overdue"],
    ) == (may_timestamp(due), status, hours)


@pytest.mark.parametrize(
    ("column", "value", "leads"),
    [
        ("sla_status", "Late", [5, 11, 14]),
        ("first_touch_bucket", "4. 1-4 hrs", [11]),
        ("flag_quiet_hours_risk", True, [11, 14]),
        ("flag_unusable_contact", True, [6, 12]),
        ("flag_repeat_lead", True, [10]),
        ("critical_exception", "No outreach", [1, 15]),
        ("critical_exception", "Consent violation", [7, 13]),
        ("critical_exception", "Unrecoverable contact path", [2]),
        ("critical_exception", "Duplicate / over-contact", [8, 9, 10]),
        ("lifecycle_status_should_be", "merged", [10]),
        ("lifecycle_status_should_be", "nurture", [5, 6, 7]),
        ("lead_age_hours", -2, [15]),
        ("agent_id", "A-22", [14]),
        ("what_happened", "call:no answer > text:failed (landline)", [14]),
    ],
)
def test_column_value_matches_expected_leads(rows, column, value, leads):
    assert numbers(row for row in rows.values() if row[column] == value) == leads


def test_scorecard_metrics(built):
    assert tuple(kpis.build_scorecard(built).first()) == pytest.approx(
        (15, 4 / 15, 9 / 15, 8 / 15, 3 / 8, 3 / 15, 8)
    )


def test_ledger_has_49_columns_and_no_contact_details(built):
    assert len(built.columns) == 49
    assert not {"first_name", "last_name", "phone", "phone_e164", "email"} & set(
        built.columns
    )


def test_custom_policy_changes_evaluations(tables):
    policy = Policy(
        sla_minutes=16,
        cadence_with_sms=("call", "sms"),
        allowed_hours=(7, 22),
        text_due_minutes=60,
    )
    rows = index_by_key(
        ledger.build_ledger(
            tables.leads, tables.attempts, tables.zip_timezones, policy
        ),
        "lead_id",
    )
    assert rows["L-5"]["sla_status"] == "Met"
    assert (rows["L-4"]["primary_outcome"], rows["L-4"]["expected_cadence"]) == (
        "4. Exhausted",
        "call > text",
    )
    assert (rows["L-3"]["next_action_due_at"], rows["L-3"]["next_action_status"]) == (
        may_timestamp("06 12:05:29"),
        "Not yet due",
    )
    assert not any(row["flag_quiet_hours_risk"] for row in rows.values())


@pytest.mark.parametrize(
    "setting",
    [{"sla_minutes": 0}, {"cadence_with_sms": ("fax",)}, {"allowed_hours": (21, 8)}],
)
def test_invalid_policy_is_rejected(setting):
    with pytest.raises(ValueError):
        replace(DEFAULT_POLICY, **setting)


def test_empty_attempt_log_requires_as_of_to_mark_leads_overdue(tables):
    no_attempts = tables.attempts.limit(0)
    for as_of, status in (
        (None, "Not yet due"),
        (may_timestamp("20 00:00"), "Overdue 24h+"),
    ):
        evaluations = collect_dicts(
            ledger.evaluate_leads(tables.leads, no_attempts, as_of=as_of)
        )
        assert {(row["as_of"], row["next_action_status"]) for row in evaluations} == {
            (as_of, status)
        }


@pytest.mark.parametrize(
    ("selection", "leads"),
    [
        (LedgerFilter(), list(range(1, 16))),
        (LedgerFilter(lead_ids=["1", "L-10", "L-", "99"]), [1, 10]),
        (LedgerFilter(sources=[]), []),
        (LedgerFilter(received=(date(2026, 5, 5), date(2026, 5, 5))), [4, 10]),
        (LedgerFilter(received=(date(2026, 5, 6), None), sources=["beta"]), [12, 15]),
        (
            LedgerFilter(outcomes=["3. Abandoned"], action_statuses=["Overdue 1h+"]),
            [4, 10],
        ),
        (LedgerFilter(sms_consents=["Not captured"]), [7]),
    ],
)
def test_filters(built, selection, leads):
    assert numbers(collect_dicts(built.where(selection.condition()))) == leads


def test_queue_is_ordered_by_earliest_deadline(built):
    queue = collect_dicts(build_overdue_queue(built).orderBy("queue_position"))
    assert [row["lead_id"] for row in queue] == [
        "L-1",
        "L-13",
        "L-14",
        "L-2",
        "L-10",
        "L-4",
        "L-3",
    ]


def test_view_sorts_by_column_not_in_output(built):
    positions = index_by_key(build_sorted_view(built, ["received_at"]), "sort_position")
    assert (positions[1]["lead_id"], positions[15]["lead_id"]) == ("L-14", "L-15")


def test_search_derives_duplicate_flag_and_as_of_from_unfiltered_data(tables):
    results = index_by_key(
        investigate_leads(
            tables.leads, tables.attempts, tables.zip_timezones, ["1", "10", "L-10"]
        ),
        "lead_id",
    )
    assert (results["L-1"]["attempt_number"], results["L-1"]["attempt_id"]) == (0, None)
    assert (
        results["L-10"]["flag_duplicate_journey"],
        results["L-10"]["next_action_status"],
    ) == (True, "Overdue 1h+")


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture(scope="module")
def odd_rows(odd):
    return collect_dicts(
        ledger.build_ledger(odd.leads, odd.attempts, odd.zip_timezones)
    )


def test_ledger_invariants(odd, odd_rows):
    assert (
        len({row["lead_id"] for row in odd_rows}) == len(odd_rows) == odd.leads.count()
    )
    assert sum(row["attempts"] for row in odd_rows) == odd.attempts.count()
    assert len({row["primary_outcome"] for row in odd_rows}) == 5
    for row in odd_rows:
        assert (
            row["attempts"]
            == row["reachable_attempts"] + row["failed_attempts"]
            == row["calls"] + row["texts"]
        )
        assert row["attempts"] == row["what_happened"].count(":")
        assert (row["next_action_due_at"] is not None) == (
            row["outcome_group"] == "Process failure"
        )
        assert row["is_critical_exception"] == (row["critical_exception"] != "None")


def test_ledger_is_independent_of_row_order_partitioning_and_session_timezone(
    strained_spark, odd_dir, odd_rows
):
    tables = Tables(strained_spark, odd_dir)
    leads = tables.leads.repartition(5)
    attempts = tables.attempts.orderBy(desc("status")).repartition(7, "agent_id")
    assert_same_rows(
        ledger.build_ledger(leads, attempts, tables.zip_timezones), odd_rows
    )


def test_attempt_flags_and_current_stage_match_ledger(odd, odd_rows):
    detail = collect_dicts(
        build_attempt_detail(odd.leads, odd.attempts, odd.zip_timezones)
    )
    flags = {
        "outside_quiet_hours": "flag_quiet_hours_risk",
        "sms_without_consent": "flag_consent_violation",
        "after_connect": "flag_contact_after_connect",
    }
    for attempt_flag, lead_flag in flags.items():
        assert {row["lead_id"] for row in detail if row[attempt_flag]} == {
            row["lead_id"] for row in odd_rows if row[lead_flag]
        }
    current_stages = index_by_key(
        build_stage_history(odd.leads, odd.attempts).where("left_at IS NULL"), "lead_id"
    )
    assert all(
        current_stages[row["lead_id"]]["stage"] == row["current_stage"]
        for row in odd_rows
    )
