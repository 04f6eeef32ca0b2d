"""Test queries against hand-computed results, using seven synthetic leads from two partners.

L-1  Acme  abandoned after a call and a text
L-2  Acme  untouched
L-3  Acme  untouched, no call consent
L-4  Bolt  a landline, texted three times without consent
L-5  Bolt  connected late, four hours after receipt, and called again at night
L-6  Bolt  same person as L-4, received two days later, one failed text
L-7  Acme  connected immediately by text; withdraws consent and is texted again
"""

from datetime import date

import pytest

from followthrough.jobs.kpi_history import KPI_HISTORY
from followthrough.jobs.sweeps import QUEUE
from followthrough.operators.views import LedgerFilter
from followthrough.plans.catalog import discover_queries
from followthrough.sources.store import Store
from tests.made_up import attempt_event, make_empty_tables, lead, lead_event
from tests.support import (
    at,
    may_timestamp,
    run_examples,
    stopped_before_publishing,
    values,
    write_tables,
)

QUERIES = discover_queries()
LANDLINE_ERROR_STATUS = "failed_err30006_landline"

LEADS = [
    lead("L-1", may_timestamp("04 09:00"), source="Acme"),
    lead("L-2", may_timestamp("04 22:00"), source="Acme"),
    lead("L-3", may_timestamp("06 10:00"), source="Acme", consent_call=False),
    lead("L-4", may_timestamp("04 10:00"), source="Bolt", consent_sms=None),
    lead("L-5", may_timestamp("04 10:00"), source="Bolt"),
    lead("L-6", may_timestamp("06 10:00"), source="Bolt", phone="(773) 555-0004"),
    lead("L-7", may_timestamp("04 12:00"), source="Acme"),
]
CONTACT_ATTEMPTS = [
    ("L-1", "call", "04 09:05", "no_answer"),
    ("L-1", "sms", "04 09:15", "delivered"),
    ("L-4", "sms", "04 10:01", LANDLINE_ERROR_STATUS),
    ("L-4", "sms", "04 10:02", LANDLINE_ERROR_STATUS),
    ("L-4", "sms", "04 10:03", LANDLINE_ERROR_STATUS),
    ("L-5", "call", "04 14:00", "completed"),
    ("L-5", "call", "05 02:00", "no_answer"),
    ("L-6", "sms", "06 10:01", LANDLINE_ERROR_STATUS),
    ("L-7", "sms", "04 12:02", "completed"),
    ("L-7", "sms", "05 12:00", "delivered"),
]
MONDAY = date(2026, 5, 4)
WEDNESDAY = date(2026, 5, 6)
ABANDONED_FILTER = LedgerFilter(outcomes=["3. Abandoned"])
ACME = LedgerFilter(sources=["Acme"])
BOLT = LedgerFilter(sources=["Bolt"])

# Each case is (query name, query parameters, selected columns, expected rows).
QUERY_TEST_CASES = {
    "a click on abandoned shows where the cadence stopped": (
        *(
            "sorted_ledger_view",
            {"selection": ABANDONED_FILTER},
            "lead_id what_happened",
        ),
        [("L-1", "call:no answer > text:delivered")],
    ),
    "a partner's outcomes show its untouched leads": (
        *("outcome_distribution", {"selection": ACME}, "primary_outcome leads share"),
        [
            ("1. Untouched", 2, 0.5),
            ("3. Abandoned", 1, 0.25),
            ("5. Connected", 1, 0.25),
        ],
    ),
    "a searched lead keeps its place in the queue": (
        *(
            "exception_queue",
            {"selection": LedgerFilter(lead_ids=["2"])},
            "lead_id queue_position what_happened",
        ),
        [("L-2", 3, "no attempt logged")],
    ),
    "a searched lead shows its history": (
        *(
            "lead_lookup",
            {"terms": ["1"], "as_of": may_timestamp("04 15:30")},
            "attempt_number channel next_action_status",
        ),
        [(1, "call", "Overdue"), (2, "sms", "Overdue")],
    ),
    "a partner's late leads sort first": (
        *(
            "sorted_ledger_view",
            {"selection": BOLT},
            "sort_position lead_id sla_status",
        ),
        [(1, "L-5", "Late"), (2, "L-4", "No touch"), (3, "L-6", "No touch")],
    ),
    "the scorecard follows a filter on the clock": (
        "partner_scorecard",
        {
            "selection": LedgerFilter(action_statuses=["Overdue 1h+"]),
            "as_of": may_timestamp("06 12:00"),
        },
        *("source leads", [("Acme", 1), ("Bolt", 1)]),
    ),
    "the backlog ages without attempts": (
        *(
            "backlog_age",
            {"as_of": may_timestamp("07 22:00")},
            "source waiting past_sla oldest_age_hours",
        ),
        [("Acme", 2, 2, 72)],
    ),
    "breaches": (
        *("compliance_counts", {}, "source rule attempts leads"),
        [
            ("Bolt", "outside_ops_hours", 1, 1),
            ("Bolt", "overnight", 1, 1),
            ("Bolt", "quiet_hours", 1, 1),
            ("Bolt", "sms_consent_unknown", 3, 1),
        ],
    ),
    "retried texts": (
        *(
            "terminal_sms_retries",
            {},
            "lead_id wasted_attempts retries called_afterwards",
        ),
        [("L-4", 3, 2, False), ("L-6", 1, 0, False)],
    ),
    "second calls at night": (
        *(
            "quiet_hours_by_receipt_hour",
            {},
            "received_hour leads second_calls quiet_second_calls",
        ),
        [(9, 1, 0, 0), (10, 4, 1, 1), (12, 1, 0, 0), (22, 1, 0, 0)],
    ),
    "a landline that was known": (
        *(
            "known_landlines",
            {},
            "phone_e164 known_since leads later_leads avoidable_texts",
        ),
        [("+17735550004", may_timestamp("04 10:01"), 2, 1, 1)],
    ),
    "a repeat after two days": (
        *(
            "dedupe_window_sensitivity",
            {},
            "window_days repeat_leads from_other_partner",
        ),
        [(1, 0, 0), (7, 1, 0), (30, 1, 0), (90, 1, 0)],
    ),
    "a call of thirty seconds": (
        *(
            "connect_length_sensitivity",
            {"min_seconds": [30, 31]},
            "min_seconds leads connected too_short",
        ),
        [(30, 1, 1, 0), (31, 1, 0, 1)],
    ),
    "actions wait for the morning or are withheld": (
        *("gated_actions", {}, "lead_id allowed_at skip_reason"),
        [
            ("L-1", may_timestamp("04 15:00"), None),
            ("L-2", may_timestamp("05 08:00"), None),
            ("L-3", None, "no_call_consent"),
            ("L-4", may_timestamp("04 10:08"), None),
            ("L-6", may_timestamp("06 10:06"), None),
        ],
    ),
    "listed prices and assumed ones": (
        *(
            "leakage_cost",
            {},
            "source has_own_prices revenue_at_risk wasted_lead_spend consent_exposure",
        ),
        [
            ("Acme", True, 2 * 0.25 * 1000, 3 * 10, 0),
            ("Bolt", False, 1 * 0.05 * 3000, 2 * 40, 3 * 500),
        ],
    ),
    "guards": (
        *(
            "guardrail_backtest",
            {},
            "source guard blocked_attempts critical_exceptions",
        ),
        [
            *(("Acme", guard, 1, 2) for guard in ("all", "stop_on_connect")),
            *(
                ("Acme", guard, 0, 3)
                for guard in ("circuit_breaker", "consent", "none", "quiet_hours")
            ),
            *(("Bolt", guard, 1, 2) for guard in ("quiet_hours", "stop_on_connect")),
            ("Bolt", "all", 4, 2),
            ("Bolt", "circuit_breaker", 2, 3),
            ("Bolt", "consent", 3, 3),
            ("Bolt", "none", 0, 3),
        ],
    ),
    "consent at the time of sending": (
        *("send_time_consent_audit", {}, "lead_id verdict"),
        [
            *((f"L-{n}", "consented") for n in (1, 6, 7)),
            *[("L-4", "not_captured")] * 3,
            ("L-7", "withdrawn"),
        ],
    ),
    "every lead is accounted for": (
        *(
            "reconciliation_funnel",
            {},
            "source leads_worked attempts_logged untouched dead_end abandoned connected",
        ),
        [("Acme", 2, 4, 2, 0, 1, 1), ("Bolt", 3, 6, 0, 2, 0, 1)],
    ),
    "the median of two latencies lies between them": (
        *(
            "latency_by_partner",
            {},
            "source sla_status leads min_minutes median_minutes max_minutes",
        ),
        [
            ("Acme", "Met", 2, 2, 3.5, 5),
            ("Bolt", "Late", 1, 240, 240, 240),
            *(
                (partner, "No touch", 2, None, None, None)
                for partner in ("Acme", "Bolt")
            ),
        ],
    ),
    "a day is compared with the week before": (
        *(
            "partner_daily_trend",
            {},
            "source received_date failure_rate prior_leads prior_failure_rate",
        ),
        [
            ("Acme", MONDAY, 2 / 3, 0, None),
            ("Acme", WEDNESDAY, 1, 3, 2 / 3),
            ("Bolt", MONDAY, 0.5, 0, None),
            ("Bolt", WEDNESDAY, 1, 2, 0.5),
        ],
    ),
    "a day without leads uses up the days before": (
        *("partner_daily_trend", {"prior_days": 1}, "prior_leads"),
        [(0,)] * 4,
    ),
    "neighbouring ids that failed alike": (
        *(
            "failure_id_blocks",
            {"min_length": 1},
            "first_number last_number source failure last_received_at",
        ),
        [
            (2, 3, "Acme", "untouched", may_timestamp("06 10:00")),
            (5, 5, "Bolt", "late", may_timestamp("04 10:00")),
        ],
    ),
    "equal receipts are not out of order": (
        *("batch_signatures", {}, "source on_the_hour out_of_order out_of_order_share"),
        [("Acme", 4, 1, 0.25), ("Bolt", 3, 0, 0)],
    ),
    "untouched leads have no agent": (
        *(
            "outcome_spread",
            {},
            "primary_outcome leads agents partners top_agent_share top_partner_share",
        ),
        [
            ("1. Untouched", 2, 0, 1, None, 1),
            ("2. Dead-end", 2, 1, 1, 1, 1),
            ("3. Abandoned", 1, 1, 1, 1, 1),
            ("5. Connected", 2, 1, 2, 1, 0.5),
        ],
    ),
    "one agent's work": (
        *(
            "agent_workload",
            {},
            "agent_id attempts leads_attempted leads_owned connected abandoned",
        ),
        [("A-1", 10, 5, 5, 2, 1)],
    ),
    "a single call at night is a run": (
        *("agent_off_hours_runs", {}, "run_start run_end attempts leads"),
        [(may_timestamp("05 02:00"), may_timestamp("05 02:00"), 1, 1)],
    ),
    "a call as long as the limit is short": (
        *(
            "call_duration_watch",
            {"short_call_seconds": 30},
            "calls avg_duration_seconds short_calls connect_share",
        ),
        [(1, 30, 1, 1)],
    ),
    "phone formats": (
        *("phone_format_profile", {}, "source phone_format leads invalid_leads"),
        [
            ("Acme", "digits_only", 4, 0),
            ("Bolt", "digits_only", 2, 0),
            ("Bolt", "parenthesized", 1, 0),
        ],
    ),
    "even a failed attempt makes a new status stale": (
        *("lead_quality_flags", {}, "lead_id flag_consent_unknown flag_status_stale"),
        [
            ("L-2", False, False),
            ("L-3", False, False),
            *((f"L-{n}", n == 4, True) for n in (1, 4, 5, 6, 7)),
        ],
    ),
    "a falling null rate is no drift": (
        "null_rate_drift",
        {"min_leads": 1, "min_rise": 0},
        "source received_date column_name null_rate prior_null_rate drifted",
        [
            *(
                ("Acme", MONDAY, column, 0, None, False)
                for column in ("consent_sms", "email")
            ),
            *(
                ("Acme", WEDNESDAY, column, 0, 0, True)
                for column in ("consent_sms", "email")
            ),
            ("Bolt", MONDAY, "consent_sms", 0.5, None, False),
            ("Bolt", MONDAY, "email", 0, None, False),
            ("Bolt", WEDNESDAY, "consent_sms", 0, 0.5, False),
            ("Bolt", WEDNESDAY, "email", 0, 0, True),
        ],
    ),
    "a null is no distinct value": (
        *(
            "column_profile",
            {},
            "row_count column_name null_count distinct_count top_count",
        ),
        [
            *((7, name, 0, 7, 1) for name in ("lead_id", "phone", "email")),
            *(
                (7, name, 0, 1, 7)
                for name in (
                    "first_name",
                    "last_name",
                    "property_zip",
                    "lead_type",
                    "status",
                )
            ),
            (7, "source", 0, 2, 4),
            (7, "received_at", 0, 5, 2),
            (7, "consent_sms", 1, 1, 6),
            (7, "consent_call", 0, 2, 6),
            *((10, name, 0, 10, 1) for name in ("attempt_id", "attempted_at")),
            (10, "lead_id", 0, 5, 3),
            (10, "channel", 0, 2, 7),
            (10, "status", 0, 4, 4),
            (10, "agent_id", 0, 1, 10),
        ],
    ),
    "unknown consent is listed as a value": (
        *("value_frequencies", {}, "column_name value row_count"),
        [
            *(("source", "Acme", 4), ("source", "Bolt", 3)),
            *(("consent_sms", "true", 6), ("consent_sms", "null", 1)),
            *(("consent_call", "true", 6), ("consent_call", "false", 1)),
            *(
                ("property_zip", "60601", 7),
                ("lead_type", "seller", 7),
                ("status", "new", 7),
            ),
            *(("channel", "call", 3), ("channel", "sms", 7), ("agent_id", "A-1", 10)),
            *(
                ("status", status, 2)
                for status in ("no_answer", "delivered", "completed")
            ),
            ("status", LANDLINE_ERROR_STATUS, 4),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    attempts = [
        (f"T-{n}", lead_id, channel, may_timestamp(attempted_at), status, "A-1")
        for n, (lead_id, channel, attempted_at, status) in enumerate(CONTACT_ATTEMPTS)
    ]
    tables = {
        "leads": LEADS,
        "outreach_attempts": attempts,
        "lead_events": [
            lead_event(
                "E-1", lead("L-7", may_timestamp("05 12:00"), consent_sms=False)
            ),
            attempt_event(
                "E-2",
                "L-7",
                may_timestamp("05 12:30"),
                status="completed",
                duration_seconds=30,
            ),
        ],
        "partner_prices": [("ACME ", 10.0, 0.25, 1000.0)],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), make_empty_tables() | tables)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_examples(spark, data_dir, QUERY_TEST_CASES)


@pytest.mark.parametrize("title", QUERY_TEST_CASES)
def test_query_returns_expected_rows(results, title):
    assert results[title].result() == sorted(QUERY_TEST_CASES[title][-1])


def test_backfill_overwrites_only_requested_dates(spark, data_dir, tmp_path):
    for start_day, end_day in ((4, 6), (6, 7)):
        dates = (date(2026, 5, start_day), date(2026, 5, end_day))
        QUERIES["kpi_history_backfill"](
            spark, data_dir, output_dir=str(tmp_path), dates=dates
        )
    assert values(
        Store(spark, tmp_path).read(KPI_HISTORY),
        "source as_of leads critical_exceptions overdue",
    ) == [
        ("Acme", may_timestamp("05"), 3, 1, 2),
        ("Acme", may_timestamp("06"), 3, 2, 2),
        ("Acme", may_timestamp("07"), 4, 3, 3),
        ("Bolt", may_timestamp("05"), 2, 1, 1),
        ("Bolt", may_timestamp("06"), 2, 2, 1),
        ("Bolt", may_timestamp("07"), 3, 3, 2),
    ]


def test_queue_sweep_logs_each_escalation_once_across_crashes_and_reruns(
    spark, data_dir, tmp_path
):
    def run_sweep(as_of):
        return QUERIES["queue_sweep"](
            spark, data_dir, output_dir=str(tmp_path), as_of=may_timestamp(as_of)
        )

    run_sweep("04 10:30")
    with stopped_before_publishing():
        run_sweep("04 15:30")
    run_sweep("04 15:30")
    assert values(
        run_sweep("04 15:30"), "as_of lead_id previous_status next_action_status"
    ) == [
        (may_timestamp("04 10:30"), "L-4", None, "Overdue"),
        (may_timestamp("04 15:30"), "L-1", "Not yet due", "Overdue"),
        (may_timestamp("04 15:30"), "L-4", "Overdue", "Overdue 1h+"),
    ]
    assert values(Store(spark, tmp_path).read(QUEUE), "queue_position lead_id") == [
        (1, "L-4"),
        (2, "L-1"),
    ]


def test_median_latency_is_exact_for_sentinel_date(spark, tmp_path):
    sentinel_date = at("9999-12-31")
    tables = {
        "leads": LEADS[:1],
        "outreach_attempts": [
            ("T-1", "L-1", "call", sentinel_date, "no_answer", "A-1")
        ],
    }
    latency_df = QUERIES["latency_by_partner"](spark, write_tables(tmp_path, tables))
    expected_minutes = (sentinel_date - may_timestamp("04 09:00")).total_seconds() / 60
    assert values(latency_df, "sla_status min_minutes median_minutes") == [
        ("Late", None, expected_minutes)
    ]
