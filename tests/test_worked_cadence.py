"""Test the person and cadence queries against hand-computed results, using seven synthetic leads for four people.

L-1  Acme  connected through the standard call, text, call cadence
L-2  Bolt  same person as L-1, connected through the same cadence by another agent
L-3  Acme  same person as L-1, received exactly 30 days after L-2, untouched
L-4  Bolt  called once, 20 minutes after receipt
L-5  Acme  same person and receipt time as L-4, texted before the call
L-6  Acme  no SMS consent, called three times; same email as L-4
L-7  Bolt  abandoned after a call and a text
"""

import pytest

from tests.made_up import make_empty_tables, lead
from tests.support import at, may_timestamp, run_examples, write_tables

LEADS = [
    lead("L-1", may_timestamp("04 09:00"), source="Acme", phone="312-555-0100"),
    lead(
        "L-2",
        may_timestamp("04 10:30"),
        source="Bolt",
        phone="+1 (312) 555-0100",
        property_zip="60602",
    ),
    lead("L-3", at("2026-06-03 10:30"), source="Acme", phone="312-555-0100"),
    lead(
        "L-4",
        may_timestamp("05 09:00"),
        source="Bolt",
        phone="3125550120",
        email="same@example.com",
    ),
    lead(
        "L-5",
        may_timestamp("05 09:00"),
        source="Acme",
        phone="312.555.0120",
        email=None,
    ),
    lead(
        "L-6",
        may_timestamp("05 10:00"),
        source="Acme",
        consent_sms=False,
        email="same@example.com",
    ),
    lead("L-7", may_timestamp("05 11:00"), source="Bolt"),
]
ATTEMPT_LOG = [
    ("L-1", "call", "04 09:05", "no_answer", "A-1"),
    ("L-1", "sms", "04 09:15", "delivered", "A-1"),
    ("L-1", "call", "04 12:00", "completed", "A-1"),
    ("L-2", "call", "04 10:40", "no_answer", "A-2"),
    ("L-2", "sms", "04 11:00", "delivered", "A-2"),
    ("L-2", "call", "04 14:30", "completed", "A-2"),
    ("L-4", "call", "05 09:20", "no_answer", "A-1"),
    ("L-5", "sms", "05 09:01", "delivered", "A-1"),
    ("L-5", "call", "05 09:30", "no_answer", "A-1"),
    ("L-6", "call", "05 10:05", "no_answer", "A-1"),
    ("L-6", "call", "05 11:00", "voicemail", "A-1"),
    ("L-6", "call", "05 12:00", "no_answer", "A-1"),
    ("L-7", "call", "05 11:05", "no_answer", "A-1"),
    ("L-7", "sms", "05 11:35", "delivered", "A-1"),
]
SCENARIOS = [
    ("baseline", 15, 3, 2, "America/Chicago", 8, 21),
    ("lenient", 30, 2, 2, "America/Chicago", 8, 21),
]
THRICE, TWICE = "+13125550100", "+13125550120"
UNCHANGED_OUTCOME_COUNTS = {"1. Untouched": 1, "4. Exhausted": 1, "5. Connected": 2}

# Each case is (query name, query parameters, selected columns, expected rows).
EXAMPLES = {
    "phones in any format make one person, and a tie goes to the least lead": (
        *("person_rollup", {}, "phone_e164 leads_for_person partners first_lead_id"),
        [
            (THRICE, 3, 2, "L-1"),
            (TWICE, 2, 2, "L-4"),
            ("+17735550006", 1, 1, "L-6"),
            ("+17735550007", 1, 1, "L-7"),
        ],
    ),
    "the dedupe window runs from the previous lead and includes its limit": (
        *(
            "person_lead_ranks",
            {},
            "lead_id person_lead_count person_lead_rank is_repeat_lead",
        ),
        [
            *(("L-1", 3, 1, False), ("L-2", 3, 2, True), ("L-3", 3, 3, True)),
            *(
                ("L-4", 2, 1, False),
                ("L-5", 2, 2, True),
                ("L-6", 1, 1, False),
                ("L-7", 1, 1, False),
            ),
        ],
    ),
    "normalized phones find more duplicates than raw ones or emails": (
        *(
            "identity_key_yield",
            {},
            "key_type distinct_keys shared_keys leads_on_shared_keys duplicate_rate",
        ),
        [
            ("raw_phone", 6, 1, 2, 1 / 6),
            ("phone_e164", 4, 2, 5, 0.5),
            ("email", 5, 1, 2, 0.2),
            ("name", 1, 1, 7, 1.0),
        ],
    ),
    "a repeat lead is compared with the one just before it": (
        "duplicate_lead_pairs",
        {},
        "lead_id previous_lead_id hours_apart different_partner different_zip different_agent both_connected",
        [
            ("L-2", "L-1", 1.5, True, True, True, True),
            ("L-3", "L-2", 720.0, True, True, None, False),
            ("L-5", "L-4", 0.0, True, False, False, False),
        ],
    ),
    "neither partner is first with a person sent at the same moment": (
        *("partner_overlap", {}, "source_a source_b shared_people a_first b_first"),
        [("Acme", "Bolt", 2, 1, 0)],
    ),
    "a connect on one lead makes later attempts on another one too many": (
        "person_over_contact",
        {},
        "phone_e164 leads attempts agents connected_leads first_connect_at attempts_after_connect",
        [
            (THRICE, 3, 6, 2, 2, may_timestamp("04 12:00"), 1),
            (TWICE, 2, 3, 1, 0, None, 0),
        ],
    ),
    "journeys rank by their leads and then by their text": (
        *("top_journeys", {}, "journey_rank leads what_happened"),
        [
            (1, 2, "call:no answer > text:delivered > call:connected"),
            (2, 1, "call:no answer"),
            (3, 1, "call:no answer > call:voicemail > call:no answer"),
            (4, 1, "call:no answer > text:delivered"),
            (5, 1, "no attempt logged"),
            (6, 1, "text:delivered > call:no answer"),
        ],
    ),
    "only a beginning of the dominant journey has stalled": (
        *("stalled_journeys", {}, "lead_id steps_done missing_step"),
        [("L-4", 1, "text:delivered"), ("L-7", 2, "call:connected")],
    ),
    "a text before the first call is no follow-up": (
        *("cadence_step_timing", {}, "step leads median_minutes"),
        [("first_call_to_text", 3, 20.0), ("receipt_to_second_call", 3, 180.0)],
    ),
    "touches are counted for the touched leads that never connected": (
        *("touch_histogram", {}, "touches leads share is_mode"),
        [(1, 1, 0.25, False), (2, 2, 0.5, True), (3, 1, 0.25, False)],
    ),
    "the promised order depends on consent to texts": (
        *("cadence_order_audit", {}, "source verdict leads"),
        [
            *(
                ("Acme", verdict, 1)
                for verdict in (
                    "as_promised",
                    "no_touch",
                    "wrong_order",
                    "extra_touches",
                )
            ),
            *(("Bolt", "as_promised", 1), ("Bolt", "stopped_short", 2)),
        ],
    ),
    "a lenient policy forgives the late call and the missing third touches": (
        "policy_sensitivity",
        {},
        "scenario handling_success_rate process_failure_rate sla_attainment cadence_completion",
        [
            ("baseline", 3 / 7, 4 / 7, 5 / 7, 0.25),
            ("lenient", 5 / 7, 2 / 7, 6 / 7, 0.75),
        ],
    ),
    "a shorter cadence moves leads from abandoned to exhausted": (
        *("policy_outcome_moves", {}, "scenario from_outcome to_outcome leads"),
        [
            *(
                (name, outcome, outcome, lead_count)
                for name, *_ in SCENARIOS
                for outcome, lead_count in UNCHANGED_OUTCOME_COUNTS.items()
            ),
            ("baseline", "3. Abandoned", "3. Abandoned", 3),
            *(
                ("lenient", "3. Abandoned", "3. Abandoned", 1),
                ("lenient", "3. Abandoned", "4. Exhausted", 2),
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    attempts = [
        (f"T-{n}", lead_id, channel, may_timestamp(attempted_at), *rest)
        for n, (lead_id, channel, attempted_at, *rest) in enumerate(ATTEMPT_LOG)
    ]
    tables = {
        "leads": LEADS,
        "outreach_attempts": attempts,
        "policy_scenarios": SCENARIOS,
    }
    return run_examples(
        spark,
        write_tables(tmp_path_factory.mktemp("cadence"), make_empty_tables() | tables),
        EXAMPLES,
    )


@pytest.mark.parametrize("title", EXAMPLES)
def test_query_returns_expected_rows(results, title):
    assert results[title].result() == sorted(EXAMPLES[title][-1])
