"""Test the intake and routing controls against hand-computed results. Rows are synthetic, some deliberately invalid.

L-1  Acme  routed (with a duplicate routing record) and called
L-2  Acme  routed after an hour and a half, never called
L-3  Acme  skipped by the router
L-4  Acme  queued and never routed
L-5  Bolt  never queued
"""

import pytest

from tests.made_up import make_empty_tables, lead
from tests.support import may_timestamp, run_examples, write_tables


def delivery(
    delivery_id, source, partner_lead_id, batch_id, ingested_at, lead_id, **overrides
):
    record = (
        lead(
            lead_id,
            "2026-05-05 8:00",
            source=source,
            consent_sms="yes",
            consent_call="1",
        )
        | overrides
    )
    envelope = {
        "delivery_id": delivery_id,
        "partner_lead_id": partner_lead_id,
        "batch_id": batch_id,
    }
    return {**envelope, "ingested_at": may_timestamp(ingested_at), **record}


TABLES = {
    "leads": [
        *(
            lead(lead_id, may_timestamp("04 09:00"), source="Acme")
            for lead_id in ("L-1", "L-2", "L-3")
        ),
        lead("L-4", may_timestamp("04 10:00"), source="Acme"),
        lead("L-5", may_timestamp("04 09:00"), source="Bolt"),
    ],
    "outreach_attempts": [
        ("T-1", "L-1", "call", may_timestamp("04 09:50"), "no_answer", "A-1")
    ],
    "routing_hops": [
        ("L-1", 1, may_timestamp("04 09:10"), may_timestamp("04 09:20"), "desk", None),
        ("L-1", 1, may_timestamp("04 09:10"), may_timestamp("04 09:20"), "desk", None),
        ("L-2", 1, may_timestamp("04 09:30"), may_timestamp("04 11:00"), "desk", None),
        ("L-3", 2, may_timestamp("04 10:00"), None, None, "duplicate"),
        ("L-4", 2, may_timestamp("04 11:00"), None, None, None),
    ],
    "batch_manifests": [
        (1, "Acme", may_timestamp("04 08:00"), 5),
        (1, "Acme", may_timestamp("04 08:30"), 2),
        (2, "Acme", may_timestamp("04 08:00"), 3),
        (3, "Bolt", may_timestamp("04 08:00"), None),
        (4, "Bolt", may_timestamp("05 08:00"), 1),
    ],
    "lead_deliveries": [
        delivery(1, "Bolt", "P-1", 4, "05 09:00", "L-11"),
        delivery(2, "Bolt", "P-1", 4, "05 09:05", "L-11"),
        delivery(3, "Bolt", "P-2", 4, "05 10:00", "L-12", lead_type=" Buyer "),
        delivery(
            4,
            "Acme",
            "P-1",
            5,
            "05 11:00",
            "L-13",
            phone=None,
            property_zip="60601-1234",
        ),
        delivery(5, "Bolt", "P-3", None, "05 12:00", "L-14", received_at="pending"),
        delivery(6, "Bolt", "P-3", None, "05 13:00", "L-14"),
    ],
}

# Each case is (query name, query parameters, selected columns, expected rows).
CONTROL_TEST_CASES = {
    "the latest manifest is held against the distinct leads that landed": (
        *(
            "manifest_reconciliation",
            {},
            "batch_id source expected_rows landed_rows missing_rows verdict",
        ),
        [
            (1, "Acme", 2, 2, 0, "complete"),
            (2, "Acme", 3, 2, 1, "short"),
            (3, "Bolt", None, 0, None, "no_count"),
            (4, "Bolt", 1, 2, -1, "over"),
            (5, None, None, 1, None, "no_manifest"),
        ],
    ),
    "a parked delivery names all its faults, and a retry is none": (
        *("delivery_quarantine", {}, "delivery_id accepted reasons"),
        [
            *((delivery_id, True, []) for delivery_id in (1, 2, 6)),
            (3, False, ["domain:lead_type"]),
            (4, False, ["domain:property_zip", "not_null:phone"]),
            (5, False, ["type:received_at"]),
        ],
    ),
    "a replay releases only what the repairs mend in full": (
        *(
            "dead_letter_replay",
            {},
            "delivery_id lead_type property_zip released reasons",
        ),
        [
            (3, "buyer", "60601", True, []),
            (4, "seller", "60601", False, ["not_null:phone"]),
            (5, "seller", "60601", False, ["type:received_at"]),
        ],
    ),
    "a record that comes again mended stops ageing": (
        *("dead_letter_depth", {}, "source reason parked unresolved oldest_age_hours"),
        [
            ("Acme", "domain:property_zip", 1, 1, 2.0),
            ("Acme", "not_null:phone", 1, 1, 2.0),
            ("Bolt", "domain:lead_type", 1, 1, 3.0),
            ("Bolt", "type:received_at", 1, 0, None),
        ],
    ),
    "retries collapse into the first delivery, but not across partners": (
        *("dedupe_deliveries", {}, "delivery_id copies last_ingested_at"),
        [
            (1, 2, may_timestamp("05 09:05")),
            (3, 1, may_timestamp("05 10:00")),
            (4, 1, may_timestamp("05 11:00")),
            (5, 2, may_timestamp("05 13:00")),
        ],
    ),
    "every loss shows at its hop": (
        "hop_reconciliation",
        {},
        "source sent ingested routed attempted not_ingested not_routed routed_not_attempted",
        [("Acme", 5, 4, 2, 1, 1, 2, 1), ("Bolt", 1, 1, 0, 0, 0, 1, 0)],
    ),
    "a hop is measured once per lead that has both its ends": (
        *("hop_delays", {}, "source hop leads median_minutes max_minutes"),
        [
            ("Acme", "delivery", 4, 45.0, 60.0),
            ("Acme", "routing", 2, 50.0, 90.0),
            ("Acme", "dialing", 1, 30.0, 30.0),
        ],
    ),
    "each untouched lead shows where it stopped": (
        *("untouched_lead_causes", {}, "lead_id cause skip_reason last_ingested_at"),
        [
            ("L-2", "routed_not_dialed", None, may_timestamp("04 09:30")),
            ("L-3", "skipped", "duplicate", may_timestamp("04 10:00")),
            ("L-4", "unassigned", None, may_timestamp("04 11:00")),
            ("L-5", "never_queued", None, None),
        ],
    ),
    "a message waits from its ingestion until just before its routing, unless it is skipped": (
        *(
            "routing_queue_history",
            {},
            "at_hour lagging never_routed oldest_lag_minutes",
        ),
        [
            (may_timestamp("04 09:00"), 0, 0, None),
            (may_timestamp("04 10:00"), 1, 0, 30.0),
            (may_timestamp("04 11:00"), 0, 1, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_examples(
        spark,
        write_tables(tmp_path_factory.mktemp("controls"), make_empty_tables() | TABLES),
        CONTROL_TEST_CASES,
    )


@pytest.mark.parametrize("title", CONTROL_TEST_CASES)
def test_query_returns_expected_rows(results, title):
    assert results[title].result() == sorted(CONTROL_TEST_CASES[title][-1])
