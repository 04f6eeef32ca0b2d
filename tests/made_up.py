"""Synthetic input tables for the tests. No name, number or address here is real.

The edge-case tables are small but cover skewed keys (one lead and one phone each account for a third of their
table), ties, timestamps on every boundary and within both DST transitions, and deliberately corrupted text.
"""

import random
from datetime import datetime, timedelta

from followthrough.sources.schemas import ATTEMPTS, LEADS

ZIP_ZONES = [
    ("30318", "America/New_York"),
    ("85032", "America/Phoenix"),
    ("89108", "America/Los_Angeles"),
    ("00001", "Asia/Kathmandu"),
]
SCENARIOS = [
    ("baseline", 15, 3, 2, "America/Chicago", 8, 21),
    ("nothing_owed", 0, 0, 0, "UTC", 0, 24),
    ("strict", 5, 4, 3, "America/New_York", 9, 20),
    ("far_away", 60, 1, 5, "Australia/Lord_Howe", 21, 8),
]
TARGETS = [
    ("handling_success_rate", 0.1),
    ("process_failure_rate", 0.1),
    ("critical_exceptions", 1e6),
    ("unknown", 1.0),
]

_STARTS = [
    datetime(2025, 11, 2, 0, 45),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 1),
    datetime(2025, 12, 31),
    datetime(2026, 1, 8, 20, 30),
    datetime(2026, 1, 15, 11, 45),
    datetime(2026, 2, 28, 23, 45),
    datetime(2026, 3, 7, 20, 0),
    datetime(2026, 3, 8, 2, 0),
]
_GAP_SECONDS = [
    -90,
    -30,
    0,
    0,
    0.000_5,
    29.999,
    30,
    300,
    329,
    330,
    900,
    929.9,
    930,
    1200,
    1800,
    3600,
    21_600,
    86_400,
]
_RETRY_SECONDS = [0, 20, 100, 300, 301]
_PLACEHOLDER_PHONE = "000-000-0000"
_EDGE_CASE_PHONES = [
    "",
    "none",
    "３１２５５５０１００",
    "555-0100",
    "312-555-0100 x12",
    "112.555.0100",
    "3125550100\n",
]
_PHONE_FORMATS = [
    "312.555.01{:02}",
    "+131255501{:02}",
    "(312) 555-01{:02}",
    "312-555-01{:02}",
    "31255501{:02}",
]
_SOURCES = [
    "Zelmorra Homes",
    "Zelmorra Homes",
    "Brindlehatch",
    "brindlehatch",
    'Ünter, "Oss" ',
    "𝒜 Homes",
    "ﬁ Homes",
    "",
]
_NAMES = [
    "Ada",
    "Ada ",
    "A",
    "da",
    "",
    "a,b",
    'say "hi"',
    "back\\slash",
    "Zoë",
    "#1",
    "null",
]
_STATUSES = ["no_answer"] * 4 + [
    "delivered",
    "voicemail",
    "completed",
    "failed_err30006_landline",
] * 2
_USUAL_JOURNEY = [("call", "no_answer"), ("sms", "delivered"), ("call", "completed")]
_EDGE_CASE_STATUSES = [
    "busy",
    "Completed",
    "completed ",
    "failed",
    "FAILED",
    " failed",
    "",
]
_INVALID_VALUES = {
    "received_at": [
        "",
        "pending",
        "2026-02-30 10:00",
        "2026-01-05 24:00",
        "2026-1-5 10:00",
        "2026-01-05 10:00:00.5",
    ],
    "attempted_at": [
        "",
        "2026-01-05T10:00",
        "2026-01-05 10:60",
        "0000-01-01 1:00",
        " 2026-03-08 2:30 ",
    ],
    "consent_sms": ["", "maybe", " Off ", "2"],
    "consent_call": ["", "ja", " Y"],
    "lead_type": [" Buyer ", "SELLER", "renter", ""],
    "channel": ["email", "SMS"],
    "property_zip": ["30318-1234", "303181", "30318-12", "ÄÄÄÄÄ"],
}
_LEAD_INFO_COLUMNS = [
    name for name in LEADS.columns if name not in ("lead_id", "received_at")
]


def lead(lead_id, received_at, **overrides):
    """Build a lead with default values and a phone and email derived from its ID."""
    id_number = int("".join(filter(str.isdigit, lead_id)) or 0)
    defaults = {
        "source": "alpha",
        "received_at": received_at,
        "first_name": "A",
        "last_name": "Z",
        "phone": f"773555{id_number % 10_000:04}",
        "email": f"{lead_id}@example.com",
        "consent_sms": True,
        "consent_call": True,
        "property_zip": "60601",
        "lead_type": "seller",
        "status": "new",
    }
    return {"lead_id": lead_id, **defaults, **overrides}


def lead_event(event_id, row):
    info = {name: row[name] for name in _LEAD_INFO_COLUMNS}
    return {
        **heartbeat(event_id, row["received_at"]),
        "kind": "lead",
        "lead_id": row["lead_id"],
        "lead_info": info,
    }


def attempt_event(
    event_id, lead_id, event_time, channel="call", status="no_answer", **overrides
):
    info = {"channel": channel, "status": status, "agent_id": "A-1", **overrides}
    return {
        **heartbeat(event_id, event_time),
        "kind": "attempt",
        "lead_id": lead_id,
        "attempt_info": info,
    }


def heartbeat(event_id, event_time):
    return {
        "event_id": event_id,
        "kind": "heartbeat",
        "event_time": event_time,
        "published_at": event_time,
    }


class _RandomDataGenerator(random.Random):
    def after(self, timestamp, gaps=_GAP_SECONDS):
        return timestamp + timedelta(seconds=self.choice(gaps))

    def or_null(self, value, null_rate=0.15):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows):
        """Return the rows in random order with duplicates added. Copies of one row make up a third of the result."""
        duplicated = rows + self.choices(rows, k=len(rows) // 6)
        duplicated += [self.choice(rows)] * (len(duplicated) // 2)
        return self.sample(duplicated, len(duplicated))

    def lead(self, lead_id):
        valid_phone = self.choice(_PHONE_FORMATS).format(self.randrange(90))
        return lead(
            lead_id,
            self.after(self.choice(_STARTS)),
            source=self.choice(_SOURCES),
            first_name=self.choice(_NAMES),
            last_name=self.choice(_NAMES),
            phone=self.choice(
                [_PLACEHOLDER_PHONE] * 3
                + [valid_phone] * 5
                + [self.choice(_EDGE_CASE_PHONES)]
            ),
            email=self.choice(
                [
                    None,
                    "",
                    "n/a",
                    f" U{self.randrange(40)}@Example.com",
                    f"u{self.randrange(40)}@example.com",
                ]
            ),
            consent_sms=self.choice([True, True, False, None]),
            consent_call=self.random() < 0.8,
            property_zip=self.choice(
                ["60601", "2108", *(code for code, _ in ZIP_ZONES)]
            ),
            lead_type=self.choice(["buyer", "seller"]),
            status=self.choice(["new", "new", "New", "connected", "needs_attention"]),
        )

    def steps(self, statuses):
        return [(self.choice(["call", "call", "sms"]), status) for status in statuses]

    def journey(self):
        if self.random() < 0.3:
            return _USUAL_JOURNEY[: self.choice([1, 2, 3, 3, 3, 3, 3])]
        return self.steps(
            self.choices(
                _STATUSES * 3 + _EDGE_CASE_STATUSES,
                k=self.choice([0, 1, 1, 2, 2, 3, 5]),
            )
        )

    def attempts(self, leads, prefix):
        """Generate a few attempts for most leads and a long run of failed retries for the first."""
        retry_steps = self.steps(
            ["failed_err30006_landline"] * len(leads)
            + ["no_answer", "completed", "failed"]
        )
        schedules = [
            (retry_steps, _RETRY_SECONDS),
            *((self.journey(), _GAP_SECONDS) for _ in leads[1:]),
        ]
        records = []
        for row, (steps, gaps) in zip(leads, schedules, strict=True):
            timestamp = row["received_at"]
            for channel, status in steps:
                timestamp = self.after(timestamp, gaps)
                records.append(
                    (
                        row["lead_id"],
                        channel,
                        timestamp,
                        status,
                        f"A-{self.randrange(4)}",
                    )
                )
        self.shuffle(records)
        return [
            dict(zip(ATTEMPTS.columns, (f"{prefix}-{n}", *values), strict=True))
            for n, values in enumerate(records)
        ]

    def as_text(self, row, corruption_rate):
        def format_value(name, value):
            if self.random() < corruption_rate:
                return self.choice([None, *_INVALID_VALUES.get(name, [])])
            if isinstance(value, bool):
                return self.choice(
                    ["TRUE", "t", "Yes", "on", "1"]
                    if value
                    else ["FALSE", "f", "No", "n", "0"]
                )
            if isinstance(value, datetime):
                return self.choice(
                    [
                        f"{value:%Y-%m-%d %H:%M:%S}",
                        f"{value:%Y-%m-%d} {value.hour}:{value:%M}",
                    ]
                )
            return value and value.replace("\n", "")

        return {name: format_value(name, value) for name, value in row.items()}

    def csv_line(self, values):
        def format_field(text):
            needs_quotes = (
                text == "" or "," in text or '"' in text or self.random() < 0.1
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join("" if text is None else format_field(text) for text in values)

    def extracts(self, spec, files):
        """Generate CSV lines. The first two files are valid; the rest have corrupted values, lines and headers."""
        header = ",".join(spec.columns)
        edge_case_headers = [
            f'" {header.upper()} "',
            ",".join(reversed(spec.columns)),
            f"x,{header},x,{spec.key},",
            "",
            None,
        ]
        lines = []
        for index, rows in enumerate([*files, [], [], []]):
            texts = [
                self.csv_line(self.as_text(row, 0 if index < 2 else 0.04).values())
                for row in rows
            ]
            if index >= 2 and texts:
                texts += [
                    "",
                    texts[0],
                    texts[0] + ",",
                    texts[1][:20],
                    '"' + texts[2],
                    texts[3] + '"',
                    " " + texts[4],
                ]
            numbered = enumerate(
                [header if index < 2 else edge_case_headers[index - 2], *texts], start=1
            )
            lines += [
                (f"extract-{index}/{spec.file_name}", line_no, text)
                for line_no, text in numbered
                if text is not None
            ]
        return [*lines, (f"headless/{spec.file_name}", 2, "x")]


def _generate_leads_and_attempts(rng):
    ids = [f"L-{number}" for number in (9517, 9642, 9733, *range(9940, 10_040))]
    ids += ["L-007", "X-1", "L-", "L-" + "9" * 19]
    leads = [rng.lead(lead_id) for lead_id in ids]
    # One partner's leads with no attempts. Their ID range crosses a power of two and has a gap.
    unattempted_leads = [
        rng.lead(f"L-{number}") | {"source": "Brindlehatch"}
        for number in range(65_529, 65_543)
        if number != 65_531
    ]
    return leads + unattempted_leads, rng.attempts(leads, "T")


def _generate_deliveries(rng, leads):
    deliveries = []
    for delivery_id in rng.sample(range(1000), 150):
        is_retry = len(deliveries) % 3 == 0
        row = rng.lead(
            leads[0]["lead_id"]
            if is_retry
            else rng.choice([rng.choice(leads)["lead_id"], f"L-{delivery_id % 40}"])
        )
        envelope = {
            "delivery_id": delivery_id,
            "partner_lead_id": rng.or_null(
                "P-0" if is_retry else f"P-{rng.randrange(8)}"
            ),
            "batch_id": rng.or_null(rng.randrange(14)),
            "ingested_at": rng.after(_STARTS[-1]),
        }
        deliveries.append(
            envelope
            | rng.as_text(row | {"source": "Brindlehatch"} if is_retry else row, 0.06)
        )
    return deliveries


def _generate_hops(rng, leads):
    hops = []
    for row in rng.choices([*leads, rng.lead("L-404")], k=180):
        ingested_at = rng.after(row["received_at"])
        routed_at = rng.or_null(rng.after(ingested_at), 0.5)
        reason = rng.or_null(rng.choice(["dnc", "closed", ""]), 0.7)
        hops.append(
            (
                row["lead_id"],
                rng.or_null(rng.randrange(12)),
                ingested_at,
                routed_at,
                routed_at and "dialer",
                reason,
            )
        )
    return rng.with_repeats(hops)


def _generate_events(rng, stored_leads, stored_attempts):
    new_leads = [rng.lead(f"L-{number}") for number in range(970, 1030)]
    published_leads = new_leads + [
        rng.lead(row["lead_id"]) for row in rng.sample(new_leads, 25) + stored_leads[:4]
    ]
    events = [
        lead_event(
            f"E-{index}",
            row | {name: rng.or_null(row[name], 0.08) for name in _LEAD_INFO_COLUMNS},
        )
        for index, row in enumerate(published_leads)
    ]
    attempted_leads = [
        *new_leads,
        *stored_leads[:8],
        rng.lead("L-404"),
        rng.lead("L-405"),
    ]
    for row in rng.attempts(attempted_leads, "S") + stored_attempts[:5]:
        details = {
            name: rng.or_null(row[name], 0.05)
            for name in ("channel", "status", "agent_id")
        }
        seconds = rng.choice([None, -1, 0, 3, 4, 200])
        events.append(
            attempt_event(
                row["attempt_id"],
                row["lead_id"],
                row["attempted_at"],
                duration_seconds=seconds,
                **details,
            )
        )
    for event in rng.sample(events, 24):
        event.update(
            rng.choice(
                [
                    {"lead_id": None},
                    {"lead_info": None, "attempt_info": None},
                    {"kind": "Lead"},
                ]
            )
        )
    events += [
        heartbeat(f"H-{index}", rng.after(rng.choice(_STARTS))) for index in range(8)
    ]
    return rng.with_repeats(
        [
            event
            | {"published_at": rng.after(rng.choice([event["event_time"], *_STARTS]))}
            for event in events
        ]
    )


def make_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    leads, attempts = _generate_leads_and_attempts(rng)
    lead_files = [
        [rng.lead(f"L-{100 * index + number}") for number in range(20)]
        for index in range(1, 5)
    ]
    attempt_files = [
        rng.attempts(rows, f"F{index}") for index, rows in enumerate(lead_files)
    ]
    attempt_files[1] += [attempt_files[2].pop()]
    manifests = [
        (
            rng.randrange(2, 18),
            rng.choice([*_SOURCES, "Absent"]),
            rng.after(_STARTS[0]),
            rng.or_null(rng.randrange(0, 22, 3)),
        )
        for _ in range(40)
    ]
    return make_empty_tables() | {
        "leads": leads,
        "outreach_attempts": attempts,
        "lead_csv_lines": rng.extracts(LEADS, lead_files),
        "attempt_csv_lines": rng.extracts(ATTEMPTS, attempt_files),
        "lead_deliveries": _generate_deliveries(rng, leads),
        "batch_manifests": rng.with_repeats(manifests),
        "routing_hops": _generate_hops(rng, leads),
        "lead_events": _generate_events(rng, leads, attempts),
    }


def make_empty_tables():
    fact_tables = (
        *("leads", "outreach_attempts", "lead_csv_lines", "attempt_csv_lines"),
        *("lead_deliveries", "batch_manifests", "routing_hops", "lead_events"),
    )
    return {name: [] for name in fact_tables} | {
        "zip_timezones": ZIP_ZONES,
        "policy_scenarios": SCENARIOS,
        "kpi_targets": TARGETS,
        "partner_prices": [
            ("Zelmorra Homes", 12.5, 0.1, 900.0),
            ("tavnor leads ", 0.0, None, 700.0),
        ],
    }
