"""Central definition of all configurable business thresholds."""

from dataclasses import dataclass

from followthrough.vocabulary import CALL, CHANNELS, SMS


@dataclass(frozen=True)
class Policy:
    """SLAs, outreach cadences and contact hours for leads.

    Attributes:
        sla_minutes: first-touch SLA, measured from receipt.
        text_due_minutes: follow-up text deadline, measured from the first attempt.
        second_call_due_minutes: follow-up call deadline, measured from receipt.
        dead_end_retry_minutes: fallback call deadline, measured from the last failed attempt.
        cadence_with_sms: channel of each required touch for a lead with SMS consent.
        cadence_without_sms: channel of each required touch when SMS consent is refused or unknown.
        allowed_hours: permitted contact hours in the lead's time zone, end exclusive.
        staffed_hours: agent working hours in `log_zone`, end exclusive.
        log_zone: time zone of all stored wall-clock timestamps.
        default_lead_zone: fallback time zone for a lead whose zip is not in the lookup table.
        dedupe_days: window after a lead in which another lead for the same person counts as a duplicate.
        speed_buckets: label and inclusive upper bound, in minutes, of each time-to-first-touch bucket.
        overdue_tiers: label of each overdue tier and the hours past the deadline after which it starts.
    """

    sla_minutes: int = 15
    text_due_minutes: int = 20
    second_call_due_minutes: int = 360
    dead_end_retry_minutes: int = 5
    cadence_with_sms: tuple[str, ...] = (CALL, SMS, CALL)
    cadence_without_sms: tuple[str, ...] = (CALL, CALL)
    allowed_hours: tuple[int, int] = (8, 21)
    staffed_hours: tuple[int, int] = (7, 21)
    log_zone: str = "America/Chicago"
    default_lead_zone: str = "America/Chicago"
    dedupe_days: int = 30
    speed_buckets: tuple[tuple[str, int | None], ...] = (
        ("1. Under 5 min", 5),
        ("2. 5-15 min", 15),
        ("3. 15-60 min", 60),
        ("4. 1-4 hrs", 240),
        ("5. Over 4 hrs", None),
    )
    overdue_tiers: tuple[tuple[str, int], ...] = (
        ("Overdue", 0),
        ("Overdue 1h+", 1),
        ("Overdue 24h+", 24),
    )

    def __post_init__(self) -> None:
        deadlines = (
            self.sla_minutes,
            self.text_due_minutes,
            self.second_call_due_minutes,
            self.dead_end_retry_minutes,
        )
        if min(deadlines) < 1:
            raise ValueError("every deadline must be at least one minute")
        for cadence in (self.cadence_with_sms, self.cadence_without_sms):
            if not cadence or not set(cadence) <= set(CHANNELS):
                raise ValueError(
                    f"a cadence is one or more of {CHANNELS}, not {cadence}"
                )
        for start_hour, end_hour in (self.allowed_hours, self.staffed_hours):
            if not 0 <= start_hour < end_hour <= 24:
                raise ValueError(
                    f"{start_hour} to {end_hour} is not a range of hours within a day"
                )

    @property
    def longest_cadence(self) -> int:
        """The maximum number of touches required for any lead."""
        return max(len(self.cadence_with_sms), len(self.cadence_without_sms))


DEFAULT_POLICY = Policy()
