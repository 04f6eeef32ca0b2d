"""Constants for the values that the source systems log and the labels that the ledger publishes.

Saved charts and filters match these values exactly. Numeric prefixes give their display order.
"""

from typing import NamedTuple

# Values in the source tables.
CALL = "call"
SMS = "sms"
CHANNELS = (CALL, SMS)
LEAD_TYPES = ("buyer", "seller")
CONNECT_STATUS = "completed"
FAILURE_PREFIX = "failed"
LANDLINE_ERROR = "failed_err30006_landline"
UNWORKED_CRM_STATUS = "new"


class EventKind:
    """Message types in the event stream. A heartbeat only advances event time."""

    LEAD = "lead"
    ATTEMPT = "attempt"
    HEARTBEAT = "heartbeat"


class Outcome(NamedTuple):
    """A lead's outcome, with its root-cause area and owning team."""

    label: str
    group: str
    area: str
    owner: str


# The five outcomes. Every lead has exactly one.
PROCESS_FAILURE = "Process failure"
UNTOUCHED = Outcome(
    "1. Untouched", PROCESS_FAILURE, "Ingestion / routing", "Engineering (ingestion)"
)
DEAD_END = Outcome(
    "2. Dead-end", PROCESS_FAILURE, "Channel selection", "Engineering (telecom) + Ops"
)
ABANDONED = Outcome(
    "3. Abandoned",
    PROCESS_FAILURE,
    "Follow-up scheduling",
    "Ops + Engineering (sequencer)",
)
EXHAUSTED = Outcome(
    "4. Exhausted",
    "Completed, no response",
    "Lead quality / contactability",
    "Partner mgmt / Marketing",
)
CONNECTED = Outcome("5. Connected", "Connected", "None", "Sales")
OUTCOMES = (UNTOUCHED, DEAD_END, ABANDONED, EXHAUSTED, CONNECTED)


class Stage:
    """The funnel stage a lead has reached."""

    RECEIVED = "1. Received"
    ROUTED = "2. Routed"
    FIRST_TOUCH = "3. First touch"
    FOLLOW_UP = "4. Follow-up"
    OUTCOME = "5. Outcome"


class Sla:
    """Whether the first touch met the SLA."""

    MET = "Met"
    LATE = "Late"
    NO_TOUCH = "No touch"


class Action:
    """The next action for a lead. Only the first four have a deadline."""

    FIRST_CALL = "Route and place the first call"
    CALL_INSTEAD = "Call instead: the SMS path is unusable"
    FOLLOW_UP_TEXT = "Send the follow-up text"
    FOLLOW_UP_CALL = "Place the follow-up call"
    STOP_TEXTING = "Stop texting: review consent capture"
    CLOSE_OUT = "Close out: already connected"
    SUPPRESS_DUPLICATE = "Suppress duplicate outreach, keep both opportunities"
    NONE_EXHAUSTED = "None: cadence complete, no response"
    NONE_CONNECTED = "None: connected"


class ActionStatus:
    """The status of a next action that is not overdue. Overdue tiers are defined by the policy."""

    COMPLETE = "Complete"
    NOT_YET_DUE = "Not yet due"


class CriticalException:
    """Legal and customer risks in descending order of severity. Only one is reported per lead."""

    NO_OUTREACH = "No outreach"
    CONSENT = "Consent violation"
    UNRECOVERABLE = "Unrecoverable contact path"
    OVER_CONTACT = "Duplicate / over-contact"
    NONE = "None"


class CrmStatus:
    """The status a lead should have in the CRM."""

    CONNECTED = "connected"
    NURTURE = "nurture"
    MERGED = "merged"
    NEEDS_ATTENTION = "needs_attention"


# Display labels for consent and for leads with no touch.
CONSENT_LABELS = {True: "Yes", False: "No"}
CONSENT_NOT_CAPTURED = "Not captured"
NO_TOUCH_BUCKET = "6. No touch"

# Journey string format, e.g. "call:no answer > text:delivered".
STEP_SEPARATOR = " > "
STEP_CHANNELS = {CALL: "call", SMS: "text"}
STEP_RESULTS = {
    "completed": "connected",
    "no_answer": "no answer",
    "voicemail": "voicemail",
    "delivered": "delivered",
}
OTHER_STEP_RESULT = "failed (landline)"
EMPTY_JOURNEY = "no attempt logged"


class AttemptInterpretation(NamedTuple):
    """An attempt's effect on the customer and the action it should have triggered."""

    what_it_meant: str
    should_have_triggered: str


# The three possible interpretations of an attempt.
CONTACT = AttemptInterpretation(
    "Contact made", "Stop outreach, hand to agent match, write status back"
)
TOUCH = AttemptInterpretation("Touch, no contact", "Continue cadence")
CARRIER_FAILURE = AttemptInterpretation(
    "Not a touch at all (carrier failure)", "Switch to a call now, never retry SMS"
)
