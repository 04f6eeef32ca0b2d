"""Column expressions that classify outreach attempts by `channel` and `status`."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, struct, when

from followthrough import vocabulary as words
from followthrough.functions.common import first_match, lookup_value

# Sort order for a lead's attempts. The id is only a tiebreaker for equal timestamps.
ATTEMPT_ORDER = ("attempted_at", "attempt_id")


def is_call() -> Column:
    """Return whether the attempt is a call."""
    return col("channel") == words.CALL


def is_text() -> Column:
    """Return whether the attempt is an SMS."""
    return col("channel") == words.SMS


def is_failure() -> Column:
    """Return whether the attempt failed at the carrier."""
    return col("status").startswith(words.FAILURE_PREFIX)


def is_touch() -> Column:
    """Return whether the attempt could have reached a person. Unknown statuses count as touches."""
    return ~is_failure()


def is_connect() -> Column:
    """Return whether the attempt led to a conversation on either channel."""
    return col("status") == words.CONNECT_STATUS


def is_terminal_error() -> Column:
    """Return whether the attempt is an SMS that failed with a non-retryable error."""
    return is_text() & (col("status") == words.LANDLINE_ERROR)


def position() -> Column:
    """Return a struct key for sorting and comparing attempts by `ATTEMPT_ORDER`."""
    return struct(*ATTEMPT_ORDER)


def journey_step() -> Column:
    """The attempt as it is written in a journey, such as "call:no answer"."""
    channel = when(is_call(), words.STEP_CHANNELS[words.CALL]).otherwise(
        words.STEP_CHANNELS[words.SMS]
    )
    return concat(
        channel,
        lit(":"),
        lookup_value("status", words.STEP_RESULTS, words.OTHER_STEP_RESULT),
    )


def interpretation_columns() -> dict[str, Column]:
    """Build the `what_it_meant` and `should_have_triggered` columns."""
    connect, failure = is_connect(), is_failure()
    field_labels = zip(
        words.AttemptInterpretation._fields,
        words.CONTACT,
        words.CARRIER_FAILURE,
        words.TOUCH,
        strict=True,
    )
    return {
        name: first_match(
            (connect, connect_label), (failure, failure_label), otherwise=touch_label
        )
        for name, connect_label, failure_label, touch_label in field_labels
    }
