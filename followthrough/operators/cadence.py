"""Analysis of the actual outreach cadence and how it compares with the policy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    lit,
    row_number,
    size,
    split,
    split_part,
    when,
)

from followthrough.functions import attempts as attempt
from followthrough.functions import rules
from followthrough.functions.attempts import ATTEMPT_ORDER
from followthrough.functions.common import first_match, coalesce_zero, share_of_total
from followthrough.functions.wallclock import MINUTE, elapsed
from followthrough.operators.activity import join_to_leads, with_activity
from followthrough.operators.medians import summarize_floats
from followthrough.operators.skew import take_first_n_per_group
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.literals import create_literal_table
from followthrough.sources.scratch import materialize
from followthrough.vocabulary import EMPTY_JOURNEY, STEP_SEPARATOR


def _top_journeys(lead_journeys: DataFrame, k: int) -> DataFrame:
    counts = lead_journeys.groupBy("what_happened").agg(count("*").alias("leads"))
    return counts.orderBy(desc("leads"), "what_happened").limit(k)


def _get_lead_journeys(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    return with_activity(leads, attempts, journeys=True).select(
        "lead_id", "what_happened"
    )


def rank_journeys(leads: DataFrame, attempts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` journeys by lead count, breaking ties lexicographically."""
    rank = row_number().over(Window.orderBy(desc("leads"), "what_happened"))
    share = col("leads") / leads.agg(count("*")).scalar()
    top_journeys = _top_journeys(_get_lead_journeys(leads, attempts), k)
    return top_journeys.select(
        "what_happened", rank.alias("journey_rank"), "leads", share.alias("share")
    )


def find_stalled_journeys(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return leads whose journey is a proper prefix of the most common journey, with the first missing step."""
    nonempty_journeys = materialize(
        _get_lead_journeys(leads, attempts).where(col("what_happened") != EMPTY_JOURNEY)
    )
    dominant_journey = (
        _top_journeys(nonempty_journeys, 1).select("what_happened").scalar()
    )
    steps_done = size(split("what_happened", STEP_SEPARATOR))
    return (
        nonempty_journeys.withColumn("dominant_journey", dominant_journey)
        .where(
            col("dominant_journey").startswith(
                concat("what_happened", lit(STEP_SEPARATOR))
            )
        )
        .withColumn("steps_done", steps_done)
        .withColumn(
            "missing_step",
            split_part("dominant_journey", lit(STEP_SEPARATOR), steps_done + 1),
        )
    )


def measure_step_latency(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the median minutes from the first call to the next text, and from receipt to the second call."""
    first_two_calls = take_first_n_per_group(
        attempts.where(attempt.is_call()), ["lead_id"], ATTEMPT_ORDER, 2
    )
    calls = first_two_calls.join(leads.select("lead_id", "received_at"), "lead_id")

    def latency_columns(step: str, start_col: str, end_col: str) -> list[Column]:
        return [
            lit(step).alias("step"),
            elapsed(start_col, end_col, MINUTE).alias("minutes"),
        ]

    steps = ("first_call_to_text", "receipt_to_second_call")
    first_calls = calls.where(col("nth") == 1).select(
        "lead_id", attempt.position().alias("first_call")
    )
    text_latency = (
        join_to_leads(attempts.where(attempt.is_text()), first_calls)
        .where(attempt.position() > col("first_call"))
        .groupBy("lead_id")
        .agg(
            F.min("first_call.attempted_at").alias("called_at"),
            F.min("attempted_at").alias("texted_at"),
        )
        .select(latency_columns(steps[0], "called_at", "texted_at"))
    )
    second_call_latency = calls.where(col("nth") == 2).select(
        latency_columns(steps[1], "received_at", "attempted_at")
    )
    medians = summarize_floats(
        text_latency.union(second_call_latency), ["step"], "minutes"
    )
    all_steps = create_literal_table(
        leads.sparkSession, "step string", [(step,) for step in steps]
    )
    return all_steps.join(medians, "step", "left").select(
        "step",
        coalesce_zero("rows").alias("leads"),
        col("median").alias("median_minutes"),
    )


def count_touches(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build a histogram of touch counts for leads that were touched but never connected, and flag the mode."""
    touches = col("reachable_attempts")
    eligible = with_activity(leads, attempts).where(
        (touches > 0) & ~rules.has_connected()
    )
    # n attempts yield fewer than sqrt(2n) distinct counts, so the histogram is always small.
    histogram = eligible.groupBy(touches.alias("touches")).agg(
        count("*").alias("leads")
    )
    is_mode = row_number().over(Window.orderBy(desc("leads"), "touches")) == 1
    return histogram.withColumns({"share": share_of_total("leads"), "is_mode": is_mode})


def classify_touch_order(
    leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add a `verdict` comparing each lead's touch channel sequence, up to its first connect, with the policy cadence.

    The verdict needs at most one touch beyond the longest cadence, so later touches are never sorted.
    """
    nth = col("nth")

    def first_deviation(cadence: tuple[str, ...]) -> Column:
        return F.min(when(col("channel") != get(lit(list(cadence)), nth - 1), nth))

    first_touches = take_first_n_per_group(
        attempts.where(attempt.is_touch()),
        ["lead_id"],
        ATTEMPT_ORDER,
        policy.longest_cadence + 1,
    )
    touch_stats = first_touches.groupBy("lead_id").agg(
        F.max(nth).alias("touches"),
        F.min(when(attempt.is_connect(), nth)).alias("connect"),
        first_deviation(policy.cadence_with_sms).alias("departure_with_sms"),
        first_deviation(policy.cadence_without_sms).alias("departure_without_sms"),
    )
    touch_count = coalesce("connect", "touches")
    required_count = rules.required_touches(policy)
    deviation = when(rules.has_sms_consent(), col("departure_with_sms")).otherwise(
        col("departure_without_sms")
    )
    verdict = first_match(
        (touch_count.isNull(), "no_touch"),
        (deviation <= touch_count, "wrong_order"),
        (touch_count > required_count, "extra_touches"),
        ((touch_count == required_count) | col("connect").isNotNull(), "as_promised"),
        otherwise="stopped_short",
    )
    return leads.join(touch_stats, "lead_id", "left").select(
        *leads.columns, verdict.alias("verdict")
    )
