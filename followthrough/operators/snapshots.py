"""Daily point-in-time snapshots of the headline metrics as of midnight, computed in one pass over the tables.

A lead's state changes only when it arrives, gains a duplicate, is attempted or becomes overdue. Only those deltas
are aggregated, so the cost scales with the number of rows rather than leads times days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from followthrough.functions.common import distinct_values, is_true, alias_all
from followthrough.functions.metrics import headline_metrics
from followthrough.functions.wallclock import DAY, next_tick, tick, tick_start
from followthrough.operators.activity import (
    COUNTS,
    merged_activity_aggregates,
    activity_aggregates,
)
from followthrough.operators.ledger import with_advice, with_handling
from followthrough.operators.people import LEAD_ORDER, with_phone_key
from followthrough.operators.skew import take_first_n_per_group, salted_join
from followthrough.policy import DEFAULT_POLICY, Policy

# The only lead columns that the metrics depend on.
_EVALUATION_COLUMNS = (
    *("primary_outcome", "sla_status", "handling_success"),
    *("cadence_eligible", "cadence_complete", "is_critical_exception"),
)


def build_daily_scorecards(
    leads: DataFrame,
    attempts: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the `leads` count, headline metrics and `overdue` count per partner and date at 00:00 (`as_of`).

    Each snapshot uses only rows timestamped up to `as_of`, including for duplicate detection.
    """
    if start_date > end_date:
        raise ValueError(f"{start_date} is after {end_date}")
    start_day = (start_date - date.min).days
    stop_day = (end_date - date.min).days + 1
    day, until = col("day"), col("until")
    states = with_advice(
        with_handling(
            _build_lead_state_intervals(leads, attempts, start_day, stop_day), policy
        )
    )
    first_overdue_day = least(
        greatest(day, coalesce(tick("next_action_due_at", DAY) + 1, until)), until
    )

    def build_delta(effective_day: Column, is_overdue: bool, delta: int) -> Column:
        return struct(
            effective_day.alias("day"),
            lit(is_overdue).alias("is_overdue"),
            lit(delta).alias("moved"),
        )

    overdue_from = col("turn")
    group_cols = ["source", *_EVALUATION_COLUMNS, "is_overdue"]
    deltas = array(
        build_delta(day, False, 1),
        build_delta(overdue_from, False, -1),
        build_delta(overdue_from, True, 1),
        build_delta(until, True, -1),
    )
    changes = states.withColumn("turn", first_overdue_day).select(
        "source", *_EVALUATION_COLUMNS, inline(deltas)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(day)
    weight = col("weight")
    daily_counts = (
        changes.groupBy(*group_cols, day)
        .agg(F.sum("moved").alias("moved"))
        .withColumns(
            {
                "weight": F.sum("moved").over(group_window),
                "until": lead(day).over(group_window),
            }
        )
        .where(weight > 0)
        .withColumn("day", explode(sequence(day, until - 1)))
    )
    overdue_count = F.sum(when(col("is_overdue"), weight).otherwise(0))
    aggs = {
        "leads": F.sum(weight),
        **headline_metrics(weight),
        "overdue": overdue_count,
    }
    return daily_counts.groupBy(tick_start(day, DAY).alias("as_of"), "source").agg(
        *alias_all(aggs)
    )


def _build_lead_state_intervals(
    leads: DataFrame, attempts: DataFrame, start_day: int, stop_day: int
) -> DataFrame:
    """Return each lead's activity totals and duplicate flag over non-overlapping [`day`, `until`) day index ranges."""

    def get_effective_day(timestamp_col: str) -> Column:
        return greatest(next_tick(timestamp_col, DAY), lit(start_day))

    day = col("day")
    keyed_leads = with_phone_key(leads)
    first_duplicates = take_first_n_per_group(
        keyed_leads, ["phone_e164"], LEAD_ORDER, 2
    ).where(col("nth") == 2)
    duplicate_days = first_duplicates.select(
        "phone_e164", get_effective_day("received_at").alias("twin_day")
    )
    lead_struct = struct(
        "source",
        "received_at",
        "consent_sms",
        get_effective_day("received_at").alias("own_day"),
        "twin_day",
    )
    enriched_leads = salted_join(
        keyed_leads, duplicate_days, ["phone_e164"], ["lead_id"], "left"
    ).select("lead_id", lead_struct.alias("lead"))
    arrivals = enriched_leads.withColumn(
        "day", explode(distinct_values(array("lead.own_day", "lead.twin_day")))
    )
    daily_activity = attempts.groupBy(
        "lead_id", get_effective_day("attempted_at").alias("day")
    ).agg(*alias_all(activity_aggregates()))

    lead_window = Window.partitionBy("lead_id")
    running_window = lead_window.orderBy(day)
    states = arrivals.unionByName(daily_activity, allowMissingColumns=True).where(
        day < stop_day
    )
    states = states.select(
        day,
        lead(day, default=stop_day).over(running_window).alias("until"),
        F.max("lead").over(lead_window).alias("lead"),
        *(
            agg.over(running_window).alias(name)
            for name, agg in merged_activity_aggregates().items()
        ),
    )
    intervals = states.where(
        (day >= col("lead.own_day")) & (day < col("until"))
    ).select("*", "lead.*")
    return intervals.withColumn(
        "flag_duplicate_journey", is_true(col("twin_day") <= day)
    ).fillna(0, list(COUNTS))
