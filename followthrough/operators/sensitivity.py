"""Sensitivity analyses that measure how results change under different policy assumptions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from followthrough.functions import rules
from followthrough.functions.attempts import is_connect
from followthrough.functions.common import alias_all, coalesce_zero, share_where
from followthrough.functions.metrics import process_metrics
from followthrough.functions.wallclock import is_outside_hours
from followthrough.operators.activity import join_to_leads
from followthrough.operators.events import extract_lead_events, is_valid_event
from followthrough.operators.ledger import outcomes
from followthrough.operators.people import partition_by_person, is_within_dedupe_window
from followthrough.operators.skew import broadcast_or_salted_join
from followthrough.operators.zones import ZoneMap
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.vocabulary import EventKind

_HOURS_SETTING = ("log_time_zone", "allowed_from_hour", "allowed_until_hour")
_SETTINGS_PER_PASS = 16


def _rescore(
    leads: DataFrame,
    attempts: DataFrame,
    scenarios: DataFrame,
    policy: Policy,
    group_cols: list[str],
) -> DataFrame:
    """Classify the outcome of each lead group under each scenario, with the group size in `leads`.

    Leads that are equivalent under the rules are pre-aggregated, so the cost of an additional
    scenario doesn't grow with the data.
    """
    lead_groups = (
        outcomes(leads, attempts, policy)
        .groupBy(
            rules.has_sms_consent().alias("consent_sms"),
            col("primary_outcome").alias("from_outcome"),
            *group_cols,
        )
        .agg(
            count("*").alias("leads"),
            *(F.min(name).alias(name) for name in ("attempts", "first_connect_at")),
        )
    )
    required_touches = create_map(
        lit(True), "touches_with_sms", lit(False), "touches_without_sms"
    )
    targets = scenarios.select(
        "scenario",
        "sla_minutes",
        explode(required_touches).alias("consent_sms", "owed"),
    )
    joined = broadcast_or_salted_join(
        lead_groups,
        targets,
        2 * scenarios.count(),
        ["consent_sms"],
        lead_groups.columns,
    )
    return joined.withColumn("primary_outcome", rules.classify_outcome("owed"))


def compute_metrics_per_scenario(
    leads: DataFrame, attempts: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Compute the four process rates under each scenario's first-touch SLA and cadence lengths."""
    rates = (
        _rescore(
            leads,
            attempts,
            scenarios,
            DEFAULT_POLICY,
            ["reachable_attempts", "minutes_to_first_touch"],
        )
        .withColumn("sla_status", rules.sla_status(col("sla_minutes")))
        .withColumns(rules.handling_flags())
        .groupBy("scenario")
        .agg(*alias_all(process_metrics(weight=col("leads"))))
    )
    return scenarios.select("scenario").join(rates, "scenario", "left")


def count_outcome_transitions(
    leads: DataFrame,
    attempts: DataFrame,
    scenarios: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the leads for each transition from a baseline policy outcome to a scenario outcome."""
    return (
        _rescore(leads, attempts, scenarios, policy, ["reachable_attempts"])
        .groupBy("scenario", "from_outcome", col("primary_outcome").alias("to_outcome"))
        .agg(F.sum("leads").alias("leads"))
    )


def count_quiet_hours_risk_per_scenario(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    scenarios: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count at-risk attempts and leads under each scenario's log time zone and allowed hours, compared with the policy.

    Each distinct setting adds an aggregate column to a shared pass over the log, which avoids replicating the log.
    """
    zone_map = ZoneMap(zip_timezones, policy)
    attempts_with_tz = join_to_leads(
        attempts, zone_map.locate(leads).select("lead_id", "lead_timezone")
    )
    baseline = (policy.log_zone, *policy.allowed_hours)
    settings = iter(
        sorted(
            {
                baseline,
                *map(tuple, scenarios.select(*_HOURS_SETTING).distinct().collect()),
            }
        )
    )
    batch_results = []
    while batch := list(islice(settings, _SETTINGS_PER_PASS)):
        batch_results.append(_count_risk(attempts_with_tz, zone_map, baseline, batch))
    return scenarios.join(
        reduce(DataFrame.union, batch_results), list(_HOURS_SETTING)
    ).select("scenario", "risk_attempts", "risk_leads", "leads_cleared", "leads_added")


def _count_risk(
    attempts_with_tz: DataFrame,
    zone_map: ZoneMap,
    baseline: tuple,
    settings: list[tuple],
) -> DataFrame:
    count_cols = {
        setting: f"risky_{index}"
        for index, setting in enumerate(dict.fromkeys([baseline, *settings]))
    }
    hour_cols = {
        log_zone: f"hour_{index}"
        for index, log_zone in enumerate(sorted({zone for zone, _, _ in count_cols}))
    }
    for log_zone, hour_col in hour_cols.items():
        attempts_with_tz = zone_map.with_local_hour(
            attempts_with_tz, hour_col, log_zone
        )
    per_lead = attempts_with_tz.groupBy("lead_id").agg(
        *(
            count_if(is_outside_hours(hour_cols[zone], window)).alias(name)
            for (zone, *window), name in count_cols.items()
        )
    )

    def build_aggs(setting: tuple) -> dict[str, Column]:
        risk_count = col(count_cols[setting])
        at_risk = risk_count > 0
        baseline_at_risk = col(count_cols[baseline]) > 0
        return {
            **dict(zip(_HOURS_SETTING, map(lit, setting), strict=True)),
            "risk_attempts": coalesce_zero(F.sum(risk_count)),
            "risk_leads": count_if(at_risk),
            "leads_cleared": count_if(baseline_at_risk & ~at_risk),
            "leads_added": count_if(at_risk & ~baseline_at_risk),
        }

    return _aggregate_per_setting(per_lead, map(build_aggs, settings))


def compute_connect_rate_per_min_duration(
    events: DataFrame, min_seconds: Sequence[int]
) -> DataFrame:
    """Compute the connect rate of streamed leads for each minimum call duration in `min_seconds`.

    A connect with a null or negative duration is treated as meeting every threshold.
    """
    duration = when(col("duration_seconds") >= 0, col("duration_seconds")).otherwise(
        float("inf")
    )
    longest_connects = (
        events.where(is_valid_event(EventKind.ATTEMPT))
        .select("lead_id", "attempt_info.*")
        .where(is_connect())
        .groupBy("lead_id")
        .agg(F.max(duration).alias("longest"))
    )
    leads = (
        extract_lead_events(events)
        .select("lead_id")
        .distinct()
        .join(longest_connects, "lead_id", "left")
    )

    def build_aggs(seconds: int) -> dict[str, Column]:
        connected_count = count_if(col("longest") >= seconds)
        return {
            "min_seconds": lit(seconds),
            "leads": count("*"),
            "connected": connected_count,
            "too_short": count("longest") - connected_count,
            "connect_rate": try_divide(connected_count, count("*")),
        }

    return _aggregate_per_setting(leads, map(build_aggs, min_seconds))


def count_repeats_per_window(leads: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Count the leads each dedupe window length would suppress, and how many have a different partner or property."""
    leads_with_previous = (
        partition_by_person(leads).with_previous("source", "property_zip").result()
    )

    def build_aggs(days: int) -> dict[str, Column]:
        is_repeat = is_within_dedupe_window(Policy(dedupe_days=days))
        return {
            "window_days": lit(days),
            "repeat_leads": count_if(is_repeat),
            "repeat_share": share_where(is_repeat),
            "from_other_partner": count_if(
                is_repeat & (col("source") != col("previous.source"))
            ),
            "for_other_property": count_if(
                is_repeat & (col("property_zip") != col("previous.property_zip"))
            ),
        }

    return _aggregate_per_setting(leads_with_previous, map(build_aggs, window_days))


def _aggregate_per_setting(
    df: DataFrame, agg_sets: Iterable[dict[str, Column]]
) -> DataFrame:
    """Compute all sets of aggregates in a single pass and return one row per set."""
    return df.agg(
        array(*(struct(*alias_all(aggs)) for aggs in agg_sets)).alias("totals")
    ).select(inline("totals"))
