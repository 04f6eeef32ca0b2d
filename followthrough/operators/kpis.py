"""KPI aggregations over the ledger for the dashboard's cards and charts."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from followthrough.functions import rules
from followthrough.functions.common import alias_all, share_of_total
from followthrough.functions.metrics import (
    LOWER_IS_BETTER,
    headline_metrics,
    promise_counts,
    promise_metrics,
)
from followthrough.operators.ledger import RISK_FLAGS
from followthrough.operators.medians import summarize_integers
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.literals import create_literal_table
from followthrough.vocabulary import OUTCOMES, ActionStatus

TAXONOMY_LAYERS = ("current_stage", "critical_exception", "lifecycle_status_should_be")
ALL_FLAGS = ("flag_late_first_touch", *RISK_FLAGS)


def _label_to_column_name(label: str) -> str:
    """Convert a label to a snake_case column name, e.g. "2. Dead-end" to "dead_end"."""
    return "_".join(re.findall("[a-z0-9]+", label.split(". ")[-1].lower()))


def build_scorecard(
    ledger: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Compute the lead count, any extra aggregates and the six headline metrics, overall or per group."""
    return ledger.groupBy(*group_cols).agg(
        *alias_all({"leads": count("*"), **extra_aggs, **headline_metrics()})
    )


def compare_with_targets(
    ledger: DataFrame, targets: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Return one row per headline metric with its value, its target (if any) and whether the target is met.

    If `groups` is provided, return these rows for every group, including groups with no leads.
    """
    metrics = {name: value.cast("double") for name, value in headline_metrics().items()}
    group_cols = [] if groups is None else groups.columns
    aggregated = ledger.groupBy(*group_cols).agg(*alias_all(metrics))
    if group_cols:
        aggregated = groups.join(aggregated, group_cols, "left").fillna(
            {"critical_exceptions": 0.0}
        )
    unpivoted = aggregated.unpivot(group_cols, list(metrics), "metric", "value")
    value = col("value")
    target = col("target_value")
    on_target = when(col("metric").isin(*LOWER_IS_BETTER), value <= target).otherwise(
        value >= target
    )
    return unpivoted.join(targets, "metric", "left").withColumn("on_target", on_target)


def build_segment_scorecard(ledger: DataFrame, *dimensions: str) -> DataFrame:
    """Build the scorecard for each value of each dimension, plus an "all" segment, in a single pass."""
    segments = {name: col(name).cast("string") for name in dimensions} | {
        "all": lit("all")
    }
    structs = (
        struct(lit(name).alias("dimension"), value.alias("segment"))
        for name, value in segments.items()
    )
    return build_scorecard(
        ledger.select("*", inline(array(*structs))), "dimension", "segment"
    )


def build_promise_scorecard(ledger: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the promise-kept rate, coverage, median time to first touch and texts per connect by group."""
    return (
        summarize_integers(
            ledger, group_cols, "minutes_to_first_touch", **promise_counts()
        )
        .withColumnsRenamed({"rows": "leads", "median": "median_first_touch"})
        .withColumns(promise_metrics())
        .select(
            *group_cols,
            "leads",
            "promise_kept_rate",
            "coverage",
            "median_first_touch",
            "texts_per_connect",
        )
    )


def count_outcomes(ledger: DataFrame, *group_cols: str) -> DataFrame:
    """Return the lead count, share and owning team for each outcome, overall or per group."""
    counts = ledger.groupBy(*group_cols, "primary_outcome").agg(
        count("*").alias("leads")
    )
    owner = rules.outcome_attribute("owner").alias("outcome_owner")
    return counts.select(
        *group_cols,
        "primary_outcome",
        owner,
        "leads",
        share_of_total("leads", *group_cols).alias("share"),
    )


def pivot_stage_by_status(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY, *group_cols: str
) -> DataFrame:
    """Count leads by stage, overall or per group, with one column per next-action status."""
    statuses = (
        ActionStatus.COMPLETE,
        ActionStatus.NOT_YET_DUE,
        *(label for label, _ in policy.overdue_tiers),
    )
    counts = {
        _label_to_column_name(status): count_if(col("next_action_status") == status)
        for status in statuses
    }
    return ledger.groupBy(*group_cols, "current_stage").agg(
        count("*").alias("leads"), *alias_all(counts)
    )


def count_taxonomy(ledger: DataFrame) -> DataFrame:
    """Count leads for each observed stage, exception and target status, and for every flag."""

    def build_entry(layer: str, label: Column, lead_count: Column) -> Column:
        return struct(
            lit(layer).alias("layer"), label.alias("label"), lead_count.alias("leads")
        )

    lead_count = col("count")
    entries = [build_entry(layer, col(layer), lead_count) for layer in TAXONOMY_LAYERS]
    entries += [
        build_entry("flag", lit(flag), when(col(flag), lead_count))
        for flag in ALL_FLAGS
    ]
    counts = (
        ledger.groupBy(*TAXONOMY_LAYERS, *ALL_FLAGS)
        .count()
        .select(inline(array(*entries)))
    )
    zero_counts = create_literal_table(
        ledger.sparkSession, counts.schema, [("flag", flag, 0) for flag in ALL_FLAGS]
    )
    return (
        counts.union(zero_counts)
        .groupBy("layer", "label")
        .agg(F.sum("leads").alias("leads"))
    )


def build_funnel(ledger: DataFrame, *group_cols: str) -> DataFrame:
    """Count leads received, leads worked, attempts and leads per outcome. Outcome counts sum to leads received."""
    return ledger.groupBy(*group_cols).agg(
        count("*").alias("leads_received"),
        count_if(col("attempts") > 0).alias("leads_worked"),
        F.sum("attempts").alias("attempts_logged"),
        *(
            count_if(rules.has_outcome(outcome)).alias(
                _label_to_column_name(outcome.label)
            )
            for outcome in OUTCOMES
        ),
    )
