"""Shared metrics, defined as aggregate expressions over any subset or grouping of ledger rows."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from followthrough.functions import rules
from followthrough.vocabulary import CONNECTED, Sla

# Headline metrics whose target is an upper bound. All other targets are lower bounds.
LOWER_IS_BETTER = ("process_failure_rate", "critical_exceptions")


def _count_leads_where(condition: Column, weight: Column | None) -> Column:
    return (
        count_if(condition)
        if weight is None
        else F.sum(when(condition, weight).otherwise(0))
    )


def process_metrics(weight: Column | None = None) -> dict[str, Column]:
    """Return the four rates that depend only on the outreach process.

    `weight` is the number of leads each row represents (one by default).
    """
    count_where = partial(_count_leads_where, weight=weight)
    total_leads = count_where(lit(True))
    return {
        "handling_success_rate": try_divide(
            count_where(col("handling_success")), total_leads
        ),
        "process_failure_rate": try_divide(
            count_where(rules.is_process_failure()), total_leads
        ),
        "sla_attainment": try_divide(
            count_where(col("sla_status") == Sla.MET), total_leads
        ),
        "cadence_completion": try_divide(
            count_where(col("cadence_complete")), count_where(col("cadence_eligible"))
        ),
    }


def headline_metrics(weight: Column | None = None) -> dict[str, Column]:
    """Return the six headline metrics: the process rates, connect rate and critical exception count."""
    count_where = partial(_count_leads_where, weight=weight)
    return {
        **process_metrics(weight),
        "connect_rate": try_divide(
            count_where(rules.has_outcome(CONNECTED)), count_where(lit(True))
        ),
        "critical_exceptions": count_where(col("is_critical_exception")),
    }


def promise_counts() -> dict[str, Column]:
    """Return the count aggregates used by `promise_metrics`."""
    return {
        "kept": count_if(rules.promise_kept()),
        "touched": count_if(col("reachable_attempts") > 0),
        "connected": count_if(rules.has_outcome(CONNECTED)),
        "texts": F.sum("texts"),
    }


def promise_metrics() -> dict[str, Column]:
    """Return the strict success rate, coverage and texts per connect (exposes texts sent only to finish a cadence)."""
    return {
        "promise_kept_rate": try_divide("kept", "leads"),
        "coverage": try_divide("touched", "leads"),
        "texts_per_connect": try_divide("texts", "connected"),
    }
