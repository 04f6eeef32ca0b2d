"""Backtesting of send-time guards against the outreach log, measuring blocked attempts and the impact on metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct, when

from followthrough.functions import attempts as attempt
from followthrough.functions.common import is_true, alias_all
from followthrough.functions.rules import has_connected, has_sms_consent
from followthrough.functions.wallclock import is_outside_hours
from followthrough.operators.activity import join_to_leads, activity_aggregates
from followthrough.operators.kpis import build_scorecard
from followthrough.operators.ledger import with_advice, with_handling
from followthrough.operators.people import with_duplicate_flags
from followthrough.operators.zones import ZoneMap
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.scratch import materialize

UNGUARDED = "none"
_UNUSED_AGGREGATES = ("calls", "failed_attempts")


def backtest_guards(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute blocked attempts, affected leads, lost connects and the resulting metrics per guard and partner.

    `consent` blocks channels the lead has not consented to, `quiet_hours` blocks attempts outside its allowed hours,
    `circuit_breaker` blocks texts after a permanent carrier error, and `stop_on_connect` blocks all attempts after a
    connect. `all` applies them in that order, so a blocked error or connect does not trigger a later guard.
    Blocked attempts are not rescheduled.

    Each guard adds a set of aggregates to the same pass over the log, so the log is not duplicated per guard.
    """
    zones = ZoneMap(zip_timezones, policy)
    lead_attributes = zones.locate(leads).select(
        "lead_id", "consent_sms", "consent_call", "lead_timezone"
    )
    flags = {
        "is_agreed": when(attempt.is_text(), has_sms_consent()).otherwise(
            is_true("consent_call")
        ),
        "is_in_hours": ~is_outside_hours("lead_local_hour", policy.allowed_hours),
    }
    enriched_attempts = zones.with_local_hour(join_to_leads(attempts, lead_attributes))
    flagged_attempts = materialize(
        enriched_attempts.select(
            "lead_id", *attempt.ATTEMPT_ORDER, "channel", "status", *alias_all(flags)
        )
    )

    def aggregate_allowed(is_allowed: Column) -> Column:
        return struct(
            *(
                agg.alias(name)
                for name, agg in activity_aggregates(is_allowed).items()
                if name not in _UNUSED_AGGREGATES
            )
        )

    conditions = _guard_conditions()
    per_lead = (
        join_to_leads(
            flagged_attempts,
            flagged_attempts.groupBy("lead_id").agg(*alias_all(_stop_signals())),
        )
        .groupBy("lead_id")
        .agg(
            *(
                aggregate_allowed(is_allowed).alias(guard)
                for guard, is_allowed in conditions.items()
            )
        )
    )
    variants = array(
        *(
            struct(lit(guard).alias("guard"), col(guard).alias("remains"))
            for guard in conditions
        )
    )
    replayed = (
        with_duplicate_flags(leads)
        .join(per_lead, "lead_id", "left")
        .select("*", inline(variants))
        .select(
            "*",
            "remains.*",
            (col(UNGUARDED)["attempts"] - col("remains.attempts")).alias("blocked"),
        )
        .fillna(0, ["attempts", "reachable_attempts", "texts", "blocked"])
    )
    return build_scorecard(
        with_advice(with_handling(replayed, policy)),
        "guard",
        "source",
        blocked_attempts=F.sum("blocked"),
        affected_leads=count_if(col("blocked") > 0),
        lost_connects=count_if(
            col(UNGUARDED)["first_connect_at"].isNotNull() & ~has_connected()
        ),
    )


def _is_permitted() -> Column:
    return col("is_agreed") & col("is_in_hours")


def _stop_signals() -> dict[str, Column]:
    """Build aggregates for a lead's first terminal error and connect, both as logged and with all guards applied."""

    def first_position(condition: Column) -> Column:
        return F.min(when(condition, attempt.position()))

    guarded_error = first_position(_is_permitted() & attempt.is_terminal_error())
    is_permitted_connect = _is_permitted() & attempt.is_connect()
    call_connect = first_position(is_permitted_connect & attempt.is_call())
    text_connect = first_position(is_permitted_connect & attempt.is_text())
    return {
        "logged_error": first_position(attempt.is_terminal_error()),
        "logged_connect": activity_aggregates()["first_connect_at"],
        "guarded_error": guarded_error,
        "guarded_connect": least(
            call_connect, when(~is_true(text_connect > guarded_error), text_connect)
        )["attempted_at"],
    }


def _guard_conditions() -> dict[str, Column]:
    """Map each guard to the condition under which it allows an attempt."""

    def is_not_retry(error_col: str) -> Column:
        return ~is_true(attempt.is_text() & (attempt.position() > col(error_col)))

    def is_not_after(connect_col: str) -> Column:
        return ~is_true(col("attempted_at") > col(connect_col))

    return {
        UNGUARDED: lit(True),
        "consent": col("is_agreed"),
        "quiet_hours": col("is_in_hours"),
        "circuit_breaker": is_not_retry("logged_error"),
        "stop_on_connect": is_not_after("logged_connect"),
        "all": _is_permitted()
        & is_not_retry("guarded_error")
        & is_not_after("guarded_connect"),
    }
