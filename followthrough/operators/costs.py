"""Cost estimates for process failures."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    trim,
    try_divide,
    when,
)

from followthrough.functions import rules
from followthrough.functions.common import alias_all
from followthrough.functions.contacts import is_dialable
from followthrough.operators.skew import take_first_n_per_group
from followthrough.vocabulary import CONNECTED


@dataclass(frozen=True)
class CostAssumptions:
    """Fallbacks for values missing from the price table, in its currency. Finance should replace these placeholders.

    Attributes:
        cost_per_lead: the amount paid to a partner per lead.
        close_rate: the share of conversations that end in a sale.
        revenue_per_close: the revenue per sale.
        damages_per_breach: the exposure for one unlawful contact; 500 is the US statutory amount.
    """

    cost_per_lead: float = 40.0
    close_rate: float = 0.05
    revenue_per_close: float = 3000.0
    damages_per_breach: float = 500.0


def estimate_leakage(
    ledger: DataFrame, partner_prices: DataFrame, assumptions: CostAssumptions
) -> DataFrame:
    """Estimate leads lost to process failures, revenue at risk and legal exposure per partner.

    A failed lead is recoverable if it is still workable: it has a dialable number, has call consent and
    is not a duplicate of an earlier lead. The expected connect rate is that of the partner's workable
    leads without a process failure, falling back to the overall rate if the partner has none.

    Consent exposure counts every text sent without consent. Quiet-hours exposure counts one breach per
    flagged lead and is reported separately because it depends on the log's assumed time zone.

    The join to `partner_prices` ignores case and surrounding spaces. If a partner's row or any of its values
    is missing, `assumptions` supplies the fallback and `has_own_prices` is false.
    """
    is_workable = is_dialable() & col("consent_call") & ~col("flag_repeat_lead")
    is_failure = rules.is_process_failure()
    counts = {
        "leads": count("*"),
        "process_failures": count_if(is_failure),
        "recoverable_leads": count_if(col("workable") & is_failure),
        "texts_without_consent": F.sum(
            when(col("flag_consent_violation"), col("texts")).otherwise(0)
        ),
        "quiet_hours_leads": count_if("flag_quiet_hours_risk"),
        "finished": count_if(col("workable") & ~is_failure),
        "connected": count_if(col("workable") & rules.has_outcome(CONNECTED)),
    }
    join_key = lower(trim("source")).alias("partner")
    price_cols = ("cost_per_lead", "close_rate", "revenue_per_close")
    price_lookup = take_first_n_per_group(
        partner_prices.select(join_key, "*"), ["partner"], ["source"]
    ).select("partner", *price_cols)
    partner_counts = (
        ledger.withColumn("workable", is_workable)
        .groupBy("source")
        .agg(*alias_all(counts))
    )
    partners = partner_counts.select("*", join_key).join(
        price_lookup, "partner", "left"
    )

    global_window = Window.partitionBy()
    overall_rate = try_divide(
        F.sum("connected").over(global_window), F.sum("finished").over(global_window)
    )
    connect_rate = coalesce(try_divide("connected", "finished"), overall_rate, lit(0.0))
    lost_connects = col("recoverable_leads") * col("expected_connect_rate")
    amounts = {
        "revenue_at_risk": lost_connects * col("close_rate") * col("revenue_per_close"),
        "wasted_lead_spend": col("process_failures") * col("cost_per_lead"),
        "consent_exposure": col("texts_without_consent")
        * assumptions.damages_per_breach,
        "quiet_hours_exposure": col("quiet_hours_leads")
        * assumptions.damages_per_breach,
    }
    return (
        partners.withColumn("expected_connect_rate", connect_rate)
        .withColumn(
            "has_own_prices", least(*(col(name).isNotNull() for name in price_cols))
        )
        .fillna({name: getattr(assumptions, name) for name in price_cols})
        .withColumn("lost_connects", lost_connects)
        .withColumns({name: amount.cast("double") for name, amount in amounts.items()})
        .drop("finished", "connected", "partner", *price_cols)
    )
