"""Queries that attribute failures to a partner, day, batch or agent, and estimate their cost."""

from pyspark.sql import DataFrame, SparkSession

from followthrough.functions.wallclock import MINUTE
from followthrough.operators import agents, diagnostics, kpis, ledger
from followthrough.operators.costs import CostAssumptions, estimate_leakage
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.tables import Tables


def _load_outcomes(spark: SparkSession, data_dir: str, policy: Policy) -> DataFrame:
    tables = Tables(spark, data_dir)
    return ledger.outcomes(tables.leads, tables.attempts, policy)


def reconciliation_funnel(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a per-partner funnel of leads received, leads worked, attempts and outcomes."""
    return kpis.build_funnel(_load_outcomes(spark, data_dir, policy), "source")


def latency_by_partner(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the range and median of first-touch latency per partner and SLA status."""
    return diagnostics.summarize_latency(
        _load_outcomes(spark, data_dir, policy), "source", "sla_status"
    )


def partner_daily_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    prior_days: int = 7,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each partner's daily failure rate with the preceding `prior_days` days, to show when it changed."""
    return diagnostics.daily_failure_trend(
        _load_outcomes(spark, data_dir, policy), prior_days
    )


def failure_id_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = 3,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find runs of consecutive lead IDs with the same partner and failure, which suggest a lost or delayed batch."""
    return diagnostics.find_failure_blocks(
        _load_outcomes(spark, data_dir, policy), min_length
    )


def batch_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signs of batch file delivery per partner: receipts exactly on the hour and IDs out of time order."""
    return diagnostics.detect_batch_delivery(Tables(spark, data_dir).leads)


def outcome_spread(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count distinct agents and partners per outcome. A failure that affects all of them is systemic."""
    return diagnostics.measure_outcome_spread(_load_outcomes(spark, data_dir, policy))


def agent_workload(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize each agent's attempts and leads, and the outcomes of the leads the agent owns."""
    tables = Tables(spark, data_dir)
    return agents.summarize_workload(tables.leads, tables.attempts, policy)


def agent_off_hours_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sessionize each agent's attempts outside staffed hours, to detect unattended automated dialing."""
    return agents.sessionize_off_hours_attempts(
        Tables(spark, data_dir).attempts, gap_minutes * MINUTE, policy
    )


def call_duration_watch(
    spark: SparkSession, data_dir: str, *, short_call_seconds: int = 3
) -> DataFrame:
    """Summarize each agent's call durations and connect rate, to detect calls placed only to meet the first-touch SLA."""
    return agents.summarize_call_durations(
        Tables(spark, data_dir).events, short_call_seconds
    )


def leakage_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: CostAssumptions = CostAssumptions(),
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the cost of process failures per partner: recoverable leads, revenue at risk and legal exposure."""
    tables = Tables(spark, data_dir)
    evaluated_leads = ledger.evaluate_leads(
        tables.leads, tables.attempts, policy, zip_timezones=tables.zip_timezones
    )
    return estimate_leakage(evaluated_leads, tables.prices, prices)
