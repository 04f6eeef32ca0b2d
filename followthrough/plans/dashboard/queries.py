"""Queries for the dashboard's cards, charts and tables, all derived from the ledger.

`selection` filters the leads in a chart. It is applied after the ledger is computed, so a lead keeps its duplicate
flag even if the matching lead is filtered out. `as_of` is the time at which deadlines are evaluated, and defaults
to the timestamp of the latest attempt.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from followthrough.functions.wallclock import timestamp_ntz_literal
from followthrough.jobs import publishing
from followthrough.jobs.kpi_history import backfill_history
from followthrough.jobs.sweeps import sweep_queue
from followthrough.operators import kpis, ledger, views
from followthrough.operators.activity import log_clock
from followthrough.operators.history import get_lead_attempts
from followthrough.operators.views import ALL_LEADS, LedgerFilter
from followthrough.plans.outputs import open_store
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.store import Store
from followthrough.sources.tables import Tables
from followthrough.vocabulary import ABANDONED, DEAD_END

# Default filters and settings, used when the caller provides none.
WINTER_LEADS_OF_MAIN_PARTNERS = LedgerFilter(
    sources=("Zelmorra Homes", "Tavnor Leads", "Brindlehatch"),
    received=(date(2025, 12, 1), date(2026, 2, 28)),
    sms_consents=("Yes", "Not captured"),
)
LONG_STALLED_LEADS = LedgerFilter(
    outcomes=(DEAD_END.label, ABANDONED.label),
    action_statuses=("Overdue 1h+", "Overdue 24h+"),
)
SAVED_SEARCH = ("9517", "L-9642", "9733", "L-9733", "9790", "951")
SAVED_SELECTIONS = {
    "abandoned": LedgerFilter(outcomes=(ABANDONED.label,)),
    "partners": LedgerFilter(sources=("Brindlehatch", "Tavnor Leads")),
    "search": LedgerFilter(lead_ids=("9642", "L-9733")),
    "overdue": LedgerFilter(
        received=(date(2026, 1, 1), date(2026, 1, 31)),
        action_statuses=("Overdue 24h+",),
        sms_consents=("Yes",),
    ),
}
SLA_STATUS_SORT_COLUMNS = ("sla_status", "source")
SAVED_SWEEPS = (
    datetime(2026, 3, 12, 15, 30),
    datetime(2026, 3, 12, 22),
    datetime(2026, 3, 13, 16),
    datetime(2026, 3, 14, 8),
)


def _evaluate_selected_leads(
    tables: Tables,
    selection: LedgerFilter,
    as_of: datetime | None,
    policy: Policy,
    **kwargs,
) -> DataFrame:
    return ledger.evaluate_leads(
        tables.leads, tables.attempts, policy, as_of, **kwargs
    ).where(selection.condition())


def _compute_selected_handling(
    tables: Tables, selection: LedgerFilter, as_of: datetime | None, policy: Policy
) -> DataFrame:
    lead_handling = ledger.compute_handling_columns(
        tables.leads, tables.attempts, policy
    )
    return ledger.aged(lead_handling, log_clock(tables.attempts, as_of), policy).where(
        selection.condition()
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish all seven dashboard datasets from a single snapshot of the tables, and report their sizes."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, output_dir)
    return publishing.refresh_dashboard(
        tables.leads,
        tables.attempts,
        tables.zip_timezones,
        tables.targets,
        store,
        policy,
        database,
        as_of,
    )


def filtered_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    selections: Mapping[str, LedgerFilter] = SAVED_SELECTIONS,
    sort_by: Sequence[str] = SLA_STATUS_SORT_COLUMNS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish every chart for each named selection of leads, and return all chart values."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, output_dir)
    publishing.publish_selections(
        tables.leads,
        tables.attempts,
        tables.zip_timezones,
        tables.targets,
        selections,
        sort_by,
        store,
        policy,
        as_of,
    )
    return publishing.read_chart_values(store.current)


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each of the six headline KPIs with its target."""
    tables = Tables(spark, data_dir)
    return kpis.compare_with_targets(
        _evaluate_selected_leads(tables, selection, as_of, policy), tables.targets
    )


def filtered_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = WINTER_LEADS_OF_MAIN_PARTNERS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the lead count and six headline KPIs for the selected leads."""
    return kpis.build_scorecard(
        _evaluate_selected_leads(Tables(spark, data_dir), selection, as_of, policy)
    )


def partner_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the six headline KPIs per partner, to show whether a problem is global or specific to one source."""
    return kpis.build_scorecard(
        _evaluate_selected_leads(Tables(spark, data_dir), selection, as_of, policy),
        "source",
    )


def segment_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the six headline KPIs by SMS consent, by received date and overall."""
    evaluated_leads = _evaluate_selected_leads(
        Tables(spark, data_dir), selection, as_of, policy
    )
    return kpis.build_segment_scorecard(evaluated_leads, "sms_consent", "received_date")


def promise_kept_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each partner's promise-kept rate, coverage, median time to first touch and texts per connect."""
    return kpis.build_promise_scorecard(
        _evaluate_selected_leads(Tables(spark, data_dir), selection, as_of, policy),
        "source",
    )


def outcome_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count leads by outcome, with each outcome's share and responsible team."""
    return kpis.count_outcomes(
        _compute_selected_handling(Tables(spark, data_dir), selection, as_of, policy)
    )


def stage_by_action_status(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count leads per lifecycle stage, pivoted by next action status (done, pending or overdue)."""
    return kpis.pivot_stage_by_status(
        _compute_selected_handling(Tables(spark, data_dir), selection, as_of, policy),
        policy,
    )


def taxonomy_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count leads for each stage, critical exception, target status and risk flag."""
    tables = Tables(spark, data_dir)
    return kpis.count_taxonomy(
        _evaluate_selected_leads(
            tables, selection, as_of, policy, zip_timezones=tables.zip_timezones
        )
    )


def exception_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each overdue lead with its position in the unfiltered queue, its exception and its next action."""
    tables = Tables(spark, data_dir)
    return views.build_overdue_queue_with_journeys(
        _evaluate_selected_leads(tables, ALL_LEADS, as_of, policy),
        tables.attempts,
        selection,
    )


def sorted_ledger_view(
    spark: SparkSession,
    data_dir: str,
    *,
    sort_by: Sequence[str] = SLA_STATUS_SORT_COLUMNS,
    selection: LedgerFilter = ALL_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return `views.FOUR_QUESTION_COLUMNS` numbered by `sort_by`. The default order groups late leads by partner."""
    return views.build_sorted_view(
        _evaluate_selected_leads(
            Tables(spark, data_dir), selection, as_of, policy, journeys=True
        ),
        sort_by,
    )


def filtered_attempt_history(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: LedgerFilter = LONG_STALLED_LEADS,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return all calls and texts for the selected leads, as shown in a chart drill-down."""
    tables = Tables(spark, data_dir)
    return get_lead_attempts(
        _compute_selected_handling(tables, selection, as_of, policy), tables.attempts
    )


def lead_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = SAVED_SEARCH,
    dashboard_dir: str | None = None,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Look up leads by ID, with or without the prefix, and return their evaluations joined to their attempts.

    If `dashboard_dir` points to the output of `dashboard_refresh`, read only the matching published rows
    and skip the source tables.
    """
    if dashboard_dir is None:
        tables = Tables(spark, data_dir)
        return views.investigate_leads(
            tables.leads, tables.attempts, tables.zip_timezones, terms, policy, as_of
        )
    published_ledger, attempt_detail = map(
        Store(spark, dashboard_dir).read, (publishing.LEDGER, publishing.ATTEMPT_DETAIL)
    )
    current_ledger = (
        published_ledger
        if as_of is None
        else ledger.aged(published_ledger, timestamp_ntz_literal(as_of), policy)
    )
    return views.look_up_leads(current_ledger, attempt_detail, terms)


def kpi_history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dates: tuple[date, date] = (date(2025, 10, 21), date(2026, 3, 13)),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backfill each partner's headline KPIs and overdue count as of the start of each day in the `dates` range."""
    tables = Tables(
        spark, data_dir, until=datetime.combine(dates[1], datetime.min.time())
    )
    return backfill_history(
        tables.leads, tables.attempts, *dates, open_store(spark, output_dir), policy
    )


def queue_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the exception queue at `as_of` (default: the current time) and return the escalation log."""
    now = datetime.now(ZoneInfo(policy.log_zone)).replace(tzinfo=None)
    return live_queue_sweeps(
        spark, data_dir, output_dir=output_dir, sweeps=[as_of or now], policy=policy
    )


def live_queue_sweeps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sweeps: Sequence[datetime] = SAVED_SWEEPS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Evaluate the exception queue at each sweep time and return the log of newly overdue or escalated leads."""
    tables = Tables(spark, data_dir)
    return sweep_queue(
        tables.leads, tables.attempts, sweeps, open_store(spark, output_dir), policy
    )
