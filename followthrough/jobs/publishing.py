"""Publish the datasets that the dashboard and SQL users read."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, flatten, lit, size

from followthrough.functions.common import all_matches
from followthrough.functions.rules import is_overdue
from followthrough.jobs.parallel import run_concurrently
from followthrough.operators import kpis
from followthrough.operators.activity import join_to_leads, log_clock
from followthrough.operators.history import build_attempt_detail
from followthrough.operators.ledger import build_ledger
from followthrough.operators.skew import SlicedRows
from followthrough.operators.views import (
    FOUR_QUESTION_COLUMNS,
    QUEUE_COLUMNS,
    LedgerFilter,
    build_overdue_queue,
)
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.literals import create_literal_table
from followthrough.sources.scratch import materialize
from followthrough.sources.store import Release, Store

LEDGER = "outreach_ledger"
ATTEMPT_DETAIL = "attempt_detail"

# Each chart's row key and measure columns. None means all non-key columns.
CHARTS = {
    "kpi_summary": ("metric", ["value"]),
    "outcome_distribution": ("primary_outcome", ["leads", "share"]),
    "stage_by_action_status": ("current_stage", None),
    "partner_scorecard": ("source", None),
    "exception_queue": ("lead_id", ["queue_position"]),
    "sorted_ledger_view": ("lead_id", ["sort_position"]),
    ATTEMPT_DETAIL: ("attempt_id", ["attempt_number"]),
}
# The ledger columns that those charts show or are computed from.
_CHARTED_COLUMNS = (
    *(
        "lead_id",
        "as_of",
        "primary_outcome",
        "handling_success",
        "cadence_eligible",
        "cadence_complete",
    ),
    *("is_critical_exception", *QUEUE_COLUMNS, *FOUR_QUESTION_COLUMNS),
)


def publish(
    name: str, df: DataFrame, store: Store, database: str | None = None
) -> DataFrame:
    """Overwrite one dataset, register it as a SQL view under its name, and return the stored copy."""
    with store.release() as draft:
        published_df = draft.replace(name, df)
    store.current.register_views(name, database=database)
    return published_df


def refresh_dashboard(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    targets: DataFrame,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
    database: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite all seven dashboard datasets in one release, and return their row counts.

    The ledger is computed once and every lead-level view is derived from its stored copy, so the charts are
    consistent. Ledger and attempt detail files are sorted by lead id to enable data skipping on lookups.
    """
    with store.release() as draft:
        ledger = draft.replace(
            LEDGER,
            _sort_partitions_by_lead(
                build_ledger(leads, attempts, zip_timezones, policy, as_of)
            ),
        )
        view_builders = {
            ATTEMPT_DETAIL: lambda: _sort_partitions_by_lead(
                build_attempt_detail(leads, attempts, zip_timezones, policy)
            ),
            "kpi_summary": lambda: kpis.compare_with_targets(ledger, targets),
            "outcome_distribution": lambda: kpis.count_outcomes(ledger),
            "stage_by_action_status": lambda: kpis.pivot_stage_by_status(
                ledger, policy
            ),
            "exception_queue": lambda: build_overdue_queue(ledger),
            "partner_scorecard": lambda: kpis.build_scorecard(ledger, "source"),
        }
        run_concurrently(
            store.spark,
            lambda name, build: draft.replace(name, build()),
            view_builders.items(),
        )
    datasets = [LEDGER, *view_builders]
    store.current.register_views(*datasets, database=database)

    row_counts = (
        store.read(name).select(
            lit(name).alias("dataset"), count("*").alias("row_count")
        )
        for name in datasets
    )
    return reduce(DataFrame.union, row_counts).withColumn(
        "as_of", log_clock(attempts, as_of)
    )


def _sort_partitions_by_lead(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions("lead_id")


def publish_selections(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    targets: DataFrame,
    selections: Mapping[str, LedgerFilter],
    sort_by: Sequence[str],
    store: Store,
    policy: Policy = DEFAULT_POLICY,
    as_of: datetime | None = None,
) -> None:
    """Overwrite the seven `CHARTS` for every selection, as `selected_<chart>` tables with a `selection` column.

    The ledger and each chart are computed once for all selections. Shares and sort positions are per selection.
    Duplicate flags, the as-of time and queue positions are based on all leads. The charts need only the ledger rows
    that are selected or overdue, as the overdue rows determine queue positions.
    """
    matching_selections = all_matches(
        (selection.condition(), name) for name, selection in selections.items()
    )
    full_ledger = build_ledger(leads, attempts, zip_timezones, policy, as_of)
    tagged_ledger = full_ledger.withColumn(
        "selection", matching_selections.cast("array<string>")
    )
    is_selected = size("selection") > 0
    required_columns = dict.fromkeys([*_CHARTED_COLUMNS, *sort_by, "selection"])
    ledger = materialize(
        tagged_ledger.where(is_selected | is_overdue()).select(*required_columns)
    )
    selection_names = create_literal_table(
        store.spark, "selection string", [(name,) for name in selections]
    )

    def explode_selections(df: DataFrame) -> DataFrame:
        return df.withColumn("selection", explode("selection"))

    def build_sorted_view() -> DataFrame:
        sliced_rows = SlicedRows.of(
            selected_leads, ["selection"], [*dict.fromkeys([*sort_by, "lead_id"])]
        )
        columns = ["selection", "lead_id", "sort_position", *FOUR_QUESTION_COLUMNS]
        return sliced_rows.with_position("sort_position").result().select(columns)

    def build_selected_attempt_detail() -> DataFrame:
        # Aggregate to one row per id, so duplicate source leads don't fan out their attempts before numbering.
        lead_selections = flatten(collect_list("selection")).alias("selection")
        selections_by_lead = materialize(
            ledger.where(is_selected).groupBy("lead_id").agg(lead_selections)
        )
        selected_attempts = materialize(join_to_leads(attempts, selections_by_lead))
        detail = build_attempt_detail(
            leads, selected_attempts, zip_timezones, policy, further=["selection"]
        )
        return explode_selections(detail).select(
            *dict.fromkeys(["lead_id", *detail.columns])
        )

    selected_leads = explode_selections(ledger)
    chart_builders = {
        "kpi_summary": lambda: kpis.compare_with_targets(
            selected_leads, targets, groups=selection_names
        ),
        "outcome_distribution": lambda: kpis.count_outcomes(
            selected_leads, "selection"
        ),
        "stage_by_action_status": lambda: kpis.pivot_stage_by_status(
            selected_leads, policy, "selection"
        ),
        "partner_scorecard": lambda: kpis.build_scorecard(
            selected_leads, "selection", "source"
        ),
        "exception_queue": lambda: explode_selections(
            build_overdue_queue(ledger, [*QUEUE_COLUMNS, "selection"])
        ),
        "sorted_ledger_view": build_sorted_view,
        ATTEMPT_DETAIL: build_selected_attempt_detail,
    }
    with store.release() as draft:
        run_concurrently(
            store.spark,
            lambda name, build: draft.replace(f"selected_{name}", build()),
            chart_builders.items(),
        )


def read_chart_values(release: Release) -> DataFrame:
    """Return the values written by `publish_selections`, with one row per selection, chart, row key and measure."""

    def unpivot_chart(
        chart: str, key_column: str, measures: list[str] | None
    ) -> DataFrame:
        chart_df = release.read(f"selected_{chart}")
        measures = measures or [
            name for name in chart_df.columns if name not in ("selection", key_column)
        ]
        id_columns = [
            "selection",
            lit(chart).alias("chart"),
            col(key_column).alias("row_key"),
        ]
        wide_df = chart_df.select(
            *id_columns, *(col(name).cast("double") for name in measures)
        )
        return wide_df.unpivot(
            ["selection", "chart", "row_key"], measures, "measure", "value"
        )

    return reduce(
        DataFrame.union,
        (unpivot_chart(chart, *chart_spec) for chart, chart_spec in CHARTS.items()),
    )
