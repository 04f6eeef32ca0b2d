"""Backfill the daily history of the headline metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from followthrough.operators.snapshots import build_daily_scorecards
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.store import Store

KPI_HISTORY = "kpi_history"


def backfill_history(
    leads: DataFrame,
    attempts: DataFrame,
    start_date: date,
    end_date: date,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite only the history from `start_date` to `end_date` (inclusive) and return the new rows."""
    scorecards = build_daily_scorecards(leads, attempts, start_date, end_date, policy)
    in_date_range = to_date("as_of").between(start_date, end_date)
    with store.release() as draft:
        retained_history = draft.read(KPI_HISTORY, if_absent=scorecards.schema).where(
            ~in_date_range
        )
        return draft.replace(KPI_HISTORY, retained_history.union(scorecards)).where(
            in_date_range
        )
