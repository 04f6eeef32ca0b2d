"""Write lead status changes back to the CRM."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from followthrough.operators.actions import apply_status_changes, status_changes
from followthrough.operators.deliveries import with_missing_leads
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.schemas import LEADS
from followthrough.sources.scratch import materialize
from followthrough.sources.store import Store

STATUS_CHANGES = "status_changes"


def write_back_statuses(
    source_leads: DataFrame,
    attempts: DataFrame,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute status corrections, then atomically append them to the change feed and apply them to the lead table.

    Each run inserts any `source_leads` missing from the store, so a rerun reports only new changes.
    The feed is append-only, and consumers use its `release` column as an offset. Returns this run's changes.
    """
    with store.release() as draft:
        leads = materialize(
            with_missing_leads(
                draft.read(LEADS.name, source_leads.schema), source_leads
            )
        )
        pending_changes = status_changes(leads, attempts, policy).withColumn(
            "release", lit(draft.number)
        )
        changes = draft.append(STATUS_CHANGES, pending_changes).drop("release")
        draft.replace(LEADS.name, apply_status_changes(leads, changes))
    return changes
