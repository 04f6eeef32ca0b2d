"""Lead-outreach analytics on Spark: SLA and cadence tracking, outcomes and next actions for each lead."""

from followthrough.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
