"""Identity resolution and duplicate lead queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from followthrough.operators import people
from followthrough.operators.identity import cluster_leads
from followthrough.operators.sensitivity import count_repeats_per_window
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.tables import Tables


def person_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per phone key, summarizing its leads, partners and first lead."""
    return people.resolve_people(Tables(spark, data_dir).leads)


def person_lead_ranks(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank each person's leads and flag duplicates within the dedupe window."""
    return people.rank_person_leads(Tables(spark, data_dir).leads, policy)


def identity_key_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates found by each match key: raw phone, phone key, email and name."""
    return people.compare_identity_keys(Tables(spark, data_dir).leads)


def duplicate_lead_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each repeat lead with the person's previous lead: time gap, partner, property, agent and outcome."""
    tables = Tables(spark, data_dir)
    return people.compare_repeat_leads(tables.leads, tables.attempts)


def partner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people shared by each pair of partners, and report which partner sent them first."""
    return people.count_partner_overlap(Tables(spark, data_dir).leads)


def person_over_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, agents, conversations and subsequent outreach for each person with multiple leads."""
    tables = Tables(spark, data_dir)
    return people.measure_over_contact(tables.leads, tables.attempts)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leads into connected components linked by shared valid phones and emails."""
    return cluster_leads(Tables(spark, data_dir).leads)


def dedupe_window_sensitivity(
    spark: SparkSession, data_dir: str, *, window_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Count the leads each dedupe window would suppress, and how many of those may be separate inquiries."""
    return count_repeats_per_window(Tables(spark, data_dir).leads, window_days)
