"""Phone-based identity resolution. Leads that share a phone key belong to one person, regardless of partner.

Placeholder phones create a few heavily skewed keys, so windows and joins here avoid using the phone key alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    min_by,
    posexplode,
    rank,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from followthrough.functions import attempts as attempt
from followthrough.functions.common import is_true, alias_all
from followthrough.functions.contacts import phone_key
from followthrough.functions.rules import duplicate_flags, has_connected
from followthrough.functions.wallclock import DAY, HOUR, elapsed
from followthrough.operators.activity import join_to_leads, with_activity
from followthrough.operators.skew import SlicedRows, salted_join
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.session import get_shuffle_partitions
from followthrough.sources.literals import create_literal_table
from followthrough.sources.scratch import materialize

# Sort order for a person's leads. The lead ID is only a tiebreaker for equal timestamps.
LEAD_ORDER = ("received_at", "lead_id")


def with_phone_key(leads: DataFrame) -> DataFrame:
    """Add `phone_e164`, unless it was already stored at load time."""
    return (
        leads
        if "phone_e164" in leads.columns
        else leads.withColumn("phone_e164", phone_key())
    )


def partition_by_person(leads: DataFrame) -> SlicedRows:
    """Partition leads by person and order them by receipt time for window operations."""
    return SlicedRows.of(with_phone_key(leads), ["phone_e164"], LEAD_ORDER)


def resolve_people(leads: DataFrame) -> DataFrame:
    """Return one row per person with their lead count, partner count and earliest lead."""
    return (
        with_phone_key(leads)
        .groupBy("phone_e164")
        .agg(
            count("*").alias("leads_for_person"),
            count_distinct("source").alias("partners"),
            F.min("received_at").alias("first_seen"),
            min_by("lead_id", struct(*LEAD_ORDER)).alias("first_lead_id"),
        )
    )


def find_shared_phones(leads: DataFrame) -> DataFrame:
    """Return the phone keys shared by multiple leads, with their lead counts."""
    return (
        with_phone_key(leads)
        .groupBy("phone_e164")
        .agg(count("*").alias("leads"))
        .where(col("leads") > 1)
    )


def with_duplicate_flags(leads: DataFrame) -> DataFrame:
    """Add `flag_duplicate_journey` (the person has another lead) and `flag_repeat_lead` (an earlier one)."""
    person_leads = (
        partition_by_person(leads)
        .with_total("leads_for_person", count("phone_e164"), combine=F.sum)
        .with_total("first_seen", F.min("received_at"), combine=F.min)
    )
    return (
        person_leads.result()
        .withColumns(duplicate_flags())
        .drop("leads_for_person", "first_seen")
    )


def is_within_dedupe_window(policy: Policy) -> Column:
    """Check whether a lead was received within the dedupe window (inclusive) of the person's `previous` lead."""
    return is_true(
        col("received_at") - col("previous.received_at") <= policy.dedupe_days * DAY
    )


def rank_person_leads(leads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rank each person's leads by receipt time and flag repeats within the dedupe window."""
    ranked = (
        partition_by_person(leads)
        .with_position("person_lead_rank")
        .with_previous()
        .with_total("person_lead_count", count("*"), combine=F.sum)
    )
    return ranked.result().select(
        "lead_id",
        col("phone_e164").alias("person_key"),
        "person_lead_count",
        "person_lead_rank",
        is_within_dedupe_window(policy).alias("is_repeat_lead"),
    )


def _filter_duplicate_leads(leads: DataFrame) -> DataFrame:
    return with_duplicate_flags(leads).where("flag_duplicate_journey")


def compare_repeat_leads(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each lead after a person's first, set against the one just before it: n leads give n - 1 rows."""
    compare_cols = ("source", "property_zip", "agent_id", "connected")
    duplicate_leads = with_activity(
        _filter_duplicate_leads(leads), attempts
    ).withColumn("connected", has_connected())
    duplicate_leads = materialize(
        duplicate_leads.select("phone_e164", *LEAD_ORDER, *compare_cols)
    )
    previous = col("previous")
    return (
        partition_by_person(duplicate_leads)
        .with_previous(*compare_cols)
        .result()
        .where(previous.isNotNull())
        .select(
            "lead_id",
            previous["lead_id"].alias("previous_lead_id"),
            "phone_e164",
            elapsed(previous["received_at"], "received_at", HOUR).alias("hours_apart"),
            (col("source") != previous["source"]).alias("different_partner"),
            (col("property_zip") != previous["property_zip"]).alias("different_zip"),
            (col("agent_id") != previous["agent_id"]).alias("different_agent"),
            (col("connected") & previous["connected"]).alias("both_connected"),
        )
    )


def measure_over_contact(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Aggregate contact activity for each person with multiple leads, across all of their leads."""
    duplicate_leads = _filter_duplicate_leads(leads).select("lead_id", "phone_e164")
    person_attempts = join_to_leads(attempts, duplicate_leads).withColumn(
        "is_connect", attempt.is_connect()
    )
    person_attempts = materialize(person_attempts.drop("channel", "status"))
    connect_stats = (
        person_attempts.where("is_connect")
        .groupBy("phone_e164")
        .agg(
            count_distinct("lead_id").alias("connected_leads"),
            F.min("attempted_at").alias("first_connect_at"),
        )
    )
    aggregates = {
        "attempts": count("*"),
        "agents": count_distinct("agent_id"),
        "connected_leads": F.max("connected_leads"),
        "first_connect_at": F.max("first_connect_at"),
        "attempts_after_connect": count_if(
            col("attempted_at") > col("first_connect_at")
        ),
    }
    enriched_attempts = salted_join(
        person_attempts, connect_stats, ["phone_e164"], ["attempt_id"], "left"
    )
    person_stats = enriched_attempts.groupBy("phone_e164").agg(*alias_all(aggregates))
    return find_shared_phones(leads).join(person_stats, "phone_e164", "left").fillna(0)


def compare_identity_keys(leads: DataFrame) -> DataFrame:
    """Compute duplicate counts and the duplicate rate for each candidate identity key."""
    candidates = {
        "raw_phone": col("phone"),
        "phone_e164": phone_key(),
        "email": col("email"),
        # The length prefix keeps the key unambiguous even if a name contains the delimiter.
        "name": concat_ws(":", length("first_name"), "first_name", "last_name"),
    }
    key_values = (
        leads.select(*alias_all(candidates))
        .unpivot([], list(candidates), "key_type", "value")
        .dropna()
    )
    lead_count = col("count")
    key_stats = (
        key_values.groupBy("key_type", "value")
        .count()
        .groupBy("key_type")
        .agg(
            count("*").alias("distinct_keys"),
            count_if(lead_count > 1).alias("shared_keys"),
            F.sum(when(lead_count > 1, lead_count)).alias("leads_on_shared_keys"),
        )
    )
    key_types = create_literal_table(
        leads.sparkSession, "key_type string", [(name,) for name in candidates]
    )
    return (
        key_types.join(key_stats, "key_type", "left")
        .fillna(0)
        .withColumn("duplicate_rate", try_divide("shared_keys", "distinct_keys"))
    )


def count_partner_overlap(leads: DataFrame) -> DataFrame:
    """For each pair of partners, count the people both sent and how many each partner sent first.

    To avoid a self-join on leads, each person is reduced to one entry per partner, people with the same
    partner sequence are aggregated, and only the distinct sequences are exploded into partner pairs.
    """
    first_sent = (
        with_phone_key(leads)
        .groupBy("phone_e164", "source")
        .agg(F.min("received_at").alias("sent_at"))
    )
    partner_rank = rank().over(Window.partitionBy("phone_e164").orderBy("sent_at"))
    ranked = first_sent.withColumn("place", partner_rank).groupBy("phone_e164")
    people = ranked.agg(
        sort_array(collect_list(struct("source", "place"))).alias("partners")
    )
    partner_sequences = (
        people.where(size("partners") > 1)
        .groupBy("partners")
        .agg(count("*").alias("people"))
    )
    remaining_partners = F.slice("partners", col("index") + 2, size("partners"))
    rank_diff = col("b.place") - col("a.place")
    return (
        partner_sequences.select("*", posexplode("partners").alias("index", "a"))
        .select("people", "a", remaining_partners.alias("later"))
        .repartition(get_shuffle_partitions(leads), "a", "later")
        .select("people", "a", explode("later").alias("b"))
        .groupBy(col("a.source").alias("source_a"), col("b.source").alias("source_b"))
        .agg(
            F.sum("people").alias("shared_people"),
            F.sum(when(rank_diff > 0, col("people")).otherwise(0)).alias("a_first"),
            F.sum(when(rank_diff < 0, col("people")).otherwise(0)).alias("b_first"),
        )
    )
