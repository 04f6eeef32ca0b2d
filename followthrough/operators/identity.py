"""Identity resolution across phone numbers: transitively link leads that share a valid phone or an email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from followthrough.functions.contacts import email_key, is_dialable
from followthrough.operators.components import connected_components
from followthrough.operators.people import with_phone_key
from followthrough.operators.skew import salted_join
from followthrough.sources.scratch import materialize


def cluster_leads(leads: DataFrame) -> DataFrame:
    """Return each lead with its cluster's ID (the minimum lead ID), lead count and partner count.

    Leads with the same phone map to a single node, and a shared email links each of its phones to the
    minimum one. The graph therefore has an edge only where an email connects two phones, which avoids
    generating lead pairs, even for a placeholder email.
    """
    keys = with_phone_key(leads).select(
        "lead_id",
        "source",
        when(is_dialable(), col("phone_e164")).alias("phone"),
        email_key().alias("email"),
    )
    # An email with no valid phone is its own node. It contains "@", so it cannot collide with a phone.
    shared_emails = (
        keys.dropna(subset=["email"])
        .groupBy("email")
        .agg(
            count("*").alias("holders"),
            coalesce(F.min("phone"), "email").alias("anchor"),
        )
        .where(col("holders") > 1)
    )
    with_anchors = salted_join(keys, shared_emails, ["email"], ["lead_id"], "left")
    nodes = materialize(
        with_anchors.select(
            "lead_id", "source", coalesce("phone", "anchor").alias("node"), "anchor"
        )
    )

    components = connected_components(nodes.select("node", "anchor"))
    with_components = salted_join(nodes, components, ["node"], ["lead_id"], "left")
    members = materialize(
        with_components.select(
            "lead_id", "source", coalesce("component", "node").alias("cluster")
        )
    )
    clusters = (
        members.dropna(subset=["cluster"])
        .groupBy("cluster")
        .agg(
            F.min("lead_id").alias("cluster_id"),
            count("*").alias("cluster_leads"),
            count_distinct("source").alias("cluster_partners"),
        )
        .where(col("cluster_leads") > 1)
    )
    return (
        salted_join(members, clusters, ["cluster"], ["lead_id"], "left")
        .select(
            "lead_id",
            coalesce("cluster_id", "lead_id").alias("cluster_id"),
            "cluster_leads",
            "cluster_partners",
        )
        .fillna(1)
    )
