"""Check identity clusters against a brute-force graph search. Phone numbers and emails are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from followthrough.operators.components import connected_components
from followthrough.operators.identity import cluster_leads
from followthrough.plans.people.queries import identity_clusters
from followthrough.sources.folders import Folder
from followthrough.sources.schemas import LEADS
from followthrough.sources.scratch import shared_folder
from followthrough.sources.tables import Tables
from tests.made_up import lead
from tests.support import assert_same_rows, at, make_df, collect_dicts


def reference_clusters(leads):
    def get_match_keys(row):
        digits = re.sub("[^0-9]", "", row["phone"])[-10:]
        email = (row["email"] or "").strip(" ").lower()
        return [digits] * bool(re.fullmatch("[2-9]..[2-9].{6}", digits)) + [email] * (
            "@" in email
        )

    leads_by_key = defaultdict(list)
    for row in leads:
        for key in get_match_keys(row):
            leads_by_key[key].append(row)

    assignments = {}
    for start in leads:
        if start["lead_id"] in assignments:
            continue
        members, frontier = {}, [start]
        while frontier:
            row = frontier.pop()
            members[row["lead_id"]] = row["source"]
            frontier += [
                neighbor
                for key in get_match_keys(row)
                for neighbor in leads_by_key.pop(key, [])
            ]
        cluster = {
            "cluster_id": min(members),
            "cluster_leads": len(members),
            "cluster_partners": len(set(members.values())),
        }
        assignments |= {member: {"lead_id": member, **cluster} for member in members}
    return list(assignments.values())


@pytest.mark.parametrize(
    ("session", "folder"),
    [("spark", "sample_dir"), ("strained_spark", "odd_dir"), ("spark", "empty_dir")],
)
def test_clusters_match_brute_force_reference(request, session, folder):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        identity_clusters(spark, data_dir),
        reference_clusters(collect_dicts(Tables(spark, data_dir).leads)),
    )


def test_long_chain_forms_one_cluster_and_invalid_contacts_do_not_match(spark):
    received_at = at("2026-01-01")
    chained_leads = [
        lead(
            f"L-{n}",
            received_at,
            phone=f"312555{n // 2:04}",
            email=f"{(n + 1) // 2}@example.com",
        )
        for n in range(600)
    ]
    isolated_leads = [
        lead(f"X-{n}", received_at, phone="0000000000", email=email)
        for n, email in enumerate([None, None, "", "", "-", "-"])
    ]
    same_email_leads = [
        lead(f"Y-{n}", received_at, phone="", email=email)
        for n, email in enumerate(["A@example.com ", "a@example.com"])
    ]
    leads = chained_leads + isolated_leads + same_email_leads
    clusters = collect_dicts(cluster_leads(make_df(spark, leads, LEADS.schema)))
    assert_same_rows(clusters, reference_clusters(leads))
    assert {row["cluster_leads"] for row in clusters} == {600, 1, 2}


def test_connected_components_handles_chain_star_and_ring(strained_spark):
    nodes = random.Random(5).sample(range(1000), 90)
    chain = nodes[:40]
    star = nodes[40:80]
    ring = nodes[80:88]
    pair = nodes[88:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
    ]
    labels = connected_components(
        make_df(
            strained_spark, [*edges, tuple(pair), tuple(pair[::-1])], "x long, y long"
        )
    )
    components = defaultdict(set)
    for node, component in labels.collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, ring, pair))
    )


def test_connected_components_cleans_up_intermediate_results(spark):
    scratch_folder = Folder(spark, shared_folder(spark))
    existing_names = set(scratch_folder.names())
    labels = connected_components(
        make_df(spark, [(n, n + 1) for n in range(30)], "x long, y long")
    )
    assert labels.select("component").distinct().count() == 1
    assert len(set(scratch_folder.names()) - existing_names) == 1
