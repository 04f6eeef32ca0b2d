"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from followthrough.operators.activity import partition_by_lead
from followthrough.operators.ledger import build_ledger
from followthrough.plans.catalog import discover_queries
from followthrough.sources.tables import Tables
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def plan(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_executed_plan(discover_queries()[name](session, sample_dir))


def get_scanned_columns(plan):
    return {
        column
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for column in re.findall(r"(\w+):", schema)
    }


def test_outcomes_shuffle_each_table_once_and_prune_columns(plan):
    plan_text = plan("lead_outcomes")
    assert plan_text.count("Exchange") == 2 and "partial_count" in plan_text
    assert get_scanned_columns(plan_text) == {
        "lead_id",
        "consent_sms",
        "attempted_at",
        "status",
    }


@pytest.mark.parametrize(
    "name",
    ["partner_scorecard", "filtered_kpis", "segment_kpis", "promise_kept_scorecard"],
)
def test_metrics_scan_each_table_once_and_skip_journey_and_agent_aggregates(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("FileScan") == 2
        and "collect_" not in plan_text
        and "agent_id" not in get_scanned_columns(plan_text)
    )


def test_lead_lookup_filter_is_pushed_down(plan):
    assert "In(lead_id" in plan("lead_lookup")


def test_ledger_shuffles_attempts_once_and_slices_skewed_leads(
    spark, sample_dir, strained_spark, odd_dir
):
    assert re.search(
        r"hashpartitioning\(lead_id#\d+, _slice",
        get_executed_plan(whole_ledger(strained_spark, odd_dir)),
    )
    plan_text = get_executed_plan(whole_ledger(spark, sample_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(lead_id.*\n.*partial_", plan_text))
        == 1
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*channel", plan_text)) == 1


def test_exception_queue_builds_journeys_only_for_queued_leads(plan):
    plan_text = plan("exception_queue")
    aggregate_subplan = plan_text[plan_text.index("partial_collect_list") :]
    assert aggregate_subplan.index("Join") < aggregate_subplan.index(
        "outreach_attempts"
    )


def test_sliced_join_and_windows_share_one_shuffle_of_attempts(strained_spark, odd_dir):
    tables = Tables(strained_spark, odd_dir)
    df = (
        partition_by_lead(tables.attempts)
        .join(tables.leads.select("lead_id"))
        .with_position("n")
        .with_previous()
        .result()
    )
    plan_text = get_executed_plan(df)
    assert plan_text.index("SortMergeJoin") < plan_text.index("Exchange")


def whole_ledger(spark, data_dir):
    tables = Tables(spark, data_dir)
    return build_ledger(tables.leads, tables.attempts, tables.zip_timezones)


WIDEST_QUERIES = [
    "read_lead_files",
    "filtered_attempt_history",
    "taxonomy_counts",
    "gated_actions",
    "log_zone_sensitivity",
]


@pytest.mark.parametrize(
    "query", [whole_ledger, *map(discover_queries().get, WIDEST_QUERIES)]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    query(session, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
