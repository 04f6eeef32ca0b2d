"""Check that skewed keys are split across partitions without changing results."""

import random
import re
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    struct,
)

from followthrough.operators.cadence import find_stalled_journeys, rank_journeys
from followthrough.operators.diagnostics import find_failure_blocks
from followthrough.operators.ledger import outcomes
from followthrough.operators.medians import summarize_floats, summarize_integers
from followthrough.operators.people import count_partner_overlap
from followthrough.operators.reconciliation import replay_queue
from followthrough.operators.skew import (
    SlicedRows,
    take_first_n_per_group,
    fits_broadcast,
    salted_join,
    with_global_row_number,
)
from followthrough.plans.cadence.queries import policy_sensitivity
from followthrough.session import MIN_SLICE_ROWS, MIN_SLICED_BYTES
from followthrough.sources.schemas import ATTEMPTS, LEADS, ROUTING_HOPS
from followthrough.sources.tables import Tables
from tests.made_up import lead
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_df,
    get_executed_plan,
    run_reference_sql,
)

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data: key 0 has a third of the rows (all with one time), key 1 a sixth, and the rest a few each."""
    session = spark.newSession()
    session.conf.set(MIN_SLICED_BYTES.key, 0)
    session.conf.set(MIN_SLICE_ROWS.key, 100)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE 2 + id DIV 8 END AS key",
        "IF(id % 3 = 0, 5, nullif(pmod(hash(id), 50), 7)) AS time",
        "id",
    )


def largest_task_share(df):
    # Hash all columns so that Spark does not prune the computation being measured.
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max(F.hash("*"))
    )
    return max(row.n for row in partition_stats.collect()) / ROW_COUNT


def test_sliced_windows_match_standard_windows_and_balance_partitions(skewed):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("time", "id")
    expected = skewed.withColumns(
        {
            "place": row_number().over(ordered_window),
            "previous": lag(struct("time", "id")).over(ordered_window),
            "n": count("*").over(key_window),
        }
    )
    sliced = (
        SlicedRows.of(skewed, ["key"], ["time", "id"])
        .with_position("place")
        .with_previous()
        .with_total("n", count("*"), F.sum)
        .result()
    )
    assert sliced.orderBy("id").collect() == expected.orderBy("id").collect()
    assert largest_task_share(sliced) < 0.17 < 0.33 < largest_task_share(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_and_balances_partitions(skewed, how):
    df = skewed.withColumn("key", nullif("key", lit(1)))
    lookup = skewed.sparkSession.range(0, 5000, 2).selectExpr(
        "id AS key", "id * 10 AS value"
    )
    joined = salted_join(df, lookup, ["key"], ["id"], how)
    assert_same_rows(joined, df.join(lookup, "key", how))
    assert largest_task_share(joined) < 0.17


def test_global_row_number_avoids_single_partition(skewed):
    numbered = with_global_row_number(skewed, ["time", "id"], "place")
    row_numbers = numbered.orderBy("time", "id").select("place").toPandas()["place"]
    assert list(row_numbers) == list(range(1, ROW_COUNT + 1))
    assert largest_task_share(numbered) < 0.17


def test_group_limit_is_applied_before_shuffle(skewed):
    plan = get_executed_plan(take_first_n_per_group(skewed, ["key"], ["time", "id"], 4))
    assert plan.index("Exchange") < plan.index("row_number(), 4, Partial")


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        f"of {size}": [rng.choice([1, 1, rng.randint(-40, 40)]) for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    groups["far apart"] = [-1000, 1000]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    df = make_df(spark, rows, "name string, value int")
    int_stats = index_by_key(summarize_integers(df, ["name"], "value"), "name")
    float_stats = index_by_key(
        summarize_floats(df.withColumn("value", col("value") / 64), ["name"], "value"),
        "name",
    )
    assert int_stats.pop("no values")["median"] is None
    assert int_stats.keys() == float_stats.keys() == groups.keys()
    for name, values in groups.items():
        assert tuple(int_stats[name].values()) == (
            name,
            len(values) + 1,
            min(values),
            statistics.median(values),
            max(values),
        )
        assert tuple(float_stats[name].values()) == (
            name,
            len(values),
            statistics.median(values) / 64,
            max(values) / 64,
        )


@pytest.mark.parametrize("ids_per_range", [1, 4])
def test_id_blocks_are_merged_across_ranges(spark, sample_dir, ids_per_range):
    tables = Tables(spark, sample_dir)
    blocks = find_failure_blocks(
        outcomes(tables.leads, tables.attempts), ids_per_range=ids_per_range
    )
    assert_same_rows(blocks, run_reference_sql(sample_dir, "failure_id_blocks"))


def test_journeys_of_skewed_leads_are_ranked_without_truncation(strained_spark):
    lengths = {"L-1": 1200, "L-2": 1200, "L-3": 1100}
    start = at("2026-05-04")
    leads = make_df(
        strained_spark, [lead(lead_id, start) for lead_id in lengths], LEADS.schema
    )
    calls = [
        (lead_id, start + timedelta(minutes=n))
        for lead_id, length in lengths.items()
        for n in range(length)
    ]
    rows = [
        (f"T-{n}", lead_id, "call", timestamp, "voicemail", "A-0")
        for n, (lead_id, timestamp) in enumerate(calls)
    ]
    attempts = make_df(strained_spark, rows, ATTEMPTS.schema)
    assert rank_journeys(leads, attempts, 1).collect() == [
        (" > ".join(["call:voicemail"] * 1200), 1, 2, 2 / 3)
    ]
    assert find_stalled_journeys(leads, attempts).select(
        "lead_id", "steps_done"
    ).collect() == [("L-3", 1100)]


def test_fits_broadcast_accounts_for_row_width(spark):
    narrow_df = spark.range(1)
    assert fits_broadcast(narrow_df, 1_000_000) and not fits_broadcast(
        narrow_df.select(["id"] * 20), 1_000_000
    )


def test_queue_history_with_far_future_date_is_spread_across_partitions(skewed):
    start, end = at("2026-01-01"), at("2076-01-01")
    hops = [
        ("L-1", 1, start, end, "A", None),
        ("L-2", 1, start, None, None, None),
        ("L-3", 1, end, end, "A", None),
    ]
    history = replay_queue(make_df(skewed.sparkSession, hops, ROUTING_HOPS))
    hours = (end - start) // timedelta(hours=1)
    totals = history.agg(
        count("*"), F.sum("lagging"), F.sum("never_routed"), F.max("oldest_lag_minutes")
    ).first()
    assert totals == (hours + 1, hours, hours + 1, 60 * (hours - 1))
    assert largest_task_share(history) * ROW_COUNT < hours / 4


def test_partner_pairs_for_shared_phone_are_exploded_after_repartition(spark):
    leads = [
        lead(
            f"L-{n}",
            at("2026-01-01") + timedelta(days=n // 2),
            phone="0",
            source=f"{n:03}",
        )
        for n in range(100)
    ]
    overlap = count_partner_overlap(make_df(spark, leads, LEADS.schema))
    assert re.findall("Generate|REPARTITION_BY_NUM", get_executed_plan(overlap)) == [
        "Generate",
        "REPARTITION_BY_NUM",
        "Generate",
    ]
    assert overlap.agg(count("*"), F.sum("a_first"), F.sum("b_first")).first() == (
        4950,
        4900,
        0,
    )


def test_scenarios_are_broadcast_when_auto_broadcast_is_disabled(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin [consent_sms" in get_executed_plan(
        policy_sensitivity(session, odd_dir)
    )
