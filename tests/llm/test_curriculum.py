"""Test the curriculum mix's source targets, document positions and training order."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from followthrough.llm import queries
from followthrough.llm.curriculum import plan_mix, build_training_order
from followthrough.llm.text import word_count
from tests.llm.made_up import documents, make_edge_case_documents
from tests.llm.support import assert_native, run_sql, written_plans
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_dicts


def planned(spark, doc_counts, schedules):
    """Plan a mix of ten-word documents, given the document counts and schedules by source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = make_df(spark, list(enumerate(sources)), "doc_id long, source string")
    return plan_mix(
        docs,
        make_df(
            spark, list(schedules.items()), "source string, schedule array<double>"
        ),
        lit(10),
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    doc_counts = {"tiny": 2, "small": 10, None: 80, "unscheduled": 8}
    rows = collect_dicts(
        planned(
            spark,
            doc_counts,
            {"tiny": [2.0], "small": [0.0, 2.0], None: [1.0, 1.0, 1.0]},
        )
    )
    targets = {"tiny": 60, "small": 300, None: 640, "unscheduled": 0}
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert Counter(row["source"] for row in rows for _ in row["positions"]) == {
        "tiny": 6,
        "small": 30,
        None: 64,
    }
    assert max(len(row["positions"]) for row in rows) == 3


def test_training_order_follows_schedule_integrals(spark):
    schedules = {"rising": [0.0, 2.0], "fading": [2.0, 0.0], "late": [None, -1.0, 4.0]}
    order = collect_dicts(
        build_training_order(
            planned(spark, {"rising": 500, "fading": 1500, "late": 1000}, schedules)
        )
    )
    positions = [row["position"] for row in order]
    assert positions == sorted(positions) and 0 < positions[0] and positions[-1] < 1
    for progress in (0.1, 0.5, 0.8, 1):
        source_counts = Counter(
            row["source"] for row in order if row["position"] < progress
        )
        expected_shares = [
            progress**2,
            2 * progress - progress**2,
            max(2 * progress - 1, 0) ** 2,
        ]
        assert [source_counts[source] for source in schedules] == pytest.approx(
            [1000 * share for share in expected_shares], abs=1
        )
    epochs = [row["epoch"] for row in order if row["source"] == "rising"]
    assert epochs == [0] * 500 + [1] * 500


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, strained_spark):
    def build_mix(docs):
        return plan_mix(
            docs,
            queries.assign_rotating_schedules(docs),
            word_count("text"),
            ["text"],
            share=2.0,
        )

    docs = documents(spark, make_edge_case_documents())
    rows = collect_dicts(build_mix(docs))
    assert_same_rows(
        build_mix(
            documents(strained_spark, make_edge_case_documents()[::-1]).repartition(4)
        ),
        rows,
    )
    assert len(rows) == docs.count() and {row["draw"] for row in rows} == {"extra"}
    assert all(bool(row["positions"]) == (row["size"] > 0) for row in rows)


def test_empty_input_produces_empty_mix(spark):
    assert build_training_order(planned(spark, {}, {})).collect() == []


def test_query_meets_reference_targets_within_half_a_document(spark, sample_dir):
    with written_plans() as plans:
        mix = queries.curriculum_mix(spark, sample_dir)
    assert_native(*plans, get_executed_plan(mix))
    actual = mix.toArrow()
    expected = run_sql(sample_dir, queries.get_reference_sql("mix_targets"))
    assert_same_rows(actual.select(expected.column_names), expected)
    for source_stats in collect_dicts(
        actual.group_by("source").aggregate(
            [("taken", "sum"), ("target", "max"), ("size", "max")]
        )
    ):
        assert (
            abs(source_stats["taken_sum"] - source_stats["target_max"])
            <= source_stats["size_max"] / 2
        )
