"""Test line deduplication against a pure Python reference, and the lifecycle of the index's sorted runs."""

import math
import random
from pathlib import Path

import pyarrow.parquet
import pytest

from followthrough.llm import queries
from followthrough.llm.line_dedup import LineDedupIndex, dedupe_lines
from followthrough.llm.text import WHITESPACE
from tests.llm.made_up import documents, lowered, make_edge_case_documents, random_text
from tests.llm.support import assert_native, run_sql, written_plans
from tests.support import assert_same_rows, get_executed_plan


def reference_line_dedup(rows):
    def split_lines_with_keys(text):
        return [
            (line, lowered(line.strip(WHITESPACE))) for line in (text or "").split("\n")
        ]

    first_doc_by_key, results = {}, []
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        retained_lines = [
            line
            for line, key in split_lines_with_keys(text)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        counts = {
            "n_lines": len(split_lines_with_keys(text)),
            "n_dropped": len(split_lines_with_keys(text)) - len(retained_lines),
        }
        results.append({"doc_id": doc_id, **counts, "text": "\n".join(retained_lines)})
    return results


@pytest.mark.parametrize(("session", "batches"), [("spark", 1), ("strained_spark", 3)])
def test_keeps_duplicate_lines_only_in_document_with_lowest_id(
    request, session, batches
):
    rng = random.Random(3)
    line_pool = [random_text(seed, 4) for seed in range(40)] + [
        "",
        "nine char",
        "ten chars!",
        "🙂" * 9,
        "🙂" * 10,
    ]
    line_pool += ["Shared Footer", "\t shared footer\r", " shared footer"]
    line_pool += ["É long enough", "é LONG enough", "é long enough"]
    ids = [*range(-5, 60), 7, None, None]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 8))))
        for doc_id in ids
    ] + make_edge_case_documents()
    actual = dedupe_lines(
        documents(request.getfixturevalue(session), rows), batches, fanout=2
    )
    assert_same_rows(actual, reference_line_dedup(rows))


def test_runs_are_sorted_compacted_by_level_and_merged_without_a_shuffle(
    spark, tmp_path
):
    def add_batch(batch_id):
        batch_df = documents(
            spark,
            [
                (
                    batch_id,
                    f"the first line\nline of batch {batch_id // 2}\n{random_text(batch_id, 5)}",
                )
            ],
        )
        return (
            LineDedupIndex(spark, tmp_path, buckets=2, fanout=2)
            .add_batch(batch_id, batch_df)
            .first()
            .n_dropped
        )

    assert [add_batch(batch_id) for batch_id in range(5)] == [0, 2, 1, 2, 1]
    index = LineDedupIndex(spark, tmp_path, buckets=2, fanout=2)
    assert [run[:3] for run in index.live_runs()] == [(0, 3, 2), (4, 4, 0)]
    files = list(
        Path(index.live_runs()[0].path.removeprefix("file:")).glob("*.parquet")
    )
    hashes = [pyarrow.parquet.read_table(file)["hash"].to_pylist() for file in files]
    assert (
        sum(map(len, hashes)) == 7
        and len(files) <= 2
        and all(part == sorted(part) for part in hashes)
    )

    plan = get_executed_plan(
        index.unseen(spark.range(9).selectExpr("unhex(id) AS hash"))
    )
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)

    (tmp_path / "run-000005-000005-level-0-buckets-2-0a").mkdir()
    assert (add_batch(2), add_batch(5)) == (
        1,
        2,
    ), "a repeated batch gives its first result, and an unfinished run is ignored"
    with pytest.raises(ValueError, match="next batch"):
        add_batch(9)


def test_empty_input_produces_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with written_plans() as plans:
        actual = queries.deduplicated_lines(spark, sample_dir)
    assert_native(*plans, get_executed_plan(actual))
    assert_same_rows(
        actual, run_sql(sample_dir, queries.get_reference_sql("deduplicated_lines"))
    )
