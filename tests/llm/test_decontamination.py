"""Test local alignment against a reference Smith-Waterman implementation, and leak detection on synthetic documents."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from followthrough.llm import queries
from followthrough.llm.alignment import best_alignments
from followthrough.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from followthrough.llm.ragged import Ragged
from followthrough.llm.tables import SCHEMAS, read_table
from tests.llm.made_up import (
    documents,
    replace_words,
    make_edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, make_df, collect_dicts

ITEM = random_text(500, 40)
LONG_ITEM = random_text(501, 300)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, LONG_ITEM),
    (3, None),
    (4, ""),
    (5, "One"),
    (None, random_text(502, 20)),
]
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=20)


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return make_df(spark, rows, SCHEMAS["benchmark"]).selectExpr(
        "*", "1 AS item", "1 AS seed", "1 AS doc_id"
    )


def make_contaminated_document(doc_id, passage):
    return (
        doc_id,
        f"{random_text(doc_id, 700)} {passage}\n{random_text(-doc_id - 1000, 30)}",
    )


def reference_alignment_score(item, window):
    best_score, prev_row = 0, [0] * (len(window) + 1)
    for item_word in item:
        row = [0]
        for i, window_word in enumerate(window):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == window_word else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
@settings(deadline=None)
def test_batched_alignment_matches_reference(pairs):
    ragged_inputs = (
        Ragged.from_lists(pa.array(sequences)) for sequences in zip(*pairs, strict=True)
    )
    for (item, window), (score, start, end) in zip(
        pairs, best_alignments(*ragged_inputs).T, strict=True
    ):
        assert (
            score
            == reference_alignment_score(item, window)
            == reference_alignment_score(item, window[start:end])
        )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_finds_fuzzy_matches_with_scores_and_spans(request, session):
    spark = request.getfixturevalue(session)
    words = ITEM.split()
    passages = {
        1: ITEM,
        2: "“" + ITEM.upper().replace(" ", ",\n") + "”",
        3: replace_words(ITEM, set(range(4, 40, 5)) - {39}),
        4: " ".join(
            [*words[:10], "three", "added", "words", *words[10:25], *words[27:]]
        ),
        5: " ".join(LONG_ITEM.split()[100:115]),
        6: f"{ITEM} {random_text(77, 2000)} {ITEM}",
        7: " ".join(words[:6]),
        8: " ".join(reversed(words)),
    }
    docs = documents(
        spark,
        [
            *(make_contaminated_document(*entry) for entry in passages.items()),
            make_contaminated_document(1, ITEM),
            *make_edge_case_documents(),
        ],
    )
    leaks = find_leaks(docs, benchmark(spark)).select(
        "document.doc_id", "item_id", "score", "first_word", "end_word"
    )
    assert sorted(map(tuple, leaks.collect())) == [
        (1, 1, 1.0, 700, 740),
        (2, 1, 1.0, 700, 740),
        (3, 1, (2 * 33 - 7) / 80, 700, 740),
        (4, 1, (2 * 38 - 5) / 80, 700, 741),
        (5, 2, 30 / 600, 700, 715),
        (6, 1, 1.0, 700, 740),
        (6, 1, 1.0, 2740, 2780),
    ]


def test_detects_item_present_in_most_documents(spark):
    clean = [
        (1, random_text(1, 30)),
        (None, random_text(2, 30)),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    docs = documents(
        spark,
        [*clean, *((doc_id, f"{doc_id} {ITEM}") for doc_id in [*range(300), None])],
    )
    assert_same_rows(drop_contaminated(docs, benchmark(spark)), documents(spark, clean))


def test_handles_empty_inputs(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []
    assert flag_contaminated(
        documents(spark, [(1, ITEM)]), benchmark(spark, [])
    ).collect() == [(1, False, 0, 0, None)]


def test_query_flags_all_exact_matches_and_few_other_documents(spark, sample_dir):
    items, doc_rows = (
        collect_dicts(read_table(spark, sample_dir, name))
        for name in ("benchmark", "documents")
    )
    exact_match_ids = {
        row["doc_id"]
        for row in doc_rows
        if any(item["text"] in row["text"] for item in items)
    }
    results = collect_dicts(queries.benchmark_contamination(spark, sample_dir))
    flagged_ids = {row["doc_id"] for row in results if row["contaminated"]}
    assert (
        len(results) == len(doc_rows)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
