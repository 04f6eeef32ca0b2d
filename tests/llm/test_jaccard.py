"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from followthrough.llm import jaccard, queries
from followthrough.llm.jaccard import JaccardJoin
from followthrough.sources.folders import Folder
from followthrough.sources.scratch import shared_folder
from tests.llm.made_up import (
    documents,
    replace_words,
    lowered,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.llm.support import run_sql
from tests.support import assert_same_rows, collect_dicts


def shingles(text, width):
    words = words_of(lowered(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = combinations(sorted(filter(None, set(shingle_sets)), key=len), 2)
    overlaps = ((left, right, len(left & right)) for left, right in pairs)
    scored_pairs = (
        (left, right, Fraction(overlap, len(left) + len(right) - overlap))
        for left, right, overlap in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= Fraction(str(threshold))]


def reference_components(rows, width, threshold):
    shingle_sets = [shingles(row[1], width) for row in rows]
    components = {shingle_set: {shingle_set} for shingle_set in shingle_sets}
    for left, right, _ in brute_force_similar_pairs(shingle_sets, threshold):
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)

    def get_component_id(doc_id, shingle_set):
        ids = [
            row[0]
            for row, other in zip(rows, shingle_sets, strict=True)
            if other in components[shingle_set] and row[0] is not None
        ]
        return min(ids, default=None) if shingle_set else doc_id

    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingle_set),
            "component_id": get_component_id(row[0], shingle_set),
        }
        for row, shingle_set in zip(rows, shingle_sets, strict=True)
    ]


def make_near_duplicate_corpus():
    """Build near-duplicates above and below the thresholds, a transitive chain, and texts sharing only a long passage."""
    rng = random.Random(1)
    passage = random_text(0, 60)
    texts = [
        replace_words(
            random_text(1, 120), set(rng.sample(range(0, 120, 9), rng.randint(0, 3)))
        )
        for _ in range(70)
    ]
    texts += [
        " ".join(random_text(2, 200).split()[start : start + 100])
        for start in range(0, 100, 4)
    ]
    texts += [f"{passage} {random_text(seed, seed % 9)}" for seed in range(10, 40)]
    texts += [
        "a b",
        "A\n B",
        "a b c",
        "a b c a b c",
        "b c a b c a",
        "one",
        random_text(3, 22),
        random_text(3, 20),
        random_text(3, 19),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_documents(),
        (9100, replace_words(random_text(9006, 60_000), {5, 50_000})),
    ]


@pytest.mark.parametrize(
    ("session", "width", "threshold"), [("spark", 5, 0.8), ("strained_spark", 3, 0.9)]
)
def test_components_match_brute_force(request, monkeypatch, session, width, threshold):
    monkeypatch.setattr(jaccard, "PACK_SETS", 6)
    rows = make_near_duplicate_corpus()
    actual = JaccardJoin(
        documents(request.getfixturevalue(session), rows), width, threshold
    ).components()
    assert_same_rows(actual, reference_components(rows, width, threshold))


def test_finds_all_similar_pairs_between_equivalence_classes(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PACK_SETS", 6)
    rows = [row for row in make_near_duplicate_corpus() if row[0] not in (None, 9008)]
    join = JaccardJoin(documents(spark, rows), 3, 0.8)
    shingle_sets = {row[0]: shingles(row[1], 3) for row in rows}
    min_doc_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
    }
    expected = {
        (*sorted((min_doc_ids[a], min_doc_ids[b])), float(similarity))
        for a, b, similarity in brute_force_similar_pairs(shingle_sets.values(), 0.8)
    }
    assert sorted(map(tuple, join.pairs().collect())) == sorted(expected)
    classes = {row.doc_id: row.class_id for row in join.classes().collect()}
    assert classes == {
        doc_id: min_doc_ids[shingle_set] if shingle_set else doc_id
        for doc_id, shingle_set in shingle_sets.items()
    }


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (3, replace_words(text, {7})),
        (3, replace_words(text, {7})),
        (None, text),
        (8, None),
        (9, None),
        (9, None),
    ]
    docs = documents(spark, [*rows, (None, random_text(2, 50))])
    deduplicated = JaccardJoin(docs).deduplicated()
    assert deduplicated.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in collect_dicts(deduplicated)) == [
        0,
        3,
        8,
        9,
    ]


def test_near_duplicates_of_same_representative_skip_pairwise_comparison(
    spark, monkeypatch
):
    tile_counts = []
    original_tiles = JaccardJoin._tiles

    def record_tile_count(*args):
        tile_counts.append((tiles := original_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(jaccard, "PACK_SETS", 1)
    monkeypatch.setattr(JaccardJoin, "_tiles", record_tile_count)
    rows = [(doc_id, f"{random_text(1, 200)} own{doc_id}") for doc_id in range(400)]
    assert {
        row.component_id
        for row in JaccardJoin(documents(spark, rows)).components().collect()
    } == {0}
    assert tile_counts == [0]


def test_pair_is_verified_only_if_it_passes_every_prefix_filter():
    def count_pairs(second_prefix):
        members = [
            {"size": 3, "shared": [1, 2, 3], "prefixes": [[1], prefix]}
            for prefix in ([2], second_prefix)
        ]
        return len(
            jaccard._find_similar_pairs(
                pa.array(members), pa.array(members), True, Fraction(1, 2)
            )[0]
        )

    assert (count_pairs([2]), count_pairs([3])) == (1, 0)


def test_intermediate_shingle_tables_are_deleted(spark):
    text = random_text(1, 200)
    scratch_dir = Folder(spark, shared_folder(spark))
    join = JaccardJoin(documents(spark, [(1, text), (2, replace_words(text, {9}))]))
    existing_names = set(scratch_dir.names())
    assert [row.component_id for row in join.components().collect()] == [1, 1]
    remaining_schemas = [
        spark.read.parquet(f"{scratch_dir.path}/{name}/*").columns
        for name in set(scratch_dir.names()) - existing_names
    ]
    assert sorted(remaining_schemas) == [
        ["document", "size", "group"],
        ["node", "component"],
    ]


def test_empty_input_produces_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.get_reference_sql("near_duplicate_groups"))
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
