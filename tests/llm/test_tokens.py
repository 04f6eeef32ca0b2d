"""Tests for the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from followthrough.llm import tokens
from followthrough.llm.ragged import Ragged
from tests.llm.made_up import lowered, words_of

TEXTS = st.lists(
    st.text("aAb \t\n\v\x1f\x00é🙂", max_size=40)
    | st.text("ab", min_size=7, max_size=26),
    max_size=8,
)


def assert_one_to_one(expected, hashed):
    assert [len(row) for row in expected] == hashed.sizes.tolist()
    pairs = set(
        zip(
            (item for row in expected for item in row),
            hashed.values.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({item for item, _ in pairs})
        == len({value for _, value in pairs})
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_lowercased_words_match(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_one_to_one(
        [words_of(lowered(text)) for text in texts], tokens.hash_lowercase_words(sliced)
    )


@given(TEXTS, st.integers(1, 4), st.booleans())
@settings(deadline=None)
def test_ngrams_do_not_cross_text_boundaries(texts, width, whole_if_short):
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, whole_if_short and bool(words)))
        ]
        for words in map(words_of, map(lowered, texts))
    ]
    assert_one_to_one(
        expected,
        tokens.ngrams(
            tokens.hash_lowercase_words(pa.array(texts, pa.string())),
            width,
            whole_if_short,
        ),
    )


@given(st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6))
@settings(deadline=None)
def test_ragged_sums_value_counts_and_bytes_round_trip(lists):
    ragged = Ragged.from_lists(pa.array(lists, pa.list_(pa.int64())))
    distinct, counts = ragged.tally()
    assert ragged.total(ragged.values).tolist() == [sum(row) for row in lists]
    assert distinct.to_lists().to_pylist() == [sorted(set(row)) for row in lists]
    assert counts.tolist() == [
        row.count(value) for row in lists for value in sorted(set(row))
    ]
    assert (
        Ragged.from_bytes(ragged.to_bytes(), np.int64).to_lists().to_pylist() == lists
    )


def test_chunking_keeps_every_text_intact():
    texts = [
        "a" * (tokens.CHUNK_BYTES // 3),
        None,
        "b" * 3 * tokens.CHUNK_BYTES,
        "",
        "c",
    ] * 2
    chunks = list(tokens.iter_text_chunks(pa.chunked_array([texts[:3], texts[3:]])))
    assert len(chunks) > 2
    assert [text for _, chunk in chunks for text in chunk.to_pylist()] == [
        text or "" for text in texts
    ]
    assert all(chunk[0].as_py() == (texts[offset] or "") for offset, chunk in chunks)
