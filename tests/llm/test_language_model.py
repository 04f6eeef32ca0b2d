"""Test the GRU against finite differences and a token-by-token reference, and the language model on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest

from followthrough.llm import queries, recurrent
from followthrough.llm.language_model import LanguageModel
from followthrough.llm.ragged import Ragged, sizes_to_offsets
from followthrough.llm.recurrent import Network
from tests.llm.made_up import (
    documents,
    lowered,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.llm.support import run_sql
from tests.support import assert_same_rows, get_executed_plan, collect_dicts

NETWORK = Network(hidden=3, class_bounds=np.array([0, 2, 5, 6]))


def random_weights():
    return np.random.default_rng(0).normal(0, 0.7, len(NETWORK.initial(np.ones(6))))


def reference_forward_pass(flat_weights, tokens):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    weights = NETWORK.unflatten(flat_weights)
    state = np.zeros(3)
    prev_token = 0
    for token in tokens:
        input_projection = (
            weights.embeddings[prev_token] @ weights.from_input
            + weights.input_bias[:, 0]
        )
        update, reset = 1 / (
            1 + np.exp(-input_projection[:2] - state @ weights.to_gates)
        )
        state = (1 - update) * state + update * np.tanh(
            input_projection[2] + (reset * state) @ weights.to_proposal
        )
        class_id = np.searchsorted(NETWORK.class_bounds, token, side="right") - 1
        class_slice = slice(*NETWORK.class_bounds[class_id : class_id + 2])
        class_log_prob = log_softmax(
            weights.to_class @ state + weights.class_bias[:, 0]
        )[class_id]
        yield class_log_prob + log_softmax(
            weights.to_token[class_slice] @ state + weights.token_bias[class_slice, 0]
        )[token - class_slice.start]
        prev_token = token


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    flat_weights = random_weights()
    window = (*rng.integers(0, 6, (2, 7, 4)), rng.normal(size=(4, 3)))
    numerical_gradient = [
        (
            NETWORK.gradient(flat_weights + delta, *window)[2]
            - NETWORK.gradient(flat_weights - delta, *window)[2]
        )
        / 2e-6
        for delta in 1e-6 * np.eye(len(flat_weights))
    ]
    assert NETWORK.gradient(flat_weights, *window)[0] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_hidden_state_persists_across_windows_and_resets_between_documents(monkeypatch):
    monkeypatch.setattr(recurrent, "TOKENS_PER_SCORING_WINDOW", 5)
    sizes = np.array([4, 1, 60, 4, 17])
    sequences = Ragged(
        np.random.default_rng(2).integers(0, 6, sizes.sum()), sizes_to_offsets(sizes)
    )
    expected = [
        log_prob
        for row in range(sequences.rows)
        for log_prob in reference_forward_pass(random_weights(), sequences.row(row))
    ]
    assert NETWORK.log_probabilities(random_weights(), sequences) == pytest.approx(
        expected
    )


def test_token_counts_and_base_scores_for_edge_case_rows(strained_spark):
    def tokenize(text):
        return [*words_of(lowered(text)), None]

    train_rows = [*make_edge_case_documents(), (1, random_text(1, 300))]
    rows = [*train_rows, (2, random_text(2, 50))]
    token_counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    smoothed_total = token_counts.total() + len(token_counts) + 1
    expected = [
        {
            "doc_id": row[0],
            "n_tokens": len(tokenize(row[1])),
            "n_known": sum(token in token_counts for token in tokenize(row[1])),
            "base_score": sum(
                math.log10((token_counts[token] + 1) / smoothed_total)
                for token in tokenize(row[1])
            ),
        }
        for row in rows
        if row[0] != 9008
    ]
    untrained_model = LanguageModel.fit(
        documents(strained_spark, train_rows), own_tokens=20, classes=3, phases=0
    )
    scores = untrained_model.score(documents(strained_spark, rows))
    assert_same_rows(
        scores.where("doc_id IS DISTINCT FROM 9008").drop("score"), expected
    )
    actual = collect_dicts(scores)
    assert len(actual) == len(rows)
    assert [row["score"] for row in actual] == pytest.approx(
        [row["base_score"] for row in actual], rel=1e-5
    )


def test_model_learns_word_order(spark):
    ordered_text = "one two three four five six " * 20
    model = LanguageModel.fit(
        documents(spark, [(n, f"{ordered_text}{n}") for n in range(90)]).coalesce(2)
    )
    reversed_text = " ".join(reversed(ordered_text.split()))
    ordered_row, reversed_row = (
        model.score(documents(spark, [(0, ordered_text), (1, reversed_text)]))
        .orderBy("doc_id")
        .collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        ordered_row.score
        > ordered_row.base_score / 4
        > reversed_row.base_score
        > reversed_row.score
    )


def test_handles_empty_inputs(spark):
    model = LanguageModel.fit(documents(spark, []), phases=1)
    assert model.score(documents(spark, [])).collect() == []
    row = model.score(documents(spark, [(1, "never seen")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    result = queries.language_model_scores(spark, sample_dir)
    assert "hashpartitioning(block" not in get_executed_plan(
        result
    ), "every block has a task of its own"
    scores = result.toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        run_sql(sample_dir, queries.get_reference_sql("unigram_scores")),
    )
    held_out = [row for row in collect_dicts(scores) if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.2 * sum(
        row["n_tokens"] for row in held_out
    )
