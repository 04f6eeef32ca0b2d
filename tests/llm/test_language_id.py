"""Test language identification against exact kernel ridge regression and on held-out texts."""

import numpy as np
import pytest

from followthrough.llm import queries
from followthrough.llm.language_id import LanguageIdentifier
from followthrough.llm.tables import read_table
from tests.llm.made_up import documents, make_edge_case_documents, random_text

# Three synthetic languages with different alphabets.
ALPHABETS = {
    "en": "aeioubdgklmnprst",
    "xa": "aeiyfhjqvwxzcäöü",
    "xb": "абвгдеиклмнопрст",
}


def make_examples(count, first_seed=0, num_words=12):
    seeds = range(first_seed, first_seed + count)
    return [
        (seed, random_text(seed, num_words, alphabet), lang, "web")
        for seed in seeds
        for lang, alphabet in ALPHABETS.items()
    ]


def predict_languages(spark, model, rows):
    return [
        row[0] for row in documents(spark, rows).select(model.predict("text")).collect()
    ]


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def extract_char_ngrams(text):
        return {
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        }

    def compute_kernel(left, right):
        left, right = (
            [extract_char_ngrams(row[1]) for row in rows] for rows in (left, right)
        )
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
        )

    train_rows = make_examples(8)
    test_rows = make_examples(4, first_seed=100)
    targets = np.array([[row[2] == lang for lang in ALPHABETS] for row in train_rows])
    expected_scores = compute_kernel(test_rows, train_rows) @ np.linalg.solve(
        compute_kernel(train_rows, train_rows) + 0.5 * np.eye(24), targets
    )
    predictions = predict_languages(
        spark,
        LanguageIdentifier.fit(documents(spark, train_rows * 2), longest=3, ridge=0.5),
        test_rows,
    )
    assert [pred.lang for pred in predictions] == [row[2] for row in test_rows]
    assert [pred.score for pred in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=0.02
    )


def test_handles_edge_case_rows_and_detects_language_at_end_of_long_text(
    strained_spark,
):
    model = LanguageIdentifier.fit(
        documents(strained_spark, make_examples(60) + make_edge_case_documents()),
        90,
        landmarks=30,
    )
    padded_doc = (1, ". " * 700_000 + random_text(1, 200, ALPHABETS["xb"]))
    predictions = predict_languages(
        strained_spark, model, [(0, "12 !?"), *make_edge_case_documents(), padded_doc]
    )
    assert [tuple(pred) for pred in predictions[:4]] == [("und", 0)] * 4
    assert all(
        pred.lang in ALPHABETS and 0 <= pred.score <= 1 for pred in predictions[4:]
    )
    assert predictions[-1].lang == "xb"


def test_handles_empty_inputs_and_rejects_too_many_languages(spark):
    model = LanguageIdentifier.fit(documents(spark, []))
    assert (
        predict_languages(spark, model, []) == []
        and predict_languages(spark, model, [(1, "word")])[0].lang == "und"
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.fit(documents(spark, make_examples(2)), landmarks=2)


def test_query_is_accurate_on_held_out_texts(spark, sample_dir):
    predictions = queries.predicted_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
