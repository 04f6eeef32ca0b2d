"""Tests for the quality classifier against the QDA formula and held-out labels. Low-quality texts are synthetic."""

import numpy as np
import pytest

from followthrough.llm import queries
from followthrough.llm.quality import STATISTICS, QualityClassifier, text_statistics
from followthrough.llm.tables import read_table
from tests.llm.made_up import documents, make_edge_case_documents, random_text
from tests.support import make_df


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int").selectExpr(
        "*", "1 AS statistics", "1 AS text"
    )


def column(df, expression):
    return np.array([row[0] for row in df.select(expression).collect()])


def test_text_statistics_match_hand_computed_values(spark):
    [values] = column(
        documents(spark, [(1, "Go go go go #1234!\n")]), text_statistics("text")
    )
    ratios = dict(zip(STATISTICS, np.sin(values) ** 2, strict=True))
    expected = {"capitals": 1 / 19, "digits": 4 / 19, "bars": 0, "short_words": 4 / 5}
    expected |= {"word_collisions": 12 / 20, "repeated_trigrams": 1 / 3}
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert np.expm1(values[-2:]) == pytest.approx([5, 14 / 5])


def test_scores_match_regularized_qda_posterior(strained_spark):
    docs_df = documents(
        strained_spark,
        [(n, random_text(n, 40 + n % 7 + 3 * (n % 3 > 0))) for n in range(90)],
    )
    classes = np.arange(90) % 3 > 0
    features = column(docs_df, text_statistics("text"))
    labels_df = labels(
        strained_spark,
        [*enumerate(map(int, classes)), (0, 0), (1, None), (2, 7), (None, 1), (999, 1)],
    )
    model = QualityClassifier.fit(docs_df, labels_df, pooling=0.2, ridge=0.3)

    groups = [features[~classes], features[classes]]
    pooled_cov = sum(len(group) * np.cov(group.T, bias=True) for group in groups) / 90
    densities = []
    for group in groups:
        cov = 0.7 * (0.8 * np.cov(group.T, bias=True) + 0.2 * pooled_cov) + np.diag(
            0.3 * np.diag(pooled_cov) + 1e-4
        )
        centered = features - group.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(cov), centered
        )
        densities.append(
            (len(group) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(cov))
        )
    assert column(docs_df, model.score("text")) == pytest.approx(
        densities[1] / sum(densities), abs=1e-5
    )


def test_separates_low_quality_text_from_prose_and_scores_edge_cases(spark):
    def make_text(doc_id):
        return (
            random_text(doc_id, 50 + doc_id)
            if doc_id % 2
            else random_text(doc_id, 50 + doc_id).replace(" ", "$$ ")
        )

    docs_df = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(60)]
        + make_edge_case_documents(),
    )
    model = QualityClassifier.fit(
        docs_df,
        labels(spark, [(doc_id, doc_id % 2) for doc_id in range(40)] + [(9001, 0)]),
    )
    scores = column(docs_df, model.score("text"))
    assert (scores[40:60] > 0.5).tolist() == [False, True] * 10
    assert ((scores >= 0) & (scores <= 1)).all() and scores[60] == scores[61]


@pytest.mark.parametrize(("given", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, given, share):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = QualityClassifier.fit(
        docs_df if given else docs_df.limit(0), labels(spark, given)
    )
    assert column(docs_df, model.score("text")) == pytest.approx([share, share])
    assert len(column(docs_df.limit(0), model.score("text"))) == 0


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.05
