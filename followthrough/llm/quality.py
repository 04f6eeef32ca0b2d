"""A quality classifier: regularised quadratic discriminant analysis over document-level text statistics.

Follows Friedman, "Regularized discriminant analysis" (1989). Each class is modelled as a Gaussian whose covariance is
shrunk towards the pooled covariance, and then towards a diagonal matrix. Fitting needs only per-class sums and sums of
products, so it can use every labelled document. Scoring requires no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from followthrough.llm.dataflow import tree_sum
from followthrough.llm.ragged import Ragged
from followthrough.llm.tokens import ngrams, iter_text_chunks, split_words

# Character classes whose relative frequencies are used as features.
CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&<>=~^{}\\",
    "bars": "|",
    "line_feeds": "\n",
}
STATISTICS = (
    *CHARACTER_KINDS,
    "short_words",
    "word_collisions",
    "repeated_trigrams",
    "words",
    "word_length",
)
_MIN_VARIANCE = 1e-4


def text_statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` of a text as a feature array. Null texts are treated as empty.

    To stabilise variance, ratios get an arcsine square-root transform and sizes get a log transform.
    """

    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [_compute_statistics(chunk) for _, chunk in iter_text_chunks(texts)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS), values.ravel()
        )

    return statistics(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    data = Ragged.from_bytes(texts)
    histograms = np.zeros((data.rows, 256))
    for row in range(data.rows):
        histograms[row] = np.bincount(data.row(row), minlength=256)
    words, word_lengths = split_words(pc.ascii_lower(texts))
    vocabulary, word_counts = words.tally()
    trigrams = ngrams(words, 3)
    ratios = [
        *(
            (histograms[:, list(chars.encode())].sum(axis=1), data.sizes)
            for chars in CHARACTER_KINDS.values()
        ),
        (words.total(word_lengths <= 3), words.sizes),
        (
            vocabulary.total(word_counts * (word_counts - 1)),
            words.sizes * (words.sizes - 1),
        ),
        (trigrams.sizes - trigrams.tally()[0].sizes, trigrams.sizes),
    ]
    sizes = [words.sizes, words.total(word_lengths) / np.maximum(words.sizes, 1)]
    ratio_features = [
        np.arcsin(np.sqrt(count / np.maximum(total, 1))) for count, total in ratios
    ]
    return np.column_stack([*ratio_features, *np.log1p(sizes)])


@dataclass(frozen=True)
class _Gaussian:
    """The Gaussian for one class. The inverse Cholesky factor of its covariance is precomputed for scoring."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier with one Gaussian per class: `poor` (label 0) and `good` (label 1)."""

    poor: _Gaussian
    good: _Gaussian

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        ridge: float = 0.1,
    ) -> "QualityClassifier":
        """Fit on the `text` of every document whose `doc_id` has a `quality` of 0 or 1 in `labels`.

        `pooling` and `ridge` are the shrinkage weights of the pooled covariance and its diagonal. Null ids, other
        label values and other columns are ignored. Labels are deduplicated, and a document with conflicting labels
        counts towards both classes. If either class has no examples, as with empty input, every text's score is the
        smoothed prior of label 1.
        """
        targets = (
            labels.where(col("quality").isin(0, 1))
            .select("doc_id", col("quality").cast("int"))
            .distinct()
        )
        examples = documents.select(
            "doc_id", text_statistics("text").alias("statistics")
        ).join(targets, "doc_id")
        shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

        def compute_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(shape)
            for batch in batches:
                features = np.insert(
                    _to_feature_matrix(batch["statistics"]), 0, 1.0, axis=1
                )
                for label in (0, 1):
                    class_features = features[batch["quality"].to_numpy() == label]
                    sums[label] += class_features.T @ class_features
            return sums

        return cls._from_moments(
            tree_sum(examples, compute_moments, shape), pooling, ridge
        )

    @classmethod
    def _from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "QualityClassifier":
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    _Gaussian.of(
                        np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), prior
                    )
                    for prior in priors
                )
            )
        means = moments[:, 0, 1:] / counts[:, None]
        class_covs = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        diagonal = np.diag(ridge * np.diag(pooled_cov) + _MIN_VARIANCE)
        shrunk_covs = (1 - ridge) * (
            (1 - pooling) * class_covs + pooling * pooled_cov
        ) + diagonal
        return cls(*map(_Gaussian.of, means, shrunk_covs, priors))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 from the log-density difference. Null and empty texts are also scored."""
        poor, good = self.poor, self.good

        @arrow_udf("double")
        def probability(statistics: pa.Array) -> pa.Array:
            features = _to_feature_matrix(statistics)
            return pa.array(
                np.exp(
                    -np.logaddexp(
                        0, poor.log_density(features) - good.log_density(features)
                    )
                )
            )

        return probability(text_statistics(text))


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
