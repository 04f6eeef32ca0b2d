"""Language identification with a string kernel and kernel ridge regression.

Uses the blended-spectrum presence kernel of Popescu and Ionescu (2013): the number of character n-grams, up to a
maximum length, shared by two full texts, normalised to 1 for identical texts. N-grams are hashed into a fixed-size
feature space. The Nyström method (Williams and Seeger, 2001) approximates the training set with landmark documents, so
executors only sum products of kernel columns, and one small linear system fits all languages one-vs-rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    create_map,
    lit,
    regexp_like,
    struct,
    when,
    xxhash64,
)

from followthrough.llm.dataflow import settle, tree_sum
from followthrough.llm.ragged import Ragged
from followthrough.llm.text import deterministic_uniform
from followthrough.operators.skew import take_first_n_per_group
from followthrough.session import get_shuffle_partitions

UNDETERMINED = "und"
NGRAM_BITS = 16
_TEXTS_PER_PRODUCT = 64
_NGRAMS_PER_PRODUCT = 4096
_EXAMPLES_PER_PRODUCT = 512
_CHARACTERS_PER_STEP = 1 << 20
# The odd number nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier with one column of `weights` over the hashed n-grams for each of its `languages`.

    The kernel is a dot product of presence vectors, so the landmarks and their coefficients reduce to linear weights.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_examples: int = 16_000,
        landmarks: int = 384,
        longest: int = 4,
        ridge: float = 0.1,
    ) -> "LanguageIdentifier":
        """Train on the `text` and `lang` columns, using n-grams of 1 to `longest` characters.

        Samples up to `max_examples` distinct texts and uses up to `landmarks` of them as landmarks. Both limits are
        split evenly across languages, and a ValueError is raised if the number of languages exceeds either. Rows with
        a null `lang` or no letters are ignored, as are other columns. With no examples, the model always predicts "und".
        """
        labelled = documents.where(
            col("lang").isNotNull() & _has_letter("text")
        ).select("lang", "text")
        max_languages = min(landmarks, max_examples)
        counts = dict(
            labelled.groupBy("lang")
            .agg(count_distinct(xxhash64("text")))
            .limit(max_languages + 1)
            .collect()
        )
        if len(counts) > max_languages:
            raise ValueError(
                f"there are more than {max_languages} languages; allow more landmarks and examples"
            )
        if not counts:
            return cls(
                (UNDETERMINED,), np.zeros((1 << NGRAM_BITS, 1), np.float32), longest
            )

        languages = tuple(sorted(counts))
        examples = settle(
            _sample_examples(labelled, counts, max_examples // len(counts), longest)
        )
        landmark_rows = examples.where(col("nth") <= landmarks // len(counts)).toArrow()
        landmark_rows = _bitmaps_to_matrix(
            landmark_rows.sort_by([("lang", "ascending"), ("nth", "ascending")])[
                "ngrams"
            ].combine_chunks()
        )

        def sum_kernel_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros((len(landmark_rows), len(landmark_rows) + len(languages)))
            for batch in batches:
                for start in range(0, len(batch), _EXAMPLES_PER_PRODUCT):
                    rows = batch.slice(start, _EXAMPLES_PER_PRODUCT)
                    kernel_columns = _kernel(
                        _bitmaps_to_matrix(rows["ngrams"]), landmark_rows
                    )
                    targets = np.eye(len(languages))[
                        pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
                    ]
                    sums += kernel_columns.T @ np.hstack([kernel_columns, targets])
            return sums

        sums = tree_sum(
            examples,
            sum_kernel_products,
            (len(landmark_rows), len(landmark_rows) + len(languages)),
        )
        gram, moments = np.hsplit(sums, [len(landmark_rows)])
        coefficients = np.linalg.lstsq(
            gram + ridge * _kernel(landmark_rows, landmark_rows), moments, rcond=1e-10
        )[0]
        scaled = (coefficients / _norms(landmark_rows)[:, None]).astype(np.float32)
        return cls(
            languages,
            np.vstack(
                [presence.T @ scaled for presence in _unpack_bitmaps(landmark_rows)]
            ),
            longest,
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely `lang` and its `score`, the regression output clipped to [0, 1].

        Null texts and texts with no letters return "und" with a score of 0. Ties are broken by language name.
        """
        languages = self.languages
        weights = self.weights
        longest = self.longest

        @arrow_udf("lang string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            batch_scores = [np.zeros((0, len(languages)))]
            for presence in _iter_ngram_presence(texts, longest):
                norms = np.sqrt([np.count_nonzero(row) for row in presence])
                batch_scores.append(
                    presence.astype(np.float32) @ weights / norms[:, None]
                )
            scores = np.vstack(batch_scores)
            predictions = [
                pa.array(languages).take(scores.argmax(axis=1)),
                scores.max(axis=1).clip(0, 1),
            ]
            return pa.StructArray.from_arrays(predictions, ["lang", "score"])

        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return when(_has_letter(text), classify(text)).otherwise(undetermined)


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _sample_examples(
    labelled: DataFrame, counts: dict[str, int], max_per_language: int, longest: int
) -> DataFrame:
    """Sample the texts with the lowest hashes per language, returning their `ngrams` bitmaps and rank (`nth`)."""

    @arrow_udf("binary")
    def to_bitmaps(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for presence in _iter_ngram_presence(texts, longest)
            for row in np.packbits(presence, axis=1)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    oversample_size = 1.05 * max_per_language + 30
    rates = create_map(
        *(
            lit(entry)
            for lang, count in counts.items()
            for entry in (lang, oversample_size / count)
        )
    )
    sampled = labelled.withColumn("draw", deterministic_uniform("text")).where(
        col("draw") < rates[col("lang")]
    )
    bitmaps = settle(
        sampled.select(
            "lang", "draw", to_bitmaps("text").alias("ngrams")
        ).dropDuplicates(["lang", "draw"])
    )
    ranks = take_first_n_per_group(
        bitmaps.select("lang", "draw"), ["lang"], ["draw"], max_per_language
    )
    return bitmaps.repartition(get_shuffle_partitions(labelled), "lang", "draw").join(
        ranks, ["lang", "draw"]
    )


def _iter_ngram_presence(texts: pa.Array, longest: int) -> Iterator[np.ndarray]:
    """Yield a hashed n-gram presence matrix per batch of texts, after lowercasing and padding them with spaces."""
    for batch_start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        batch = pc.utf8_lower(
            texts.slice(batch_start, _TEXTS_PER_PRODUCT).fill_null("")
        ).to_pylist()
        presence = np.zeros((len(batch), 1 << NGRAM_BITS), bool)
        for row, text in zip(presence, (f" {text} " for text in batch), strict=True):
            for start in range(0, len(text), _CHARACTERS_PER_STEP):
                chunk = text[start : start + _CHARACTERS_PER_STEP + longest]
                code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for offset in range(min(longest, len(code_points))):
                    hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                    row[(hashes >> np.uint32(32 - NGRAM_BITS)).astype(np.intp)] = True
        yield presence


def _bitmaps_to_matrix(bitmaps: pa.Array) -> np.ndarray:
    return Ragged.from_bytes(bitmaps).values.reshape(len(bitmaps), -1)


def _unpack_bitmaps(bitmaps: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the unpacked presence matrix in blocks of n-gram columns."""
    for block in np.hsplit(bitmaps, (1 << NGRAM_BITS) // _NGRAMS_PER_PRODUCT):
        yield np.unpackbits(block, axis=1).astype(np.float32)


def _norms(bitmaps: np.ndarray) -> np.ndarray:
    return np.sqrt([np.count_nonzero(np.unpackbits(row)) for row in bitmaps])


def _kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix of normalised shared n-gram counts between the rows of `left` and `right`."""
    shared_counts = sum(
        a @ b.T
        for a, b in zip(_unpack_bitmaps(left), _unpack_bitmaps(right), strict=True)
    )
    return shared_counts / np.outer(_norms(left), _norms(right))
