"""Detect exact, edited or paraphrased benchmark items in a corpus using seed-and-extend alignment.

Seeds are rare word n-grams from the benchmark items. They act as join keys between corpus passages and items, and
each candidate pair is scored by word-level Smith-Waterman alignment. Only the passages around seeds are shuffled.

A seed is rare if its words are unlikely to co-occur by chance, given their corpus-wide frequencies. The seed's own
count is not used, because an item that has leaked a million times would then have no seeds left.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    percent_rank,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from followthrough.llm.alignment import MATCH, align
from followthrough.llm.dataflow import settle, workspace
from followthrough.llm.ragged import Ragged, sizes_to_offsets, spans
from followthrough.llm.text import document_key
from followthrough.llm.tokens import ngrams, iter_text_chunks, split_words
from followthrough.operators.skew import broadcast_or_salted_join, salted_join

# Always keep this fraction of an item's seeds, rarest first, even if the item has only common words.
MIN_SEED_SHARE = 0.25
_TOTAL_WORDS_KEY = 0
_PASSAGES_SCHEMA = """
    document struct<doc_id: long, text_hash: long>, start long, words array<long>, places array<long>, seeds array<long>
"""


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. A matching word scores +2; a substitution, insertion or deletion scores -1.

    An alignment is a leak if it reaches both `min_score` times the item's maximum score and the score of `min_words`
    matches; shorter items must match in full. The score of `sure_words` matches is sufficient for any item length.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    min_score: float = 0.4
    min_words: int = 8
    sure_words: int = 13

    def points_needed(self, item_length: Column) -> Column:
        """Return the minimum alignment score that counts as a leak for an item of `item_length` words."""
        required_words = greatest(item_length * self.min_score, lit(self.min_words))
        return MATCH * least(required_words, lit(self.sure_words), item_length)


DEFAULT_RULES = LeakRules()


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per leak: `document`, `item_id`, `score` (at most 1) and the span `first_word` to `end_word`.

    Matching ignores case and punctuation, and word positions are zero-based. Documents and items shorter than a seed,
    including null and empty texts, never match. Duplicate rows count once, null IDs are reported as null, and other
    columns are ignored. The result is empty if either input is empty.
    """
    with workspace(documents.sparkSession) as materialize:
        items = materialize(_tokenize_benchmark(benchmark, rules.seed_words))
        word_counts = materialize(
            _count_words(documents, _Sieve.of(items.select(explode("item_words"))))
        )
        seeds = materialize(_select_rare_seeds(items, word_counts, rules))
        radius = 2 * (items.agg(F.max(size("item_words"))).first()[0] or 0)
        passages = materialize(
            _extract_passages(
                documents, _Sieve.of(seeds.select("seed")), rules.seed_words, radius
            )
        )
        candidates = salted_join(
            materialize(_find_candidate_windows(passages, seeds)),
            items.drop("ngrams"),
            ["item"],
            ["document"],
        )
        length = size("item_words").alias("length")
        best_alignment = align("item_words", "window").alias("best")
        aligned = settle(
            candidates.select("document", "item", "start", length, best_alignment)
        )
    leaks = aligned.where(col("best.points") >= rules.points_needed(col("length")))
    return leaks.select(
        "document",
        "item.item_id",
        (col("best.points") / (MATCH * col("length"))).alias("score"),
        (col("start") + col("best.first")).alias("first_word"),
        (col("start") + col("best.end")).alias("end_word"),
    ).distinct()


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_leaks`, and the `score` and `item_id` of its best match.

    Clean documents have a score of 0 and a null `item_id`. Ties are broken by the smallest `item_id`.
    """
    leak_stats = (
        find_leaks(documents, benchmark, rules)
        .groupBy("document")
        .agg(
            count("*").alias("n_leaks"),
            F.max("score").alias("score"),
            min_by("item_id", struct(-col("score"), "item_id")).alias("item_id"),
        )
    )
    rows = documents.select("doc_id", document_key().alias("document")).join(
        leak_stats, "document", "left"
    )
    contaminated = col("n_leaks").isNotNull().alias("contaminated")
    return rows.select("doc_id", contaminated, "n_leaks", "score", "item_id").fillna(
        0, ["n_leaks", "score"]
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows that contain a leak, preserving all columns."""
    contaminated = settle(
        find_leaks(documents, benchmark, rules).select("document").distinct()
    )
    rows = documents.select(document_key().alias("document"), struct("*").alias("row"))
    return broadcast_or_salted_join(
        rows,
        contaminated,
        contaminated.count(),
        ["document"],
        ["document"],
        "left_anti",
    ).select("row.*")


@dataclass(frozen=True)
class _Sieve:
    """A single-hash Bloom filter of at most 16 MB. Downstream joins remove its false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "_Sieve":
        cells = np.zeros(
            1 << min(max((8 * hashes.count()).bit_length(), 10), 21), np.int64
        )
        cell_index = (
            shiftrightunsigned("hash", 6).bitwiseAND(len(cells) - 1).alias("cell")
        )
        bit_mask = expr("shiftleft(1L, CAST(hash & 63 AS INT))")
        nonzero_cells = (
            hashes.toDF("hash")
            .groupBy(cell_index)
            .agg(bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells[
            (hashes >> np.uint64(6)).view(np.int64) & (len(self.cells) - 1)
        ]
        return ((cells >> (hashes & np.uint64(63))) & np.uint64(1)).astype(bool)


def _is_word_separator(data: np.ndarray) -> np.ndarray:
    """Return a mask of the separator bytes in lowercased text: non-alphanumeric ASCII and U+2000 to U+203F."""
    mask = (data < 0x80) & ~(
        ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    lead_byte_indices = np.flatnonzero(data == 0xE2)
    mask[
        np.add.outer(
            lead_byte_indices[data[lead_byte_indices + 1] == 0x80], np.arange(3)
        )
    ] = True
    return mask


def _tokenize(texts: pa.Array) -> Ragged:
    return split_words(pc.utf8_lower(texts), _is_word_separator)[0]


def _tokenize_benchmark(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Return each distinct `item` with its hashed words and n-grams."""

    @arrow_udf("item_words array<long>, ngrams array<long>")
    def hash_tokens(texts: pa.Array) -> pa.Array:
        words = Ragged.concatenate(
            [_tokenize(chunk) for _, chunk in iter_text_chunks(texts)]
        )
        columns = [words.to_lists(), ngrams(words, seed_words).to_lists()]
        return pa.StructArray.from_arrays(columns, ["item_words", "ngrams"])

    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    distinct_items = benchmark.select("item_id", "text").distinct()
    return distinct_items.select(item_key, hash_tokens("text").alias("hashed")).select(
        "item", "hashed.*"
    )


def _count_words(documents: DataFrame, word_filter: _Sieve) -> DataFrame:
    """Count occurrences (`uses`) of each `word` passing the filter, with the corpus total under `_TOTAL_WORDS_KEY`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            words = _tokenize(texts).values
            matched, counts = np.unique(
                words[word_filter.passes(words)].view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {
                    "word": np.append(matched, _TOTAL_WORDS_KEY),
                    "uses": np.append(counts, len(words)),
                }
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word long, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _select_rare_seeds(
    items: DataFrame, word_counts: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return each rare `seed` with its `item`, its `offset` within the item and the item's `length`."""
    total_words = 1 + (
        word_counts.where(col("word") == _TOTAL_WORDS_KEY).agg(F.sum("uses")).first()[0]
        or 0
    )

    def build_seed(seed: Column, offset: Column) -> Column:
        words = F.slice("item_words", offset + 1, rules.seed_words)
        return struct(offset.alias("offset"), seed.alias("seed"), words.alias("words"))

    seeds = items.select(
        "item",
        size("item_words").alias("length"),
        inline(transform("ngrams", build_seed)),
    )
    frequency = (coalesce("uses", lit(0)) + 1) / total_words
    scored = (
        salted_join(
            seeds.withColumn("word", explode("words")),
            word_counts,
            ["word"],
            ["item"],
            "left",
        )
        .groupBy("item", "length", "offset", "seed")
        .agg(F.round(F.sum(log(frequency)), 6).alias("log_chance"))
    )
    # A seed expected to occur less than once is always rare, even in a small corpus.
    is_rare = exp("log_chance") <= max(rules.seed_chance, 1 / total_words)
    percentile = percent_rank().over(Window.partitionBy("item").orderBy("log_chance"))
    ranked = scored.withColumn("standing", percentile)
    return ranked.where(is_rare | (col("standing") <= MIN_SEED_SHARE)).select(
        "seed", "item", "offset", "length"
    )


def _extract_passages(
    documents: DataFrame, seed_filter: _Sieve, seed_words: int, radius: int
) -> DataFrame:
    """Extract passages within `radius` words of a candidate seed, with `seeds` and their relative offsets, `places`."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, (first_row, texts) in (
            (batch, chunk)
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ):
            words = _tokenize(texts)
            ngram_hashes = ngrams(words, seed_words)
            hits = np.flatnonzero(seed_filter.passes(ngram_hashes.values))
            hit_rows = np.searchsorted(ngram_hashes.offsets, hits, side="right") - 1
            positions = hits - ngram_hashes.offsets[hit_rows]

            starts_passage = (np.diff(hit_rows, prepend=-1) > 0) | (
                np.diff(positions, prepend=0) > 2 * radius
            )
            bounds = np.append(np.flatnonzero(starts_passage), len(hits))
            passage_rows = hit_rows[starts_passage]
            starts = np.maximum(positions[starts_passage] - radius, 0)
            sizes = (
                np.minimum(
                    positions[bounds[1:] - 1] + radius, words.sizes[passage_rows]
                )
                - starts
            )
            passages = Ragged(
                words.values[spans(words.offsets[passage_rows] + starts, sizes)],
                sizes_to_offsets(sizes),
            )
            yield pa.record_batch(
                {
                    "document": batch["document"].take(first_row + passage_rows),
                    "start": starts,
                    "words": passages.to_lists(),
                    "places": Ragged(
                        positions - np.repeat(starts, np.diff(bounds)), bounds
                    ).to_lists(),
                    "seeds": Ragged(ngram_hashes.values[hits], bounds).to_lists(),
                }
            )

    return documents.select(document_key().alias("document"), "text").mapInArrow(
        extract_partition, _PASSAGES_SCHEMA
    )


def _find_candidate_windows(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the `window` of words to align, and its `start`, for each item that shares seeds with a passage."""
    hits = passages.select(
        "document",
        "start",
        inline(arrays_zip("places", "seeds")).alias("place", "seed"),
    )
    diagonal = col("place") - col("offset")
    padding = ceil(col("length") / 2)
    window_bounds = (
        salted_join(hits, seeds, ["seed"], ["document"])
        .groupBy("document", "start", "item", floor(diagonal / col("length")))
        .agg(
            greatest(F.min(diagonal - padding), lit(0)).alias("low"),
            F.max(diagonal + col("length") + padding).alias("high"),
        )
    )
    window = F.slice(
        "words", (col("low") + 1).cast("int"), (col("high") - col("low")).cast("int")
    )
    return window_bounds.join(passages, ["document", "start"]).select(
        "document",
        "item",
        (col("start") + col("low")).alias("start"),
        window.alias("window"),
    )
