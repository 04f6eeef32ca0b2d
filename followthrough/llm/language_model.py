"""Score documents by their probability under a gated recurrent language model trained on the corpus.

Spark counts every token in the training texts. The most frequent tokens form the network's shortlist. All others
share a single output, whose probability is split among them by count. The counts remain in a DataFrame, so the
vocabulary can grow arbitrarily large.

Training makes a single pass over the texts, split into phases. In each phase, every task trains a copy of the network
on its partition, and the weights are then averaged. The network is initialised to the unigram model, so any
improvement comes from context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, when, xxhash64

from followthrough.llm.dataflow import assign_blocks, settle, tree_sum
from followthrough.llm.ragged import Ragged
from followthrough.llm.recurrent import Network
from followthrough.llm.tokens import hash_lowercase_words, iter_text_chunks

_EOS_HASH = 0
_TOKENS_PER_COUNT = 1 << 21
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class Shortlist(NamedTuple):
    """Hashes and counts of the tokens the network models directly: EOS first, then by descending frequency."""

    hashes: np.ndarray
    counts: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shortlist index of each token. Tokens outside the shortlist map to `len(self.hashes)`."""
        return (
            pc.index_in(hashes, pa.array(self.hashes))
            .fill_null(len(self.hashes))
            .to_numpy()
            .astype(np.intp)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-sequence (EOS) token.

    `counts` holds the `count` of every training `token`, keyed by its 64-bit hash. `train_tokens` is the total token
    count and `vocabulary` is the number of distinct tokens. All out-of-vocabulary tokens map to one unknown token.
    """

    counts: DataFrame
    train_tokens: int
    vocabulary: int
    shortlist: Shortlist
    network: Network
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        own_tokens: int = 2048,
        classes: int = 24,
        hidden_size: int = 16,
        phases: int = 3,
        lr: float = 0.03,
    ) -> "LanguageModel":
        """Fit the model on the `text` column.

        Null texts are treated as empty, duplicate rows are counted each time, and other columns are ignored. Empty
        input produces a model with an empty vocabulary. Partitioning affects the weights slightly, but not the counts.
        """
        texts = documents.select("text")
        partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
        counts = settle(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        is_eos = col("token") == _EOS_HASH
        totals = counts.agg(
            F.sum("count"), count("*"), F.sum(when(is_eos, col("count")))
        )
        train_tokens, vocab_size, eos_count = (total or 0 for total in totals.first())
        top_tokens = (
            counts.where(~is_eos)
            .orderBy(desc("count"), "token")
            .limit(own_tokens - 1)
            .collect()
        )
        shortlist = Shortlist(
            *np.array([(_EOS_HASH, eos_count), *top_tokens], np.int64).T.copy()
        )

        frequencies = np.append(
            shortlist.counts + 1,
            _out_of_shortlist_mass(shortlist, train_tokens, vocab_size),
        )
        network = Network(hidden_size, _class_bounds(frequencies, classes))
        weights = network.initial(frequencies)
        for phase in range(phases):
            phase_texts = texts.where(pmod(xxhash64("text"), lit(phases)) == phase)
            weights = _train_phase(
                phase_texts,
                shortlist,
                network,
                weights,
                lr * (1 - phase / phases),
                train_tokens,
            )
        return cls(counts, train_tokens, vocab_size, shortlist, network, weights)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities.

        `score` is the log probability of the whole text under the network, with the hidden state carried from the
        first token to the last. `base_score` uses the unigram model with add-one smoothing. A null or blank text
        consists of the EOS token only. Duplicate rows and null ids are scored like any other row, other columns are
        ignored, and empty input produces an empty result.
        """
        shortlist = self.shortlist
        network = self.network
        weights = self.weights
        total_mass = self.train_tokens + self.vocabulary + 1
        rare_mass = _out_of_shortlist_mass(
            shortlist, self.train_tokens, self.vocabulary
        )

        def build_lookup_keys(block: pa.Table) -> pa.Table:
            """Return the block's distinct tokens, excluding shortlisted ones so that the join has no hot key."""
            distinct_tokens = (
                pa.array(_tokenize_block(block).values).unique().to_numpy()
            )
            rare_tokens = distinct_tokens[
                shortlist.numbers(distinct_tokens) == len(shortlist.hashes)
            ]
            return pa.table(
                {
                    "asker": pa.repeat(block["block"][0], len(rare_tokens)),
                    "token": rare_tokens,
                }
            )

        def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            tokens = _tokenize_block(block)
            block_vocab = Shortlist(
                *map(
                    np.append,
                    shortlist,
                    block_counts.select(["token", "count"]).columns,
                )
            )
            token_ids = block_vocab.numbers(tokens.values)
            counts = np.append(block_vocab.counts, 0)[token_ids]
            is_rare = token_ids >= len(shortlist.hashes)
            inputs = Ragged(
                np.minimum(token_ids, len(shortlist.hashes)), tokens.offsets
            )
            log_counts = np.log10(counts + 1)
            rare_log_probs = is_rare * (log_counts - np.log10(rare_mass))
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": tokens.sizes,
                    "n_known": tokens.total(counts > 0),
                    "base_score": tokens.total(log_counts - np.log10(total_mass)),
                    "score": tokens.total(
                        network.log_probabilities(weights, inputs) / np.log(10)
                        + rare_log_probs
                    ),
                }
            )

        with_blocks, num_partitions = assign_blocks(documents)
        blocks = with_blocks.repartitionById(num_partitions, "block").groupBy("block")
        rare_counts = blocks.applyInArrow(
            build_lookup_keys, "asker int, token long"
        ).join(self.counts, "token")
        counts_by_block = rare_counts.repartitionById(num_partitions, "asker").groupBy(
            "asker"
        )
        return blocks.cogroup(counts_by_block).applyInArrow(score_block, _SCORES_SCHEMA)


def _tokenize(texts: pa.Array) -> Ragged:
    words = hash_lowercase_words(texts)
    with_eos = np.insert(words.values.view(np.int64), words.offsets[1:], _EOS_HASH)
    return Ragged(with_eos, words.offsets + np.arange(words.rows + 1))


def _tokenize_block(block: pa.Table) -> Ragged:
    return Ragged.concatenate(
        [_tokenize(texts) for _, texts in iter_text_chunks(block["text"])]
    )


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the concatenated tokens of a partition's documents in chunks of bounded size."""
    buffer: list[np.ndarray] = []
    for _, texts in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        buffer.append(_tokenize(texts).values)
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT:
            yield np.concatenate(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield np.concatenate(buffer)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _iter_token_chunks(batches):
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


def _out_of_shortlist_mass(
    shortlist: Shortlist, train_tokens: int, vocab_size: int
) -> int:
    """Sum the add-one smoothed counts of all tokens outside the shortlist, including the unknown token."""
    return max(train_tokens + vocab_size - int((shortlist.counts + 1).sum()), 0) + 1


def _class_bounds(frequencies: np.ndarray, classes: int) -> np.ndarray:
    """Return class boundaries that balance the sum of square-root frequencies. The last token gets its own class."""
    cumulative_sqrt = np.cumsum(np.sqrt(frequencies[:-1]))
    boundaries = np.searchsorted(
        cumulative_sqrt, cumulative_sqrt[-1] * np.arange(1, classes) / classes
    )
    return np.unique([0, *boundaries, len(cumulative_sqrt), len(frequencies)])


def _train_phase(
    texts: DataFrame,
    shortlist: Shortlist,
    network: Network,
    weights: np.ndarray,
    lr: float,
    train_tokens: int,
) -> np.ndarray:
    """Train a copy of the network per partition and return the average weights, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        new_weights, num_tokens = network.train(
            weights, map(shortlist.numbers, _iter_token_chunks(batches)), lr
        )
        return np.append(new_weights - weights, 1.0) * (
            num_tokens / max(train_tokens, 1)
        )

    sums = tree_sum(texts, train_partition, (len(weights) + 1,))
    return weights + (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else weights
