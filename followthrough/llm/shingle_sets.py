"""Build each document's shingle set and its prefixes under several global orderings, for prefix filtering.

Two sets that reach a Jaccard threshold t share one of their first n - ceil(t n) + 1 shingles under any global
ordering. Every ordering here starts with the shingles that occur in only one document. These cannot match, so they
are dropped, and a document with too many of them is known to have no matches.

Ranking requires the document frequency of every shingle in the corpus. Blocks of documents send partial counts to
hash buckets, which sum them and return frequency bands. Both shuffles use packed arrays, so the exchange costs
about five bytes per shingle, and even a shingle found in every document is sent to its bucket only once per block.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from followthrough.llm.dataflow import assign_blocks, settle
from followthrough.llm.ragged import Ragged, sizes_to_offsets, spans
from followthrough.llm.text import document_key
from followthrough.llm.tokens import (
    hash_lowercase_words,
    ngrams,
    iter_text_chunks,
    mix64,
)

_SETS_SCHEMA = """
    document struct<doc_id: long, text_hash: long>, set_id binary, size long,
    family long, shared array<long>, prefixes array<array<long>>
"""


def build_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction, num_orderings: int
) -> DataFrame:
    """Materialize one row per document with its shingle set's `size` and a 128-bit `set_id` shared by equal sets.

    Documents that may match another also get their `shared` shingles (those found in other documents), their
    `prefixes`, one per ordering, and a `family`: the most frequent shingle of the first prefix. Near-duplicates
    mostly fall into the same family, regardless of how many there are.
    """
    assigned_df, num_buckets = assign_blocks(documents)
    blocks_df = assigned_df.select("block", document_key().alias("document"), "text")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_by_bucket(block, width, num_buckets)

    def build_records(block: pa.Table, band_table: pa.Table) -> pa.Table:
        return _build_set_records(block, band_table, width, threshold, num_orderings)

    counts_df = blocks_df.groupBy("block").applyInArrow(
        count_shingles, "sender int, bucket int, shingles binary, holders binary"
    )
    bands_df = counts_df.groupBy("bucket").applyInArrow(
        _compute_frequency_bands, "sender int, bucket int, bands binary"
    )
    return settle(
        blocks_df.groupBy("block")
        .cogroup(bands_df.groupBy("sender"))
        .applyInArrow(build_records, _SETS_SCHEMA)
    )


def _shingle_block(block: pa.Table, width: int) -> Ragged:
    chunks = (
        ngrams(hash_lowercase_words(texts), width, whole_if_short=True)
        for _, texts in iter_text_chunks(block["text"])
    )
    return Ragged.concatenate([shingles.tally()[0] for shingles in chunks])


def _count_by_bucket(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Count documents per distinct shingle in the block, range-bucketed by the upper 32 bits of the hash.

    Only the lower 32 bits are shuffled. Collisions inflate frequencies equally for every block, which
    changes the orderings but not the results.
    """
    shingles, doc_counts = np.unique(
        _shingle_block(block, width).values, return_counts=True
    )
    bucket_ids, sizes = np.unique(
        (shingles >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32),
        return_counts=True,
    )
    return pa.table(
        {
            "sender": pa.repeat(block["block"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int32),
            "shingles": Ragged(
                shingles.astype(np.uint32), sizes_to_offsets(sizes)
            ).to_bytes(),
            "holders": Ragged(
                doc_counts.astype(np.uint32), sizes_to_offsets(sizes)
            ).to_bytes(),
        }
    )


def _compute_frequency_bands(bucket: pa.Table) -> pa.Table:
    """Return the frequency band, ceil(log2(document frequency)), of each source block's shingles."""
    shingles = Ragged.from_bytes(bucket["shingles"].combine_chunks(), np.uint32)
    doc_counts = Ragged.from_bytes(bucket["holders"].combine_chunks(), np.uint32)
    inverse = np.unique(shingles.values, return_inverse=True)[1]
    bands = np.ceil(np.log2(np.bincount(inverse, doc_counts.values))).astype(np.uint8)
    return bucket.select(["sender", "bucket"]).append_column(
        "bands", Ragged(bands[inverse], shingles.offsets).to_bytes()
    )


def _build_set_records(
    block: pa.Table,
    band_table: pa.Table,
    width: int,
    threshold: Fraction,
    num_orderings: int,
) -> pa.Table:
    sets = _shingle_block(block, width)
    band_lookup = Ragged.from_bytes(
        band_table.sort_by("bucket")["bands"].combine_chunks()
    ).values
    bands = band_lookup[np.unique(sets.values, return_inverse=True)[1]]

    min_overlap = np.maximum(
        -(-sets.sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_sizes = np.maximum(sets.total(bands > 0) - min_overlap + 1, 0)
    shared_mask = (bands > 0) & np.repeat(prefix_sizes > 0, sets.sizes)
    shared, bands = sets.where(shared_mask), bands[shared_mask]

    prefix_positions = spans(shared.offsets[:-1], prefix_sizes)
    offsets = sizes_to_offsets(prefix_sizes)
    prefix_indices = [
        _rank_shingles(shared, bands, ordering)[prefix_positions]
        for ordering in range(num_orderings)
    ]
    by_ordering = Ragged.concatenate(
        [Ragged(shared.values[indices], offsets) for indices in prefix_indices]
    )
    prefixes = by_ordering.take(
        np.arange(by_ordering.rows).reshape(num_orderings, -1).T.ravel()
    ).to_lists()

    families = np.zeros(sets.rows, np.uint64)
    for row in np.flatnonzero(prefix_sizes):
        indices = prefix_indices[0][offsets[row] : offsets[row + 1]]
        families[row] = shared.values[indices[bands[indices].argmax()]]

    hash_sums = np.column_stack(
        [sets.total(sets.values), sets.total(mix64(sets.values))]
    )
    return pa.table(
        {
            "document": block["document"].cast(
                pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
            ),
            "set_id": Ragged(
                hash_sums.ravel(), 2 * np.arange(sets.rows + 1)
            ).to_bytes(),
            "size": sets.sizes,
            "family": pa.array(families.view(np.int64), mask=prefix_sizes == 0),
            "shared": shared.to_lists(),
            "prefixes": pa.ListArray.from_arrays(
                num_orderings * np.arange(sets.rows + 1, dtype=np.int32), prefixes
            ),
        }
    )


def _rank_shingles(shared: Ragged, bands: np.ndarray, ordering: int) -> np.ndarray:
    """Return the indices that sort each row's shingles under one global ordering.

    The first ordering puts rare bands first. Each subsequent one merges eight times as many bands, giving more
    weight to its own hash, which breaks ties within a band.
    """
    merged_bands = bands.astype(np.uint64) >> np.uint64(min(3 * ordering, 8))
    ranks = Ragged(
        merged_bands << np.uint64(56)
        | mix64(shared.values + np.uint64(ordering)) >> np.uint64(8),
        shared.offsets,
    )
    sorted_indices = [
        shared.offsets[row] + ranks.row(row).argsort(kind="stable")
        for row in np.flatnonzero(shared.sizes)
    ]
    return np.concatenate([np.zeros(0, np.int64), *sorted_indices])
