"""Compute 64-bit hashes of words and word n-grams directly from the bytes of an Arrow text column."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from followthrough.llm.ragged import Ragged, sizes_to_offsets, spans

# Process texts in chunks of about this size to bound the memory used by temporary arrays.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, pa.Array]]:
    """Yield consecutive chunks of whole texts, each with its starting row index. Nulls become empty strings."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    bounds = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets // CHUNK_BYTES)) + 1),
        len(texts),
    ]
    for start, end in zip(bounds, bounds[1:], strict=False):
        yield start, texts[start:end].fill_null("")


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(
    texts: pa.Array, is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space
) -> tuple[Ragged, np.ndarray]:
    """Tokenize each text and return the word hashes and word lengths in bytes."""
    delimited = Ragged.from_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.concatenate([delimited.values, np.full(8, 0x20, np.uint8)])
    bounds = np.flatnonzero(np.diff(is_delimiter(data), prepend=True))
    starts = bounds[0::2]
    lengths = bounds[1::2] - bounds[0::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each offset, together with the number of bytes remaining in the word."""
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    consumed = 8 * spans(np.ones_like(long_words), extra_blocks)
    hashes[long_words] += np.add.reduceat(
        hash_blocks(starts[word_idx] + consumed, lengths[word_idx] - consumed),
        sizes_to_offsets(extra_blocks)[:-1],
    )
    return Ragged(hashes, np.searchsorted(starts, delimited.offsets)), lengths


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Return each text's word hashes after lowercasing A-Z."""
    return split_words(pc.ascii_lower(texts))[0]


def ngrams(words: Ragged, width: int, whole_if_short: bool = False) -> Ragged:
    """Hash each n-gram of `width` words. With `whole_if_short`, a shorter non-empty text gives a single n-gram."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    rolling_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(
        words.sizes - width + 1, np.minimum(words.sizes, int(whole_if_short))
    )
    starts = words.offsets[:-1] + width * np.arange(words.rows)
    return Ragged(
        mix64(rolling_hashes[spans(starts, counts)]), sizes_to_offsets(counts)
    )
