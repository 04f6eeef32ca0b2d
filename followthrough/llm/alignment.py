"""Batched Smith-Waterman local alignment of hashed word sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from followthrough.llm.ragged import Ragged

# Per-word match score, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1
_CELLS_PER_BATCH = 1 << 16


def align(query: Column | str, window: Column | str) -> Column:
    """Return the best local alignment of two arrays: its score (`points`) and `first` and `end` window offsets."""

    @arrow_udf("points long, first long, end long")
    def best_alignment(queries: pa.Array, windows: pa.Array) -> pa.Array:
        alignments = best_alignments(
            Ragged.from_lists(queries), Ragged.from_lists(windows)
        )
        return pa.StructArray.from_arrays(list(alignments), ["points", "first", "end"])

    return best_alignment(query, window)


def best_alignments(queries: Ragged, windows: Ragged) -> np.ndarray:
    """Return a (3, n) array of each pair's score, start offset and end offset. Pairs are batched by similar length."""
    alignments = np.zeros((3, queries.rows), np.int64)
    length_exponents = np.frexp(np.maximum(queries.sizes, windows.sizes))[1]
    for exponent in np.unique(length_exponents):
        bucket_indices = np.flatnonzero(length_exponents == exponent)
        batch_size = max(_CELLS_PER_BATCH >> exponent, 1)
        for indices in np.split(
            bucket_indices, range(batch_size, len(bucket_indices), batch_size)
        ):
            alignments[:, indices] = _align_batch(
                _pad_sequences(queries.take(indices), -1),
                _pad_sequences(windows.take(indices), -2),
            )
    return alignments


def _pad_sequences(sequences: Ragged, pad_value: int) -> np.ndarray:
    mask = np.arange(sequences.sizes.max()) < sequences.sizes[:, None]
    padded = np.full(mask.shape, pad_value, np.int64)
    padded[mask] = sequences.values
    return padded


def _align_batch(queries: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Fill the scoring matrices one query word at a time, keeping only the current row of each.

    Each cell is encoded as `score * score_scale + start_offset`, so no traceback is needed.
    With a linear gap penalty, the gaps along a row reduce to a cumulative maximum.
    """
    score_scale = windows.shape[1] + 1
    initial_row = np.tile(np.arange(score_scale), (len(windows), 1))
    gap_penalties = GAP * score_scale * np.arange(score_scale)
    row, best_cells = initial_row, initial_row
    for words in queries.T:
        cells = np.maximum(initial_row, row - GAP * score_scale)
        diagonal = row[:, :-1] + np.where(
            windows == words[:, None], MATCH * score_scale, -MISMATCH * score_scale
        )
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        row = np.maximum.accumulate(cells + gap_penalties, axis=1) - gap_penalties
        best_cells = np.maximum(best_cells, row)
    end_offsets = (best_cells // score_scale).argmax(axis=1)
    return np.array(
        [
            *np.divmod(
                best_cells[np.arange(len(best_cells)), end_offsets], score_scale
            ),
            end_offsets,
        ]
    )
