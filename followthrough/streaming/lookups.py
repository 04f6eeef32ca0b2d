"""Lookups of a micro-batch's keys in a stored table without a full scan.

The table is written sorted by key. The batch's keys are pushed down as a predicate, so the Parquet reader skips
files and pages that contain none of them.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit

from followthrough.sources.store import Draft, compute_checksum

MAX_KEY_RANGES = 64
# Keys are grouped by prefix, ignoring this many trailing characters. The last value yields a single range.
_IGNORED_SUFFIX_LENGTHS = (0, 2, 4, 8, 2**30)


def key_bounds(keys: DataFrame) -> Column:
    """Build a predicate of at most `MAX_KEY_RANGES` ranges that covers every string in a single-column DataFrame.

    Small key sets are matched by equality. Larger sets are grouped into ranges by common prefix, so the new IDs
    that make up most of a batch share a few ranges while an isolated old ID still gets its own.
    """
    key = col(keys.columns[0])
    for suffix_length in _IGNORED_SUFFIX_LENGTHS:
        grouped_by_prefix = keys.dropna().groupBy(
            left(key, length(key) - suffix_length)
        )
        ranges = (
            grouped_by_prefix.agg(F.min(key), F.max(key))
            .limit(MAX_KEY_RANGES + 1)
            .collect()
        )
        if len(ranges) <= MAX_KEY_RANGES:
            break
    return _balanced_or(
        [
            key == low if low == high else key.between(low, high)
            for _, low, high in ranges
        ]
    )


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _balanced_or(conditions[::2]) | _balanced_or(conditions[1::2])


class SortedLookupTable:
    """A copy of a static lookup table, sorted by key and stored alongside the stream's own tables.

    The source's checksum is computed once per job start, and the copy is rewritten only if it has changed.
    """

    def __init__(self, name: str, source: DataFrame, key: str) -> None:
        self._name = name
        self._source = source
        self._key = key

    @cached_property
    def _digest(self) -> list[int | None]:
        return compute_checksum(self._source)

    def read(self, draft: Draft) -> DataFrame:
        """Read the sorted copy, refreshing it first if the source has changed."""
        if draft.notes.get(self._name) != self._digest:
            draft.notes[self._name] = self._digest
            draft.replace(self._name, self._source, sort_by=self._key)
        return draft.read(self._name)
