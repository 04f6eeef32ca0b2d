"""Range-partition rows into shards of nearly equal size, using splitters from a size-weighted sample of the keys.

The splitters divide the key space into many small ranges. Each range is then measured exactly, and oversized ranges
are resampled and subdivided. A shard consists of consecutive ranges, so sampling error does not affect the
balance, and no task ever handles more than a range.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from followthrough.llm.text import coalesce_empty, deterministic_uniform
from followthrough.sources.scratch import materialize

# Ranges are small relative to a shard and fit in one task. MAX_RANGES bounds the data collected to the driver.
RANGES_PER_SHARD = 128
RANGE_BYTES = 128 << 20
MAX_RANGES = 1 << 18
SAMPLES_PER_RANGE = 8
# A range is oversized when it exceeds this multiple of the target size.
SKEW_FACTOR = 4
# Keys that differ only in this many low bits form a group, which is split only if it is oversized by itself.
MEMBER_BITS = 22


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text (0 if null), plus one for the trailing separator."""
    return octet_length(coalesce_empty(text)).cast("long") + 1


def content_key() -> Column:
    """Build a hash key that orders documents pseudo-randomly and groups identical texts together."""
    group = shiftrightunsigned(xxhash64(coalesce_empty("text")), MEMBER_BITS + 2)
    return shiftleft(group, MEMBER_BITS) + pmod(
        xxhash64("doc_id"), lit(1 << MEMBER_BITS)
    )


def stored_order_key(documents: DataFrame) -> Column:
    """Build a key that preserves the order of a sorted table written by Spark. Non-Parquet input uses `content_key`."""
    try:
        metadata = documents.metadataColumn("_metadata")
        documents.select(metadata["row_index"])
    except AnalysisException:
        return content_key()
    part_number = regexp_extract(metadata["file_name"], r"^part-(\d{1,9})", 1).try_cast(
        "long"
    )
    return shiftleft(coalesce(part_number, lit(0)), 32) + metadata["row_index"]


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    tie_breakers: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it. Both are zero-based and follow key order.

    `key` must be in [0, 2**62). Shard sizes deviate by at most about 3%, or else by the rows of a single key, which
    always stay together. Rows with the same key are ordered by `tie_breakers`, and duplicates get consecutive slots.
    Null keys are treated as 0, and sizes that are null or below 1 as 1. Input columns are preserved, except for
    `shard` and `slot`. Empty input gives an empty result, and very small inputs leave some shards empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = rows.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        coalesce(key.cast("long"), lit(0)).alias("key"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    ranges = _find_ranges(materialize(keyed_df.select("key", "size")), shards)

    midpoints = np.cumsum(ranges.sizes) - ranges.sizes / 2
    shard_ids = np.minimum(
        midpoints * shards // max(ranges.sizes.sum(), 1), shards - 1
    ).astype(np.int64)
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    assigned_df = keyed_df.select(
        "row",
        "key",
        _lookup_range(ranges.splitters, shard=shard_ids, first_slot=first_slots).alias(
            "at"
        ),
    )
    range_window = Window.partitionBy("at.range").orderBy(
        "key", *(col("row")[name] for name in tie_breakers)
    )
    slot = col("at.first_slot") + row_number().over(range_window) - 1
    return assigned_df.select(
        "row.*", col("at.shard").cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet partitioned by shard. File names follow slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


class _Ranges(NamedTuple):
    """The splitters, plus the row count, total size and min/max key of each range before, between and after them."""

    splitters: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def measure(cls, keys: DataFrame, splitters: np.ndarray) -> "_Ranges":
        by_range = keys.select(
            "key", "size", _lookup_range(splitters)["range"].alias("range")
        ).groupBy("range")
        range_ids, *metrics = (
            by_range.agg(count("*"), F.sum("size"), F.min("key"), F.max("key"))
            .toArrow()
            .columns
        )
        stats = np.zeros((len(metrics), len(splitters) + 1), np.int64)
        stats[:, range_ids.to_numpy()] = [metric.to_numpy() for metric in metrics]
        return cls(splitters, *stats)


def _lookup_range(splitters: np.ndarray, **range_values: np.ndarray) -> Column:
    """Return a struct with the index of the `range` containing `key` and that range's value from each given array."""
    fields = {"range": np.arange(len(splitters) + 1), **range_values}

    @arrow_udf(", ".join(f"`{name}` long" for name in fields))
    def locate(keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(splitters, keys.to_numpy(), side="right")
        return pa.StructArray.from_arrays(
            [values[range_ids].astype(np.int64) for values in fields.values()],
            list(fields),
        )

    return locate("key")


def _find_ranges(keys: DataFrame, shards: int) -> _Ranges:
    """Start with one range and subdivide until every oversized range contains a single key."""
    ranges = _Ranges.measure(keys, np.zeros(0, np.int64))
    total = int(ranges.sizes.sum())
    target_size = max(
        min(total / (shards * RANGES_PER_SHARD), RANGE_BYTES),
        total / max(MAX_RANGES, 8 * shards),
    )
    while (
        overfull := (ranges.sizes > SKEW_FACTOR * target_size)
        & (ranges.lows < ranges.highs)
    ).any():
        # Also split at each range's midpoint to guarantee progress even if the sample is empty.
        midpoints = (
            ranges.highs[overfull]
            - (ranges.highs[overfull] - ranges.lows[overfull]) // 2
        )
        split_points = np.concatenate(
            [
                _sample_quantiles(keys, ranges.splitters, overfull, target_size),
                midpoints,
            ]
        )
        ranges = _Ranges.measure(
            keys,
            np.union1d(ranges.splitters, _snap_to_group_bounds(split_points, ranges)),
        )
    return ranges


def _sample_quantiles(
    keys: DataFrame, splitters: np.ndarray, overfull: np.ndarray, target_size: float
) -> np.ndarray:
    """Return keys about `target_size` bytes apart in the oversized ranges, sampling rows in proportion to size."""
    stride = target_size / SAMPLES_PER_RANGE
    sampled_df = keys.where(
        deterministic_uniform(lit(len(splitters)), "key") * stride < col("size")
    )
    estimated_bytes = F.sum(greatest(col("size"), lit(stride))).alias("bytes")
    overfull_df = sampled_df.where(
        _lookup_range(splitters, overfull=overfull)["overfull"] == 1
    )
    sample = overfull_df.groupBy("key").agg(estimated_bytes).toArrow().sort_by("key")
    quantiles = np.cumsum(sample["bytes"].to_numpy()) // target_size
    return sample["key"].to_numpy()[np.diff(quantiles, prepend=0) > 0]


def _snap_to_group_bounds(split_points: np.ndarray, ranges: _Ranges) -> np.ndarray:
    """Replace each split point with both bounds of its key group, unless its range contains only that group."""
    range_ids = np.searchsorted(ranges.splitters, split_points, side="right")
    is_single_group = (
        ranges.lows[range_ids] >> MEMBER_BITS == ranges.highs[range_ids] >> MEMBER_BITS
    )
    groups = split_points[~is_single_group] >> MEMBER_BITS
    return np.concatenate(
        [
            split_points[is_single_group],
            groups << MEMBER_BITS,
            (groups + 1) << MEMBER_BITS,
        ]
    )
