"""Skew-resistant joins and ordered windows that stay parallel when one key holds a large share of the rows.

The rows for a lead stuck in a retry loop, a placeholder phone or a dominant partner would otherwise land in one
task. These hot groups are split into slices, each a fraction of an average partition: by salting in
`salted_join`, and by range partitioning in `SlicedRows`, where order matters.

Hot groups and their slice boundaries are estimated from a sample and embedded in the plan as literals, so
slicing is deterministic across task retries. The sample affects only load balancing: every row is processed,
and any boundaries give the same result. There are at most about `SLICES_PER_PARTITION` slices per shuffle
partition regardless of row count, which bounds everything this module collects or broadcasts.
Without a hot group the plan is a plain join or window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from followthrough.functions.common import ColumnLike, alias_all, coalesce_zero
from followthrough.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    MIN_SLICED_BYTES,
    get_shuffle_partitions,
)

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 50

_SLICE = "_slice"
_GROUP = "_group"
_FULL_PRECISION = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys. A collision only causes a small group to be sliced as well."""
    return xxhash64(*keys) if keys else lit(0).cast("long")


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate from file sizes, which triggers no job and assumes filters keep every row."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _sample_for_slicing(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return a sample and the number of sampled rows per slice, or None if the input is too small to slice.

    Without keys, all rows form one group and the configured minimum sizes do not apply.
    """
    spark = df.sparkSession
    if keys and _estimated_bytes(df) < MIN_SLICED_BYTES.of(spark):
        return None
    row_count = df.count()
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df)
    rows_per_slice = max(
        row_count // num_slices, MIN_SLICE_ROWS.of(spark) if keys else SAMPLES_PER_SLICE
    )
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    return (
        (df.sample(stride / rows_per_slice, seed=0), stride)
        if row_count > rows_per_slice
        else None
    )


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each group larger than one slice to the number of slices it needs."""
    if not (sample_result := _sample_for_slicing(df, keys)):
        return {}
    sample, stride = sample_result
    group_sizes = (
        sample.groupBy(_group_hash(keys)).count().where(col("count") >= stride)
    )
    return {
        group_hash: size // stride + 1 for group_hash, size in group_sizes.collect()
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with at most one row per key. Supports "inner", "left", "left_semi" and "left_anti".

    Rows with a hot key are salted by a hash of `salt_cols`, and the matching lookup row is replicated
    once per salt. `df` is read more than once, so `materialize` it first if it is expensive to compute.
    """
    hot_groups = find_hot_groups(df, keys)
    if not hot_groups:
        return df.join(lookup, list(keys), how)
    is_hot = _group_hash(keys).isin(list(hot_groups))
    num_salts = max(hot_groups.values())
    salted_df = df.withColumn(
        _SLICE, when(is_hot, pmod(F.hash(*salt_cols), lit(num_salts))).otherwise(0)
    )
    salted_lookup = lookup.withColumn(
        _SLICE, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(salted_lookup, [*keys, _SLICE], how).drop(_SLICE)


def fits_broadcast(df: DataFrame, at_most: int) -> bool:
    """Return whether `at_most` rows fit the broadcast limits, using Spark's row size estimate for the schema."""
    spark = df.sparkSession
    row_bytes = df._jdf.schema().defaultSize()
    return at_most <= BROADCAST_ROWS.of(
        spark
    ) and at_most * row_bytes <= BROADCAST_BYTES.of(spark)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    at_most: int,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table of up to `at_most` rows, by broadcast if it fits and by `salted_join` otherwise."""
    if fits_broadcast(lookup, at_most):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_cols, how)


def take_first_n_per_group(
    df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[ColumnLike], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `nth`.

    Spark applies the limit in every map task before the shuffle, so hot groups are already reduced when shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("nth", row_number).where(col("nth") <= n)


@dataclass(frozen=True)
class _Cuts:
    """Slice boundaries for hot groups, stored as an ascending array of (group hash, *order) structs."""

    points: Column
    size: int
    is_hot: Column

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "_Cuts | None":
        if not (sample_result := _sample_for_slicing(df, keys)):
            return None
        sample, stride = sample_result
        sort_keys = sample.select(_group_hash(keys).alias(_GROUP), *order)
        boundaries = sorted(
            sort_keys.withColumn(
                "_rank", F.row_number().over(Window.partitionBy(_GROUP).orderBy(*order))
            )
            .where(col("_rank") % stride == 0)
            .select(
                _GROUP,
                "_rank",
                to_json(struct(_GROUP, *order), _FULL_PRECISION).alias("point"),
            )
            .collect()
        )
        if not boundaries:
            return None
        boundaries_json = lit(
            "[" + ",".join(boundary.point for boundary in boundaries) + "]"
        )
        is_hot = _group_hash(keys).isin(
            sorted({boundary[_GROUP] for boundary in boundaries})
        )
        return cls(
            from_json(boundaries_json, ArrayType(sort_keys.schema), _FULL_PRECISION),
            len(boundaries),
            is_hot,
        )

    def count_while(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading boundaries that satisfy `predicate`, using binary search."""

        def advance(count: Column, step: Column) -> Column:
            return when(
                predicate(get(self.points, count + step - 1)), count + step
            ).otherwise(count)

        steps = [1 << bit for bit in reversed(range(self.size.bit_length()))]
        return F.aggregate(lit(steps), lit(0), advance)


class _CrossSliceCarry(NamedTuple):
    """Expressions that merge a column computed within one slice with values from the group's other slices."""

    name: str
    per_slice: Column
    across_slices: Column
    mend: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SlicedRows:
    """Rows grouped by `keys` and ordered by `order`, with hot groups range-partitioned into slices.

    Each step operates within slices, and chained steps share one shuffle. `result` then finalizes the hot
    groups using a summary with one row per slice.
    """

    source: DataFrame
    rows: DataFrame
    keys: list[str]
    order: list[str]
    cuts: _Cuts | None
    carries: tuple[_CrossSliceCarry, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "SlicedRows":
        """Slice the hot groups of `df`. Without keys, all rows form one group. Slices with a null key are not merged.

        `order` is ascending and must be unique within each group. `df` is read more than once, so
        `materialize` it first if it is expensive to compute.
        """
        cuts = _Cuts.find(df, keys, order)
        if cuts:
            sort_key = col("_place")
            df = (
                df.withColumn(
                    "_place",
                    when(cuts.is_hot, struct(_group_hash(keys).alias(_GROUP), *order)),
                )
                .withColumn(
                    _SLICE,
                    when(sort_key.isNull(), 0).otherwise(
                        cuts.count_while(lambda boundary: boundary <= sort_key)
                    ),
                )
                .drop("_place")
            )
        return cls(df, df, list(keys), list(order), cuts)

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, _SLICE] if self.cuts else self.keys

    @property
    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _with(self, slice_expr: Column, carry: _CrossSliceCarry) -> "SlicedRows":
        return replace(
            self,
            rows=self.rows.withColumn(carry.name, slice_expr),
            carries=(*self.carries, carry),
        )

    def join(self, lookup: DataFrame) -> "SlicedRows":
        """Inner-join a lookup table with at most one row per key, replicating each hot key's row once per slice."""
        if self.cuts:
            group_hash = _group_hash(self.keys)
            slice_ids = sequence(
                self.cuts.count_while(lambda boundary: boundary[_GROUP] < group_hash),
                self.cuts.count_while(lambda boundary: boundary[_GROUP] <= group_hash),
            )
            lookup = lookup.withColumn(
                _SLICE, explode(when(self.cuts.is_hot, slice_ids).otherwise(lit([0])))
            )
        return replace(self, rows=self.rows.join(lookup, self._partition))

    def with_position(self, name: str) -> "SlicedRows":
        """Add a 1-based row number within each group."""
        slice_offset = F.sum(name).over(self._earlier_slices)
        carry = _CrossSliceCarry(
            name,
            F.count("*"),
            slice_offset,
            lambda position, offset: position + coalesce_zero(offset),
        )
        return self._with(F.row_number().over(self._in_order).cast("long"), carry)

    def with_previous(self, *columns: str) -> "SlicedRows":
        """Add a `previous` struct with the order columns and given source columns of the preceding row, if any."""
        values = struct(*self.order, *columns)
        carry = _CrossSliceCarry(
            "previous",
            F.max(values),
            F.max("previous").over(self._earlier_slices),
            coalesce,
        )
        return self._with(lag(values).over(self._in_order), carry)

    def with_total(
        self, name: str, aggregate: Column, combine: Callable[[str], Column]
    ) -> "SlicedRows":
        """Add a group-level aggregate of source columns to each row. `combine` merges the per-slice aggregates."""
        group_total = combine(name).over(Window.partitionBy(*self.keys))
        carry = _CrossSliceCarry(
            name,
            aggregate,
            group_total,
            lambda partial, total: coalesce(total, partial),
        )
        return self._with(aggregate.over(Window.partitionBy(*self._partition)), carry)

    def with_running_max(self, name: str, column: str) -> "SlicedRows":
        """Add the running maximum of a source column within each group, including the current row."""
        carry = _CrossSliceCarry(
            name, F.max(column), F.max(name).over(self._earlier_slices), greatest
        )
        return self._with(F.max(column).over(self._in_order), carry)

    def with_next(self, name: str) -> "SlicedRows":
        """Add the next row's value of the first order column, if any."""
        next_slice_start = lead(name).over(
            Window.partitionBy(*self.keys).orderBy(_SLICE)
        )
        carry = _CrossSliceCarry(name, F.min(self.order[0]), next_slice_start, coalesce)
        return self._with(lead(self.order[0]).over(self._in_order), carry)

    def result(self) -> DataFrame:
        """Return the DataFrame with all added columns, merged across slices."""
        df = self.rows
        if self.cuts and self.carries:
            slices = self.source.where(self.cuts.is_hot).groupBy(*self._partition)
            summaries = slices.agg(
                *(carry.per_slice.alias(carry.name) for carry in self.carries)
            )
            carry_values = struct(
                *(carry.across_slices.alias(carry.name) for carry in self.carries)
            ).alias("_carried")
            merged_cols = {
                name: merge(col(name), col("_carried")[name])
                for name, _, _, merge in self.carries
            }
            lookup = broadcast(summaries.select(*self._partition, carry_values))
            df = (
                df.join(lookup, self._partition, "left")
                .withColumns(merged_cols)
                .select(*df.columns)
            )
        return df.drop(_SLICE)

    def aggregate(
        self, aggs: Mapping[str, Column], merge_aggs: Mapping[str, Column]
    ) -> DataFrame:
        """Compute `aggs` per group. Hot groups are partially aggregated by slice, then combined with `merge_aggs`."""
        if not self.cuts:
            return self.rows.groupBy(*self.keys).agg(*alias_all(aggs))
        unsliced_results = (
            self.rows.where(~self.cuts.is_hot).groupBy(*self.keys).agg(*alias_all(aggs))
        )
        partial_results = (
            self.rows.where(self.cuts.is_hot)
            .groupBy(*self._partition)
            .agg(*alias_all(aggs))
        )
        return unsliced_results.unionByName(
            partial_results.groupBy(*self.keys).agg(*alias_all(merge_aggs))
        )


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number without sorting more than one slice in any task."""
    return SlicedRows.of(df, [], order).with_position(name).result()
