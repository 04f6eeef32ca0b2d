"""Mixing sources by weights that change over the course of training, in built-in functions only.

Training runs from time 0 to 1. A source's `schedule` lists its weight at evenly spaced times, with straight lines
between them. The integral of the schedule decides how much of the source is taken. The source's documents are
shuffled and laid end to end, epoch after epoch, and each is placed at the time when the cumulative demand for the
source reaches its middle. Sorting by that time interleaves the sources in the scheduled proportions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    element_at,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from followthrough.llm.text import let, deterministic_uniform
from followthrough.operators.skew import salted_join
from followthrough.session import get_shuffle_partitions
from followthrough.sources.scratch import materialize

# A source's running total is computed in so many stretches per shuffle partition, so no task holds a whole source.
RANGES_PER_PARTITION = 8
ADDED_COLUMNS = ("size", "source_size", "target", "positions")


def plan_mix(
    rows: DataFrame,
    schedules: DataFrame,
    size: Column,
    shuffle_by: Sequence[Column | str] = (),
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Add to each row its `size`, its source's `source_size` and `target`, and one of `positions` per use of it.

    `rows` has `doc_id` and `source`, and `schedules` has `source` and `schedule`. The targets add up to `share` of
    all sizes. None exceeds `max_epochs` times its source, and the excess goes to the other sources by weight.
    Documents are taken whole, so a source misses its target by at most half a document. They are shuffled by
    their id, their size and `shuffle_by`, which may hold a seed or tell the rows of one id apart.

    A null source is a source like any other. One without a schedule is not taken, and of several schedules the
    greatest holds. Null or negative weights and sizes count as 0, and a row of size 0 is never taken. Repeated rows
    and null ids are documents of their own. Other columns are kept unless an added one has their name. An empty
    table gives an empty result, and the result does not depend on how the rows are partitioned.
    """
    stretches = RANGES_PER_PARTITION * get_shuffle_partitions(rows)
    drawn = rows.select(
        struct("*").dropFields(*ADDED_COLUMNS).alias("row"),
        struct("source").alias("origin"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64("doc_id", *shuffle_by).alias("identity"),
    ).withColumn("draw", deterministic_uniform("identity", "size"))
    drawn = drawn.withColumn("stretch", floor(col("draw") * stretches))

    totals = materialize(
        drawn.groupBy("origin", "stretch").agg(F.sum("size").alias("total"))
    )
    earlier = F.sum("total").over(
        Window.partitionBy("origin").orderBy("stretch")
    ) - col("total")
    demands = _compute_source_targets(totals, schedules, share, max_epochs)
    starts = salted_join(
        totals.select("origin", "stretch", earlier.alias("start")),
        demands,
        ["origin"],
        ["stretch"],
    )

    in_stretch = Window.partitionBy("origin", "stretch").orderBy("draw", "identity")
    laid = F.sum("size").over(
        in_stretch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = drawn.join(starts, ["origin", "stretch"]).withColumn(
        "middle", col("start") + laid - col("size") / 2
    )
    return placed.select(
        "row.*",
        "size",
        "source_size",
        "target",
        _epoch_positions(max_epochs).alias("positions"),
    )


def build_training_order(planned: DataFrame) -> DataFrame:
    """One row per use of a row of `plan_mix`, with its `epoch` and `position`, range-sorted by position."""
    uses = planned.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return uses.drop("positions").orderBy("position", "source", "doc_id")


def _compute_source_targets(
    totals: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Each source's size and target, the `weights` of its schedule and the `integrals` up to each of them."""
    given = schedules.groupBy(struct("source").alias("origin")).agg(
        F.max("schedule").alias("schedule")
    )
    sizes = totals.groupBy("origin").agg(F.sum("total").alias("source_size"))
    schedule = col("schedule").cast("array<double>")
    knots = when(F.size(schedule) > 1, schedule).otherwise(
        array_repeat(get(schedule, 0), 2)
    )
    weights = transform(knots, lambda weight: greatest(weight, lit(0.0))).alias(
        "weights"
    )
    scheduled = sizes.join(given, "origin", "left").select(
        "origin", "source_size", weights
    )
    sources = materialize(
        scheduled.withColumn("integrals", _cumulative_integrals(col("weights")))
    )

    weight = element_at("integrals", -1)
    cap = (col("source_size") * max_epochs).cast("double")
    return sources.withColumn(
        "target", least(weight * _solve_water_filling(sources, weight, cap, share), cap)
    )


def _cumulative_integrals(weights: Column) -> Column:
    """The area under a schedule up to each of its knots, by the trapezoid rule."""
    segments = F.size(weights) - 1

    def extend(areas: Column, knot: Column) -> Column:
        return array_append(
            areas,
            element_at(areas, -1)
            + (weights[knot - 1] + weights[knot]) / (2 * segments),
        )

    return aggregate(sequence(lit(1), segments), array(lit(0.0)), extend)


def _solve_water_filling(
    sources: DataFrame, weight: Column, cap: Column, share: float
) -> float:
    """The target per unit of weight, raised until the sources below their cap take up what the others cannot."""
    level = 0.0
    while True:
        is_capped = cap < weight * level
        left_over = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        raised = sources.agg(
            try_divide(left_over, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if raised is None or raised <= level:
            return level
        level = raised


def _epoch_positions(max_epochs: int) -> Column:
    """The time of each epoch in which the demand for the source gets as far as the row's middle."""
    epochs = sequence(lit(0), lit(max_epochs - 1))
    middles = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    reached = F.filter(
        middles, lambda middle: (middle < col("target")) & (col("size") > 0)
    )
    return transform(
        reached,
        lambda middle: _invert_integral(
            middle / col("target") * element_at("integrals", -1)
        ),
    )


def _invert_integral(area: Column) -> Column:
    """Invert the integral of the schedule: find the segment that holds the area, and solve its quadratic."""
    weights = col("weights")
    integrals = col("integrals")
    segments = F.size(weights) - 1

    def solve(segment: Column) -> Column:
        first = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        rest = (area - integrals[segment]) * segments
        root = sqrt(greatest(first * first + 2 * slope * rest, lit(0.0)))
        return (segment + 2 * rest / (first + root)) / segments

    return let(F.size(F.filter(integrals, lambda integral: integral < area)) - 1, solve)
