"""Formatting pairs of a chosen and a rejected conversation for preference training, in built-in functions only.

The turns with which both conversations begin are rendered once, as the prompt. The rest of each is its completion,
with a mask of the spans that the loss is computed on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    left,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from followthrough.functions.common import is_true, alias_all
from followthrough.llm.dataflow import settle
from followthrough.llm.text import coalesce_empty
from followthrough.operators.skew import SlicedRows

MESSAGES_PER_PART = 1024
UNKNOWN_ROLE = "unknown"
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """How a message is written: `opening`, its role, `separator`, its text, `closing`. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def _header(self, message: Column) -> Column:
        return concat(lit(self.opening), message["role"], lit(self.separator))

    def _body(self, message: Column) -> Column:
        return concat(message["text"], lit(self.closing))

    def render(self, messages: Column) -> Column:
        """An array of messages as one text."""
        return array_join(
            transform(
                messages, lambda said: concat(self._header(said), self._body(said))
            ),
            "",
        )

    def mask(self, messages: Column) -> Column:
        """Where `render` puts the text and closing of each trained message: code points from 0, the end excluded."""

        def advance(so_far: Column, message: Column) -> Column:
            start = so_far["length"] + length(self._header(message))
            end = start + length(self._body(message))
            longer = array_append(
                so_far["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(message["role"].isin(*self.trained_roles), longer).otherwise(
                so_far["spans"]
            )
            return struct(end.alias("length"), spans.alias("spans"))

        no_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(
            messages, struct(lit(0).alias("length"), no_spans.alias("spans")), advance
        )["spans"]


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """One row per pair with its `prompt`, its `chosen` and `rejected` completions, and their masks and turn counts.

    Both inputs have `conv_id`, `turn`, `role` and `text`, and `conv_id` pairs them. The prompt ends before the first
    turn number at which they differ. A pair is `usable` if both completions have a trained message, so equal
    conversations and those without a partner are not.

    No row holds more than `messages_per_part` different messages. A longer pair goes on in further rows, numbered in
    `part` from 0, whose texts are meant to be appended; masks count from the start of their own part.

    A repeated row counts once, and messages with one turn number are ordered by role and text. A null turn counts
    as -1, a null role as "unknown" and a null text as empty. Rows with a null `conv_id` form one pair. Other columns
    are ignored, and empty tables give an empty result.
    """
    turn = col("turn")
    fork = col("fork")
    is_trained = col("role").isin(*template.trained_roles)
    in_order = SlicedRows.of(
        _merge_messages(chosen, rejected),
        ["pair"],
        ["turn", "role", "opening", "text_hash"],
    )
    first_difference = F.min(when(col("chosen") != col("rejected"), turn))
    in_order = in_order.with_position("nth").with_total(
        "fork", first_difference, combine=F.min
    )
    for side in SIDES:
        in_order = in_order.with_total(
            f"last_{side}", F.max(when(col(side) & is_trained, turn)), combine=F.max
        )

    has_forked = is_true(turn >= fork)
    sections = {
        "prompt": ~has_forked,
        **{side: has_forked & col(side) for side in SIDES},
    }
    message = struct("turn", "role", "text")
    part = floor((col("nth") - 1) / messages_per_part).cast("int").alias("part")
    usable = is_true(
        (col("last_chosen") >= fork) & (col("last_rejected") >= fork)
    ).alias("usable")
    gathered = (
        sort_array(collect_list(when(holds, message))).alias(name)
        for name, holds in sections.items()
    )
    parts = in_order.result().groupBy("pair", part, usable).agg(*gathered)
    return parts.select(
        "pair.conv_id",
        "part",
        *(template.render(col(name)).alias(name) for name in sections),
        *(template.mask(col(side)).alias(f"{side}_mask") for side in SIDES),
        *(size(name).alias(f"{name}_turns") for name in sections),
        "usable",
    )


def _merge_messages(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Each distinct message of a pair, and whether the `chosen` and the `rejected` conversation hold it.

    The `opening` and hash of its text break ties, so that the cuts of a long pair need not spell out whole texts.
    """
    message = {
        "pair": struct("conv_id"),
        "turn": coalesce(col("turn").cast("long"), lit(-1)),
        "role": coalesce("role", lit(UNKNOWN_ROLE)),
        "text": coalesce_empty("text"),
    }
    inputs = zip(SIDES, (chosen, rejected), strict=True)
    said = DataFrame.union(
        *(
            rows.select(*alias_all(message), lit(side).alias("side"))
            for side, rows in inputs
        )
    )
    distinct = settle(
        said.groupBy(*message).agg(
            *(bool_or(col("side") == side).alias(side) for side in SIDES)
        )
    )
    return distinct.withColumns(
        {"opening": left("text", lit(64)), "text_hash": xxhash64("text")}
    )
