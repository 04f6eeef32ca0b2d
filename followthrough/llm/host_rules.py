"""Quality rules that judge hosts as well as documents, in built-in functions only.

A host's failure rate is shrunk towards that of all hosts by a beta prior fitted to them. One bad page therefore does
not condemn a small host, while a host with many bad pages also loses those that slipped through the rules.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from followthrough.llm.text import WORD_PATTERN, let, lines, coalesce_empty, words
from followthrough.operators.skew import salted_join
from followthrough.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
# The prior counts as at least and at most so many documents.
PRIOR_STRENGTHS = (2.0, 1000.0)
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """The limits for a document, and the shrunk failure rate above which its whole host is blocked."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    word_lengths: tuple[float, float] = (2.0, 15.0)
    max_host_rate: float = 0.5

    def failures(self) -> Column:
        """The names of the rules that a row of `text_signals` fails."""
        n_words = col("n_words")
        word_chars = col("word_chars")
        tests = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": col("n_dup_lines")
            > self.max_duplicate_line_share * col("n_lines"),
            "word_length": ~word_chars.between(
                self.word_lengths[0] * n_words, self.word_lengths[1] * n_words
            ),
        }
        return array_compact(
            array(*(when(fails, name) for name, fails in tests.items()))
        )


DEFAULT_RULES = QualityRules()


class BetaPrior(NamedTuple):
    """What a host's failure rate is believed to be before any of its documents is seen."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Match the moments of the beta-binomial to the hosts' `documents` and `failures` (Kleinman, 1973).

        The more the rates differ beyond what chance explains, the weaker the prior.
        """
        size = col("documents").cast("double")
        failures = col("failures").cast("double")
        sums = [
            F.sum(term)
            for term in (size, failures, size * size, failures * failures / size)
        ]
        count, total, failed, squared_sizes, squared_failures = hosts.agg(
            F.count("*"), *sums
        ).first()
        weakest, strongest = PRIOR_STRENGTHS
        if not count:
            return cls(0.0, weakest)
        mean = failed / total
        room = total - squared_sizes / total - (count - 1)
        if mean in (0, 1) or room <= 0:
            return cls(mean, weakest)
        correlation = (
            (squared_failures - failed * mean) / (mean * (1 - mean)) - (count - 1)
        ) / room
        return cls(mean, max(1 / max(correlation, 1 / (strongest + 1)) - 1, weakest))

    def shrink(self, failures: Column, documents: Column) -> Column:
        """The posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def url_host(url: Column | str) -> Column:
    """The lower-cased host of a URL without a leading `www.` or `m.`. Null if there is none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def text_signals(text: Column | str) -> Column:
    """A struct of the counts that the rules read. All are 0 for a null or blank text.

    `n_lines` and `n_dup_lines` count lines with a word, and those of them that equal an earlier one.
    `n_repeat_words` counts the words in any run of three that the text holds more than once.
    """

    def count(all_words: Column, filled_lines: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(coalesce_empty(text), lit(SYMBOL_PATTERN)),
            "n_lines": F.size(filled_lines),
            "n_dup_lines": F.size(filled_lines) - F.size(array_distinct(filled_lines)),
            "n_repeat_words": when(
                F.size(all_words) > WINDOW_WORDS, _repeated_words(all_words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    filled = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda all_words: let(
            filled, lambda filled_lines: count(all_words, filled_lines)
        ),
    )


def _repeated_words(all_words: Column) -> Column:
    """Sort the windows by a hash packed with their place, then compare the words of those whose hash repeats."""

    def packed(place: Column) -> Column:
        window_hash = xxhash64(
            *(all_words[place + shift] for shift in range(WINDOW_WORDS))
        )
        return shiftleft(window_hash, _POSITION_BITS).bitwiseOR(place)

    def spelled(entry: Column) -> Column:
        place = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(all_words, place + 1, WINDOW_WORDS)).alias("text"),
            place.alias("at"),
        )

    places = sequence(lit(0), F.size(all_words) - WINDOW_WORDS)
    suspects = _filter_duplicate_entries(
        transform(places, packed), lambda entry: shiftright(entry, _POSITION_BITS)
    )
    repeated = _filter_duplicate_entries(
        transform(suspects, spelled), lambda window: window["text"]
    )
    covered = transform(
        repeated, lambda window: sequence(window["at"], window["at"] + WINDOW_WORDS - 1)
    )
    return F.size(array_distinct(flatten(covered)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key another entry has too. Sorting the entries must bring equal keys together."""

    def twins(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (key(entry) == key(get(ordered, at - 1))) | (
                key(entry) == key(get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(entries), twins)


def evaluate_hosts(
    checked: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """One row per non-null `host` of rows with `failed_rules`: its counts, shrunk `host_rate` and `host_blocked`."""
    counts = [
        F.count("*").alias("documents"),
        count_if(F.size("failed_rules") > 0).alias("failures"),
    ]
    hosts = materialize(
        checked.where(col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    rate = BetaPrior.fit(hosts).shrink(col("failures"), col("documents"))
    return hosts.withColumns(
        {"host_rate": rate, "host_blocked": rate > rules.max_host_rate}
    )


def evaluate_documents(
    documents: DataFrame, host: Column, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Each row's `doc_id`, `text_signals` and `failed_rules`, its host's verdict, and whether it is `kept`.

    A document is kept if it fails no rule and its host is not blocked. With a null host it is judged alone and has
    no `host_rate`. Null and empty texts are too short. Repeated rows and null ids count like any other, and other
    columns are ignored. An empty table gives an empty result. The texts are read once and never shuffled.
    """
    measured = documents.select(
        "doc_id", host.alias("host"), text_signals("text").alias("signals")
    )
    checked = (
        materialize(measured)
        .select("doc_id", "signals.*", "host")
        .withColumn("failed_rules", rules.failures())
    )
    judged = salted_join(
        checked,
        evaluate_hosts(checked, rules),
        ["host"],
        ["doc_id", "word_chars"],
        "left",
    )
    blocked = coalesce("host_blocked", lit(False))
    kept = (F.size("failed_rules") == 0) & ~blocked
    return judged.select(
        *checked.columns, "host_rate", blocked.alias("host_blocked"), kept.alias("kept")
    )
