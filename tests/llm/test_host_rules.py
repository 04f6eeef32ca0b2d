"""Test the quality rules' text statistics against a pure Python reference, and host blocking decisions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from followthrough.llm import queries
from followthrough.llm.host_rules import BetaPrior, evaluate_documents, url_host
from tests.llm.made_up import documents, make_edge_case_documents, random_text, words_of
from tests.llm.support import assert_native, run_sql, written_plans
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_dicts


def reference_text_stats(doc_id, text):
    words = words_of(text)
    nonblank_lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_text_stats_match_reference(strained_spark):
    rng = random.Random(6)
    texts = [
        "".join(
            rng.choices(["a ", "A ", "b\n", "\n", " ", "é#\t"], k=rng.randint(0, 30))
        )
        for _ in range(200)
    ]
    # The long text has enough trigrams to cause collisions in the partial hash used as the sort key.
    rows = [
        *enumerate([*texts, "a a a", "a a a a", random_text(7, 250_000)]),
        *make_edge_case_documents(),
    ]
    expected = [reference_text_stats(*row[:2]) for row in rows]
    assert_same_rows(
        evaluate_documents(documents(strained_spark, rows), col("source")).select(
            *expected[0]
        ),
        expected,
    )


def test_blocks_high_failure_host_only_with_sufficient_sample_size(strained_spark):
    passing_text = random_text(1, 80)
    failing_text = "buy now"
    hosts = {"spam": (10, 90), "unlucky": (1, 2), None: (2, 30)} | {
        f"fine{n}": (20, 1 + n % 3) for n in range(40)
    }
    texts = {
        host: [passing_text] * passes + [failing_text] * fails
        for host, (passes, fails) in (hosts | {"big": (900, 0)}).items()
    }
    rows = [
        (doc_id, text, "en", host)
        for host in texts
        for doc_id, text in enumerate(texts[host])
    ]
    results = collect_dicts(
        evaluate_documents(documents(strained_spark, rows), col("source"))
    )
    assert {row["host"] for row in results if row["host_blocked"]} == {"spam"}
    kept_counts = Counter(row["host"] for row in results if row["kept"])
    assert (
        kept_counts["spam"],
        kept_counts["unlucky"],
        kept_counts[None],
        kept_counts["fine0"],
        kept_counts["big"],
    ) == (0, 1, 2, 20, 900)


def test_fit_recovers_beta_prior_from_sampled_hosts(spark):
    rng = random.Random(2)
    hosts = [(rng.randint(5, 80), rng.betavariate(2, 8)) for _ in range(4000)]
    counts = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in hosts
    ]
    assert BetaPrior.fit(
        make_df(spark, counts, "documents long, failures long")
    ) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "counts", [[], [(9, 3)], [(5, 0), (7, 0)], [(1, 1), (1, 0)], [(10, 5), (10, 5)]]
)
def test_fit_returns_valid_prior_for_degenerate_counts(spark, counts):
    prior = BetaPrior.fit(make_df(spark, counts, "documents long, failures long"))
    assert 0 <= prior.mean <= 1 and 2 <= prior.strength <= 1001


def test_parses_host_from_url(spark):
    urls = make_df(
        spark,
        [("https://WWW.Example.com:8/a?b",), ("not a url",), (None,)],
        "url string",
    )
    assert [row[0] for row in urls.select(url_host("url")).collect()] == [
        "example.com",
        None,
        None,
    ]


def test_empty_input_produces_no_rows(spark):
    assert evaluate_documents(documents(spark, []), col("source")).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with written_plans() as plans:
        actual = queries.host_rule_verdicts(spark, sample_dir)
    assert_native(*plans, get_executed_plan(actual))
    expected = run_sql(sample_dir, queries.get_reference_sql("rule_counts"))
    assert_same_rows(actual.select(expected.column_names), expected)
    assert actual.where("kept AND base_failed").count() == 0
