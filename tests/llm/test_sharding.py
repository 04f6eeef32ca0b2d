"""Tests for shard balancing, slot assignment and row ordering."""

import zlib
from collections import defaultdict

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, desc, lit, when

from followthrough.llm import queries, sharding
from followthrough.llm.sharding import (
    assign_shards,
    content_key,
    stored_order_key,
    stored_size,
    write_shards,
)
from followthrough.llm.tables import read_table
from tests.llm.made_up import documents, make_edge_case_documents, random_text
from tests.support import assert_same_rows, index_by_key, collect_dicts


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def assert_balanced(sizes, num_shards):
    assert sizes == pytest.approx([sum(sizes) / num_shards] * num_shards, rel=0.04)


def test_splits_skewed_key_and_colocates_small_groups(spark):
    texts = [random_text(0, 10)] * 4000 + [
        random_text(index // 4 + 1, 3 + index // 4 % 15) for index in range(8000)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    rows = collect_dicts(assign_shards(docs_df, 5, content_key(), stored_size("text")))
    assert_balanced(
        [
            sum(len(row["text"]) + 1 for row in shard)
            for shard in group_by_shard(rows).values()
        ],
        5,
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert [
        text for text, shards in shards_by_text.items() if len(shards) > 1
    ] == texts[:1]
    assert_same_rows(
        assign_shards(docs_df.repartition(7), 5, content_key(), stored_size("text")),
        rows,
    )


def test_ranges_stay_within_skew_limit_when_undersampled(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGES_PER_SHARD", 16)
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1e-9)
    ranges = sharding._find_ranges(
        spark.range(1024).selectExpr("id AS key", "1L AS size"), shards=2
    )
    assert (
        ranges.sizes.sum() == 1024
        and ranges.sizes.max() <= sharding.SKEW_FACTOR * 1024 / 32
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(strained_spark):
    docs_df = documents(strained_spark, make_edge_case_documents())
    sharded_df = assign_shards(
        docs_df, 3, when(col("text").isNotNull(), content_key()), col("n_chars")
    )
    assert set(group_by_shard(collect_dicts(sharded_df))) <= {0, 1, 2}
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))


def test_written_shards_preserve_stored_order(spark, tmp_path):
    partitioned_df = (
        spark.range(3000).toDF("doc_id").repartitionByRange(5, desc("doc_id"))
    )
    partitioned_df.sortWithinPartitions(desc("doc_id")).write.parquet(
        f"{tmp_path}/sorted"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/sorted")
    write_shards(
        assign_shards(stored_df, 4, stored_order_key(stored_df), lit(1)),
        f"{tmp_path}/shards",
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len({file.parent for file in files}) == 4
    ids = [
        doc_id
        for file in files
        for doc_id in pyarrow.parquet.read_table(file)["doc_id"].to_pylist()
    ]
    assert ids == list(reversed(range(3000)))


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        assign_shards(
            docs_df, 8, stored_order_key(docs_df), stored_size("text")
        ).collect()
        == []
    )


def test_balanced_shards_query_balances_bytes_and_checksums_every_text(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    rows = index_by_key(queries.balanced_shards(spark, data_dir), "doc_id")
    assert_balanced(
        [
            sum(row["size"] for row in shard)
            for shard in group_by_shard(rows.values()).values()
        ],
        8,
    )
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in collect_dicts(read_table(spark, data_dir, "documents"))
    }
    digests = {doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows.items()}
    assert digests == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
