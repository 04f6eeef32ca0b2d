"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage reads the previous stage's output back from Parquet, so losing an executor recomputes at most one stage.
All stages except the last preserve their input columns, including any extra ones. See each operator's docstring
for how it handles null and empty texts, null ids, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from followthrough.llm.curriculum import plan_mix, build_training_order
from followthrough.llm.dataflow import Materializer, settle, workspace
from followthrough.llm.decontamination import drop_contaminated
from followthrough.llm.jaccard import JaccardJoin
from followthrough.llm.queries import (
    QUALITY_THRESHOLD,
    SHARDS,
    fit_quality_classifier,
    assign_rotating_schedules,
)
from followthrough.llm.sharding import assign_shards, stored_order_key, stored_size
from followthrough.llm.tables import read_table
from followthrough.llm.text import word_count


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality classifier score. Null text is scored as empty; without labels, all rows are kept."""
    return docs.where(
        fit_quality_classifier(docs, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster. Texts with no words are always kept."""
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, sampled or repeated per the curriculum. Texts with no words are excluded."""
    packed_docs = docs.select("doc_id", "source", struct("*").alias("document"))
    mix_plan = plan_mix(
        packed_docs,
        assign_rotating_schedules(docs),
        word_count("document.text"),
        [xxhash64("document.text")],
    )
    return build_training_order(mix_plan).select("document.*")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Shards are balanced by byte size and preserve the stored training order."""
    return assign_shards(docs, SHARDS, stored_order_key(docs), stored_size("text"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    return _run_stages(spark, sf_dir, len(STAGES), settle)


def _run_stages(
    spark: SparkSession, sf_dir: str, count: int, keep: Materializer
) -> DataFrame:
    """Run the first `count` stages, cleaning up each intermediate output once the next is materialized."""
    if not count:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[count - 1]
    with workspace(spark) as materialize_input:
        return keep(
            stage(
                spark, _run_stages(spark, sf_dir, count - 1, materialize_input), sf_dir
            )
        )
