"""Named queries that run the corpus operators on the tables in a data folder. Each returns one row per document."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    asc_nulls_last,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
)

from followthrough.llm.curriculum import plan_mix
from followthrough.llm.decontamination import flag_contaminated
from followthrough.llm.host_rules import evaluate_documents
from followthrough.llm.jaccard import JaccardJoin
from followthrough.llm.language_id import LanguageIdentifier
from followthrough.llm.language_model import LanguageModel
from followthrough.llm.line_dedup import dedupe_lines
from followthrough.llm.quality import QualityClassifier
from followthrough.llm.sharding import assign_shards, content_key, stored_size
from followthrough.llm.tables import read_table
from followthrough.llm.text import coalesce_empty, word_count
from followthrough.operators.skew import with_global_row_number
from followthrough.sources.scratch import materialize

SHARDS = 8
QUALITY_THRESHOLD = 0.3
# Source weights at the start, middle and end of training: increasing, constant and decreasing, averaging 1, 2 and 3.
ROTATING_SCHEDULES = ([0.5, 1.0, 1.5], [2.0, 2.0, 2.0], [3.5, 3.0, 2.5])


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for a query. It covers only the columns that can be expressed in SQL."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the labels in `data_dir`, holding out one fifth of them."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(documents, labels.where(~in_fold(5, 0)))


def assign_rotating_schedules(documents: DataFrame) -> DataFrame:
    """Assign `ROTATING_SCHEDULES` to the sources round-robin, ordered by source name with nulls last."""
    sources = documents.select(
        col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    index = (col("nth") - 1) % len(ROTATING_SCHEDULES)
    numbered = with_global_row_number(
        materialize(sources), ["unnamed", "source"], "nth"
    )
    return numbered.select(
        "source",
        get(lit(list(ROTATING_SCHEDULES)), index.cast("int")).alias("schedule"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 90% Jaccard similarity over three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).components()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in a document with a lower id, and return line counts and the remaining text's digest."""
    deduped = dedupe_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size, with a verification checksum."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(coalesce_empty("text")).alias("text_crc32"),
        content_key().alias("key"),
    )
    sharded = assign_shards(
        materialize(records), SHARDS, col("key"), col("size"), ["doc_id", "text_crc32"]
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under recurrent and unigram models trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = LanguageModel.fit(documents.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(documents).select(columns)


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality rules' counts and results. Documents have no URL, so `source` is used as the host."""
    results = evaluate_documents(
        read_table(spark, data_dir, "documents"), col("source")
    )
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repetitive"])
    ).alias("base_failed")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id",
        *counts,
        base_failed,
        "kept",
        failed_rules,
        "host",
        "host_rate",
        "host_blocked",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model trained on three quarters of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = (
        LanguageIdentifier.fit(documents.where(~held_out)).predict("text").alias("best")
    )
    predicted = documents.select("doc_id", held_out.alias("held_out"), prediction)
    return predicted.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each document is sampled in a corpus-sized curriculum, ordered by first `position`."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(doc_sizes, assign_rotating_schedules(doc_sizes), col("size"))
    epochs = size("positions")
    usage = [
        (epochs * col("size")).alias("taken"),
        epochs.alias("epochs"),
        get("positions", 0).alias("position"),
    ]
    mix = plan.select("doc_id", "size", "source_size", "target", *usage, "source")
    return mix.orderBy(asc_nulls_last("position"), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's probability of being labelled good and its predicted label at `QUALITY_THRESHOLD`."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_quality_classifier(documents, data_dir).score("text")
    scored = documents.select(
        "doc_id", in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item and report the similarity of the best match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
