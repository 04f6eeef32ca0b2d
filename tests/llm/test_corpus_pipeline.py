"""End-to-end pipeline tests on a corpus with injected low-quality documents, duplicates and benchmark leaks."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet

import corpus_pipeline
from followthrough.llm.tables import SCHEMAS
from tests.llm.made_up import (
    documents,
    replace_words,
    make_edge_case_documents,
    random_text,
)
from tests.support import make_arrow_table, collect_dicts


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pyarrow.parquet.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_item = random_text(700, 30)
    clean = [(n, random_text(n, 150 + n), "en", "abc"[n % 3]) for n in range(90)]
    low_quality = [
        (n, random_text(n, 100).replace(" ", "## ")) for n in range(100, 130)
    ]
    duplicates = [(200, clean[1][1]), (201, replace_words(clean[2][1], {9})), clean[3]]
    contaminated = (300, f"{random_text(300, 160)} {benchmark_item}")
    labels = [(row[0], int(row[0] < 100), 0) for row in clean + low_quality]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_item)])

    docs = documents(spark, [*clean, *low_quality, *duplicates, contaminated])
    ids_by_stage = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(
            pyarrow.parquet.read_table(tmp_path / name)["doc_id"].to_pylist()
        )

    filtered, deduplicated, decontaminated, mixed, _ = ids_by_stage
    assert sorted(filtered) == sorted([*range(90), 3, 200, 201, 300])
    assert sorted(deduplicated) == [*range(90), 300]
    assert sorted(decontaminated) == list(range(90))
    source_counts = Counter(doc_id % 3 for doc_id in mixed)
    assert all(
        abs(source_counts[source] - 15 * (source + 1)) <= 2 for source in range(3)
    )
    sharded = sorted(collect_dicts(docs), key=lambda row: (row["shard"], row["slot"]))
    assert [row["doc_id"] for row in sharded] == mixed
    assert {row["shard"] for row in sharded} == set(range(8))


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, random_text(9010, 80))])
    docs = documents(spark, make_edge_case_documents())
    results = (stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES)
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(result.toArrow()["doc_id"].to_pylist()) for result in results
    )
    input_counts = Counter(row[0] for row in make_edge_case_documents())
    assert filtered == sharded == input_counts
    assert (deduplicated, decontaminated) == (
        input_counts - Counter([9008]),
        input_counts - Counter([None]),
    )
    # The small source is upsampled 3x, which cuts the large source's target by ten words and drops its one-word document.
    assert mixed == {9005: 3, 9006: 1, 9007: 1, 9008: 3, None: 1}


def test_retains_only_input_and_latest_stage_output(spark, tmp_path, monkeypatch):
    input_paths, exists_by_stage = [], []

    def passthrough_stage(spark, docs, data_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass_on", passthrough_stage)] * 3)
    result = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, documents=[{"doc_id": 1, "text": random_text(1, 5)}]),
    )
    assert [row.doc_id for row in result.collect()] == [1]
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [path.exists() for path in input_paths] == [True, False, False]


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
