"""Tests for atomic release publishing and shared scratch directory resolution."""

from types import SimpleNamespace

import pytest

from followthrough.sources import store as store_module
from followthrough.sources.scratch import materialize, shared_folder
from followthrough.sources.store import Store


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_run_preserves_previous_release(spark, store):
    with store.release() as draft:
        draft.replace("a", spark.range(2))
        draft.notes["run"] = 1
    with pytest.raises(ZeroDivisionError), store.release() as draft:
        draft.replace("a", spark.range(5))
        draft.replace("b", spark.range(5))
        draft.notes["run"] = 1 / 0
    for reader in (store, Store(spark, store.root)):
        assert (
            collect_sorted_ids(reader.read("a")),
            "b" in reader.current,
            reader.current.notes,
        ) == ([0, 1], False, {"run": 1})
    assert len(store.superseded_folders()) == 1


def test_replace_accepts_dataframe_derived_from_same_table(spark, store):
    with store.release() as draft:
        original_df = draft.replace("a", spark.range(3))
    with store.release() as draft:
        draft.replace("a", draft.read("a").selectExpr("id + 10 AS id"))
    assert (collect_sorted_ids(original_df), collect_sorted_ids(store.read("a"))) == (
        [0, 1, 2],
        [10, 11, 12],
    )


def test_small_appends_are_compacted_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_FOLDER", 3)
    for row_id in range(7):
        with store.release() as draft:
            assert collect_sorted_ids(
                draft.append("a", spark.range(row_id, row_id + 1))
            ) == [row_id]
    reopened = Store(spark, store.root)
    assert (
        collect_sorted_ids(reopened.read("a")),
        len(reopened.current.folders("a")),
    ) == (list(range(7)), 3)


def test_append_with_condense_periodically_rewrites_full_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "APPENDS_PER_FOLDER", 1)
    monkeypatch.setattr(store_module, "MERGES_PER_SNAPSHOT", 2)
    for _ in range(4):
        with store.release() as draft:
            draft.append("a", spark.range(1), condense=lambda df: df.distinct())
    assert collect_sorted_ids(store.read("a")) == [0, 0]


def test_read_since_returns_rows_appended_after_release(spark, store):
    for row_id in range(3):
        with store.release() as draft:
            draft.append("a", spark.range(row_id, row_id + 1))
    assert [
        collect_sorted_ids(store.current.read_since("a", release_number))
        for release_number in (1, 3)
    ] == [[1, 2], []]


def test_second_concurrent_writer_fails_to_publish(spark, store):
    concurrent_store = Store(spark, store.root)
    with store.release() as draft:
        draft.replace("a", spark.range(1))
    with pytest.raises(FileExistsError), concurrent_store.release() as draft:
        draft.replace("a", spark.range(2))
    assert collect_sorted_ids(Store(spark, store.root).read("a")) == [0]


def test_catalog_views_are_visible_to_other_sessions(spark, store, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sales LOCATION '{tmp_path}/sales'")
    with store.release() as draft:
        draft.append("a", spark.range(2))
        draft.append("a", spark.range(1))
    store.current.register_views("a", database="sales")
    assert collect_sorted_ids(spark.newSession().table("sales.a")) == [0, 0, 1]


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert collect_sorted_ids(df) == [0, 1, 2]
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_shared_folder_is_initialized_once_in_local_mode():
    # Stub a local session with no checkpoint directory configured.
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_folder(session) == shared_folder(session) == checkpoint_dirs[1]
