"""Tests for the result store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import physical_plan, collect_sorted_rows
from tillsight.functions.frames import create_small_df
from tillsight.session import run_concurrently
from tillsight.storage import scratch
from tillsight.storage import store as store_module


@pytest.fixture
def amounts(spark):
    return lambda *rows: create_small_df(spark, rows, "month string, amount bigint")


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_replace_drops_stale_partitions(store, amounts):
    store.replace("t", amounts(("jan", 1), ("feb", 2)), partition_by=["month"])
    store.replace("t", amounts(("feb", 3)), partition_by=["month"])
    assert collect_sorted_rows(store.reopened().read("t")) == [("feb", 3)]


def test_reader_keeps_snapshot_when_table_is_replaced(store, amounts):
    snapshot = store.replace("t", amounts(("jan", 1)))
    store.replace("t", snapshot.selectExpr("month", "amount + 1 AS amount"))
    assert collect_sorted_rows(snapshot) == [("jan", 1)]
    assert collect_sorted_rows(store.read("t")) == [("jan", 2)]


def test_failed_transaction_rolls_back(store, amounts):
    store.replace("a", amounts(("jan", 1)))
    with pytest.raises(KeyboardInterrupt), store.transaction():
        store.append("a", amounts(("feb", 2)))
        store.replace("b", amounts(("feb", 2)))
        store.notes["done"] = True
        raise KeyboardInterrupt
    for instance in (store, store.reopened()):
        assert (list(instance), instance.notes) == (["a"], {})
        assert collect_sorted_rows(instance.read("a")) == [("jan", 1)]


def test_replace_where_overwrites_only_matching_partition(store, amounts):
    store.replace(
        "t", amounts(("jan", 1), ("feb", 2), (None, 3)), partition_by=["month"]
    )
    (initial_path,) = store.paths("t")
    for amount in (5, 6):
        store.replace_where("t", amounts(("feb", amount)), "month = 'feb'")
    assert collect_sorted_rows(store.reopened().read("t")) == [
        (None, 3),
        ("feb", 6),
        ("jan", 1),
    ]
    assert initial_path in store.paths("t")


def test_totals_accumulate_by_key_and_are_compacted(store, amounts, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    store.accumulate("t", amounts(("jan", 1), ("jan", 1), ("feb", 7)), ["month"])
    for _ in range(4):
        store.accumulate("t", amounts(("jan", 10), (None, 1)), ["month"])
    assert collect_sorted_rows(store.reopened().read("t")) == [
        (None, 4),
        ("feb", 7),
        ("jan", 42),
    ]
    assert len(store.paths("t")) <= 3
    assert store.reopened().version == 5


def test_read_after_small_upsert_does_not_shuffle_initial_load(spark, store):
    store.replace("t", spark.range(50_000).selectExpr("id", "0 AS amount"))
    store.upsert("t", spark.range(2).selectExpr("id", "1 AS amount"), ["id"])
    df = store.read("t")
    initial_load_plan = physical_plan(df).split("\n\n")[0].split("Aggregate")[0]
    assert "BroadcastHashJoin LeftAnti" in initial_load_plan
    assert "- Exchange" not in initial_load_plan
    assert tuple(df.selectExpr("count(*)", "sum(amount)").first()) == (50_000, 2)


def test_folder_can_only_be_deleted_by_the_run_that_wrote_it(store, amounts):
    for amount in (1, 2):
        store.replace("t", amounts(("jan", amount)))
    (superseded,) = store.superseded("t")
    assert (
        not store.reopened().folder.release(superseded) and superseded in store.folder
    )
    assert store.folder.release(superseded) and not store.superseded("t")


def test_appends_are_compacted_without_rewriting_initial_load(
    store, amounts, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store.replace("t", amounts(("jan", 0)))
    initial_paths = store.paths("t")
    for amount in range(1, 5):
        assert collect_sorted_rows(store.append("t", amounts(("jan", amount)))) == [
            ("jan", amount)
        ]
    assert collect_sorted_rows(store.reopened().read("t")) == [
        ("jan", amount) for amount in range(5)
    ]
    assert store.paths("t")[:-1] == initial_paths


def test_concurrent_writer_is_rejected(store, amounts):
    concurrent_writer = store.reopened()
    store.replace("t", amounts(("jan", 1)))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace("t", amounts(("jan", 2)))
    assert collect_sorted_rows(store.reopened().read("t")) == [("jan", 1)]


def test_reading_missing_table_raises(store):
    with pytest.raises(LookupError, match="missing"):
        store.read("missing")


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        scoped_file = local(scoped_df.inputFiles()[0])
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
