"""Tests for planning shard transfers with minimum-cost flow and applying them to files."""

import random
import zlib
from collections import Counter
from itertools import permutations

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm import jobs
from tillsight.llm.flow import Arc, find_min_cost_paths
from tillsight.llm.resharding import Shards, plan_transfers, reshard


def make_shards(spark, base_dir, *shard_dfs) -> Shards:
    paths = [f"{base_dir}/old shard {shard_id}" for shard_id in range(len(shard_dfs))]
    for df, path in zip(shard_dfs, paths):
        df.coalesce(1).write.parquet(path)
    return Shards.of_files(spark.read.parquet(*paths))


@pytest.mark.parametrize("seed", range(20))
def test_flow_finds_min_cost_assignment(seed):
    rng = random.Random(seed)
    costs = {(a, b): rng.randrange(20) for a in range(5) for b in range(5, 10)}
    arcs = [Arc(a, b, 1, cost) for (a, b), cost in costs.items()]
    arcs += [Arc("in", n, 1) for n in range(5)] + [
        Arc(n, "out", 1) for n in range(5, 10)
    ]
    path_costs = [
        costs[tuple(path[1:3])] for path, _ in find_min_cost_paths(arcs, "in", "out")
    ]
    min_cost = min(
        sum(map(costs.get, enumerate(assignment)))
        for assignment in permutations(range(5, 10))
    )
    assert (len(path_costs), sum(path_costs)) == (5, min_cost)


@pytest.mark.parametrize("old_count", [1, 5, 9, 3000])
def test_transfers_only_data_above_target_size(old_count):
    rng = random.Random(old_count)
    sizes = {shard: 10 * rng.randrange(1000) for shard in range(old_count)}
    capacities = [1, 0, 4, 2, 3]
    target_sizes = Counter(
        {
            n: capacity * sum(sizes.values()) // 10
            for n, capacity in enumerate(capacities)
        }
    )
    transfers = plan_transfers(sizes, capacities)
    sent = Counter()
    received = Counter()
    for (source, target), amount in transfers.items():
        sent[source] += amount
        received[target] += amount
    assert (sent, received) == (Counter(sizes), target_sizes)
    moved = sum(
        amount for (source, target), amount in transfers.items() if source != target
    )
    assert moved == (Counter(sizes) - target_sizes).total()


def test_minimizes_cross_zone_transfers():
    zones = {0: "east", 1: "west", 2: "west", 3: "east"}
    transfers = plan_transfers({0: 25, 1: 15}, [1] * 4, zones)
    assert transfers == {(0, 0): 10, (0, 3): 10, (0, 2): 5, (1, 1): 10, (1, 2): 5}
    with pytest.raises(ValueError, match="Capacities"):
        plan_transfers({0: 1}, [0])


def test_rewrites_only_files_with_outgoing_blocks(spark, store, tmp_path):
    id_ranges = [range(0, 70), range(70, 90), range(90, 120)]
    shard_dfs = [
        texts(spark, [(n, f"{n:09d}") for n in id_range]) for id_range in id_ranges
    ]
    old_shards = make_shards(spark, tmp_path, *shard_dfs)
    new_shards = reshard(store, old_shards, [1] * 4)
    assert sorted(
        old_shards.files[file]
        for file in old_shards.files.keys() & new_shards.files.keys()
    ) == [1, 2]
    before, after = (
        dict(collect_sorted_rows(shards.read(spark), "doc_id", "shard"))
        for shards in (old_shards, new_shards)
    )
    assert Counter(after.values()) == {0: 30, 1: 30, 2: 30, 3: 30}
    assert sum(before[n] != after[n] for n in before) == 40
    assert reshard(store, Shards.load(store.reopened()), [1] * 4) == new_shards


def test_splits_hot_key_and_preserves_edge_case_rows(spark, store, tmp_path):
    rows = make_edge_case_rows() + [(100 + n, prose(1, 3000)) for n in range(200)]
    old_shards = make_shards(
        spark, tmp_path, with_conflicting_columns(texts(spark, rows), "shard")
    )
    resharded = reshard(store, old_shards, [1] * 4).read(spark)
    actual = collect_sorted_rows(resharded, "doc_id", "text", "shard")
    assert Counter(row[:2] for row in actual) == Counter(rows)
    shard_sizes = [
        sum(len(text or "") for _, text, shard in actual if shard == n)
        for n in range(4)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= len(prose(5, 60_000))
    assert_conflicting_columns_preserved(resharded)


def test_balanced_shards(spark, medium_dir):
    assignments = (
        jobs.balanced_shards(spark, medium_dir).toPandas().sort_values("doc_id")
    )
    documents = collect_sorted_rows(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assert list(
        zip(assignments.doc_id, assignments["size"], assignments.text_crc32)
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_balanced_shards_handles_empty_input(spark, tmp_path):
    texts(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.balanced_shards(spark, str(tmp_path)).isEmpty()
