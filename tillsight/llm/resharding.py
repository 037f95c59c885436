"""Rebalance a corpus of Parquet files into shards of given sizes with minimal data movement.

A minimum-cost flow from the source shard sizes to the target capacities determines how many bytes
to transfer between shards. Each source shard's blocks are sorted by hash and split into ranges of
those sizes. Only files that lose a block are rewritten, directly from the scan: no text is
shuffled, and no file is deleted.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillsight.functions.expressions import aliased_exprs
from tillsight.functions.frames import create_small_df
from tillsight.llm.documents import join_annotations
from tillsight.llm.flow import Arc, find_min_cost_paths
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import running_totals
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store

# A document's size is its text length in UTF-8 bytes, plus one byte for a separator.
ROW_SIZE_EXPR = "coalesce(bigint(octet_length(text)), 0) + 1"
_POSITION = (
    "struct(xxhash64(text) AS texts, shiftrightunsigned(xxhash64(doc_id), 1) AS part)"
)


@dataclass(frozen=True)
class Shards:
    """A manifest of Parquet files with a common ``schema``, mapping each file URI to its shard."""

    schema: StructType
    files: Mapping[str, int]

    @classmethod
    def of_files(cls, df: DataFrame) -> "Shards":
        """Create one shard per input file of a DataFrame read from Parquet."""
        return cls(
            df.schema,
            {file: shard for shard, file in enumerate(sorted(df.inputFiles()))},
        )

    @classmethod
    def load(cls, store: Store) -> "Shards":
        """Load the manifest that the latest ``reshard`` wrote to the store."""
        manifest = store.notes["shards"]
        return cls(
            StructType.fromJson(json.loads(manifest["schema"])), manifest["files"]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows and add their ``shard`` column."""
        file_shards = create_small_df(
            spark, self.files.items(), "key string, shard int"
        )
        return join_annotations(
            self.scan(spark, self.files),
            "input_file_name()",
            file_shards,
            shard="shard",
        )

    def scan(self, spark: SparkSession, files: Sequence[str]) -> DataFrame:
        """Read the given files."""
        return spark.read.schema(self.schema).parquet(*map(unquote, files))


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[float],
    zones: Mapping[int, str] | None = None,
    cross_zone_cost: int = 4,
) -> dict[tuple[int, int], int]:
    """Return the bytes to transfer per (source, target) shard pair, including those left in place.

    Target shards are numbered from 0 and filled in proportion to ``capacities``. A byte costs 0 to
    keep and 1 to move, plus ``cross_zone_cost`` if the two shards are in different ``zones``.
    """
    if min(capacities, default=0) < 0 or not sum(capacities):
        raise ValueError(
            "Capacities must not be negative, and at least one must be positive"
        )
    total_bytes = sum(sizes.values())
    zones = zones or {}
    bounds = list(accumulate(map(Fraction, capacities), initial=0))
    arcs = []
    for shard, size in sorted(sizes.items()):
        arcs.append(Arc("source", ("old", shard), size))
        arcs.append(Arc(("old", shard), ("new", shard), size))
        arcs.append(Arc(("old", shard), ("zone", zones.get(shard)), size, cost=1))
    for shard, (low, high) in enumerate(
        pairwise(total_bytes * bound // bounds[-1] for bound in bounds)
    ):
        arcs.append(Arc(("zone", zones.get(shard)), ("new", shard), high - low))
        arcs.append(Arc(("new", shard), "sink", high - low))
    for zone in dict.fromkeys([None, *zones.values()]):
        arcs.append(
            Arc(("zone", zone), "backbone", total_bytes, cost=max(cross_zone_cost, 1))
        )
        arcs.append(Arc("backbone", ("zone", zone), total_bytes))
    transfers = Counter()
    for path, n_bytes in find_min_cost_paths(arcs, "source", "sink"):
        transfers[path[1][1], path[-2][1]] += n_bytes
    return dict(transfers)


def reshard(
    store: Store,
    source: Shards,
    capacities: Sequence[float],
    zones: Mapping[int, str] | None = None,
) -> Shards:
    """Execute the plan from ``plan_transfers`` and write the new files and manifest to ``store``.

    Rows move in blocks. A block holds a source shard's rows with identical text, and is split by
    document if its total size exceeds that of the corpus's largest document. Each split point is
    within half a block of the plan. Null and empty texts have size 1, duplicate rows stay together,
    and shards may be empty. All columns are preserved, except that an existing ``shard`` column is
    overwritten. The new manifest is committed only after all its files are written.
    """
    spark = store.spark
    file_shards = create_small_df(spark, source.files.items(), "file string, old int")
    row_metadata = source.scan(spark, source.files).selectExpr(
        "input_file_name() AS file",
        f"{_POSITION} AS position",
        f"{ROW_SIZE_EXPR} AS size",
    )
    row_metadata = materialize(lookup(row_metadata, file_shards, ["file"]))
    shard_stats = (
        row_metadata.groupBy("old")
        .agg(*aliased_exprs(size="sum(size)", largest="max(size)"))
        .collect()
    )
    transfers = plan_transfers(
        {shard.old: shard.size for shard in shard_stats}, capacities, zones
    )
    routes = _build_routing_table(
        row_metadata,
        transfers,
        max((shard.largest for shard in shard_stats), default=0),
    )

    rows_to_move = lookup(row_metadata, routes, ["old"]).filter(
        f"{_target_shard_expr('routes', 'position')} <> old"
    )
    affected_files = {
        row.file for row in rows_to_move.select("file").distinct().collect()
    }
    files = {
        file: shard
        for file, shard in source.files.items()
        if file not in affected_files
    }
    if affected_files:
        routes_by_file = materialize(
            lookup(file_shards, routes, ["old"]).selectExpr("file AS key", "routes")
        )
        rows_to_rewrite = join_annotations(
            source.scan(spark, affected_files),
            "input_file_name()",
            routes_by_file,
            shard="routes",
        )
        rows_to_rewrite = rows_to_rewrite.withColumn(
            "shard", expr(_target_shard_expr("shard", _POSITION))
        )
        output_path = store.folder / store.new_folder("shards")
        rows_to_rewrite.write.partitionBy("shard").parquet(output_path)
        for file in (
            spark.read.schema(rows_to_rewrite.schema).parquet(output_path).inputFiles()
        ):
            files[file] = int(file.rsplit("/", 2)[1].removeprefix("shard="))
    with store.transaction():
        store.notes["shards"] = {"schema": source.schema.json(), "files": files}
    return Shards(source.schema, files)


def _build_routing_table(
    row_metadata: DataFrame, transfers: Mapping[tuple[int, int], int], max_row_size: int
) -> DataFrame:
    """For each ``old`` shard, return the start position and target shard of each block range."""
    group_sizes = row_metadata.groupBy("old", "position.texts").agg(
        *aliased_exprs(together="sum(size)")
    )
    oversized_groups = materialize(group_sizes.filter(f"together > {max_row_size}"))
    blocks = (
        lookup(
            row_metadata.select("old", "position.*", "size"),
            oversized_groups,
            ["old", "texts"],
            "left",
        )
        .groupBy(
            "old",
            *aliased_exprs(
                block="struct(texts, IF(together IS NULL, 0, part) AS part)"
            ),
        )
        .agg(*aliased_exprs(size="sum(size)"))
    )
    offsets, byte_ranges = Counter(), []
    for (source, target), n_bytes in sorted(transfers.items()):
        byte_ranges.append((source, target, offsets[source], offsets[source] + n_bytes))
        offsets[source] += n_bytes
    byte_ranges = create_small_df(
        row_metadata.sparkSession, byte_ranges, "old int, new int, low long, high long"
    )
    return materialize(
        lookup(
            running_totals(blocks, "block", ["old"], bytes="size"), byte_ranges, ["old"]
        )
        .filter(
            "running_bytes - size DIV 2 > low AND running_bytes - size DIV 2 <= high"
        )
        .groupBy("old", "new")
        .agg(*aliased_exprs(first="min(block)"))
        .groupBy("old")
        .agg(*aliased_exprs(routes="sort_array(collect_list(struct(first, new)))"))
    )


def _target_shard_expr(routes_expr: str, position_expr: str) -> str:
    preceding_routes = f"filter({routes_expr}, route -> route.first <= place)"
    return f"transform(array({position_expr}), place -> element_at({preceding_routes}, -1).new)[0]"
