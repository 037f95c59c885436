"""Find candidate duplicates by shuffling row hashes instead of full rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tillsight.functions.expressions import comma_separated
from tillsight.functions.frames import union_by_name
from tillsight.operators.joins import broadcast_limit
from tillsight.operators.screens import Screen
from tillsight.session import max_rows_per_task, num_tasks_for_rows
from tillsight.storage.scratch import materialize

# Sample size per task for detecting hot keys. All rows are counted afterwards.
_SAMPLES_PER_TASK = 100
_FREQUENT_COLUMN = "_frequent"


def split_off_singles(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``df`` into rows known to have unique ``keys`` (unshuffled) and candidate duplicates.

    Duplicates always end up among the candidates, which the caller passes to ``group_copies``, so a
    hash collision only adds work. No split is made if all rows fit in one task, or if broadcasts
    are disabled. In the latter case the rows are still repartitioned into tasks of bounded size.
    """
    spark = df.sparkSession
    limit = broadcast_limit(df)
    if (row_count := df.count()) <= max_rows_per_task(spark):
        return None, df

    num_tasks = num_tasks_for_rows(spark, row_count)
    row_hash = f"xxhash64({comma_separated(keys)})"
    hashes = df.selectExpr(f"{row_hash} AS hash")
    # A hash that would fill a tenth of a task is a known duplicate and need not be shuffled.
    sample = hashes.sample(min(num_tasks * _SAMPLES_PER_TASK / row_count, 1.0), seed=0)
    hot_hashes = materialize(_find_frequent_hashes(sample, _SAMPLES_PER_TASK // 10))
    unique_rows, candidates = None, df
    if limit >= 0:
        # Shuffle first: map-side aggregation would hold a whole file split and combine few rows.
        rare_hashes = hashes.join(
            broadcast(hot_hashes), "hash", "left_anti"
        ).repartition(num_tasks, "hash")
        duplicate_hashes = materialize(
            union_by_name(hot_hashes, _find_frequent_hashes(rare_hashes, 2))
        )
        unique_rows, candidates = Screen.of(duplicate_hashes, "hash", limit).split(
            df, row_hash
        )

    # Handle the full rows the same way: a few duplicate hashes can account for most of them.
    if hot_hashes.isEmpty():
        return unique_rows, candidates.repartition(num_tasks, *keys)
    is_hot = expr(row_hash) == hot_hashes["hash"]
    repartitioned = candidates.join(
        broadcast(hot_hashes), is_hot, "left_anti"
    ).repartition(num_tasks, *keys)
    hot_rows = df.join(broadcast(hot_hashes), is_hot, "left_semi")
    return unique_rows, union_by_name(
        repartitioned.withColumn(_FREQUENT_COLUMN, lit(False)),
        hot_rows.withColumn(_FREQUENT_COLUMN, lit(True)),
    )


def group_copies(
    candidates: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key ``aggregate`` to the candidate duplicates from ``split_off_singles``.

    Hot keys are few and are combined map-side, so that no task receives all their duplicates. The
    remaining rows are already in partitions of bounded size and are aggregated there.
    """
    if _FREQUENT_COLUMN not in candidates.columns:
        return aggregate(candidates)
    subsets = candidates.filter(f"NOT {_FREQUENT_COLUMN}"), candidates.filter(
        _FREQUENT_COLUMN
    )
    return union_by_name(
        *(aggregate(subset.drop(_FREQUENT_COLUMN)) for subset in subsets)
    )


def _find_frequent_hashes(hashes: DataFrame, min_count: int) -> DataFrame:
    return hashes.groupBy("hash").count().filter(f"count >= {min_count}").select("hash")
