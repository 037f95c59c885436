"""Helpers for creating a Spark session and running independent actions concurrently."""

import contextvars
import functools
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASK_ROWS_SETTING = "spark.tillsight.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000
_COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"

# Serializes temporary session config overrides so that they are restored in the right order.
settings_lock = threading.RLock()

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The jobs share many stages; the default 100-entry cache would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    SHUFFLE_PARTITIONS: "8",
    # Allows a file of a few megabytes to be split across multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # The default manager spawns a shell process for every rename on the local filesystem.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs; omit ``master`` when using ``spark-submit``.

    The tuning only affects performance; the jobs return the same results in any session.
    """
    builder = SparkSession.builder.appName("tillsight").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to use all cores.

    Spark's default of 200 suits a cluster, so local mode uses the config only if explicitly set.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return num_cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), num_cores)


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def num_tasks_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a task count for ``rows`` that uses all cores and respects the per-task row limit."""
    return max(target_parallelism(spark), rows // max_rows_per_task(spark) + 1)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily set enough shuffle partitions for ``rows`` to fit the per-task row limit.

    Unlike ``repartition``, this allows map-side partial aggregation of skewed keys. It overrides
    and restores two session configs, so concurrent blocks are serialized by a lock.
    """
    if rows <= max_rows_per_task(spark):
        yield
        return
    num_tasks = max(
        spark.sparkContext.defaultParallelism, rows // max_rows_per_task(spark) + 1
    )
    # AQE coalesces partitions by compressed size, which is far smaller than their in-memory size.
    overrides = {SHUFFLE_PARTITIONS: str(num_tasks), _COALESCE_PARTITIONS: "false"}
    with settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in overrides}
        try:
            _configure(spark, overrides)
            yield
        finally:
            _configure(spark, previous_settings)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = []
        for action in actions:
            run_in_context = functools.partial(contextvars.copy_context().run, action)
            futures.append(
                pool.submit(inheritable_thread_target(spark)(run_in_context))
            )
        return [future.result() for future in futures]


def _configure(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
