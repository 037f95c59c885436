"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several downstream steps are written there rather than cached, so that executor
loss never forces recomputation from the raw lines.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import is_local
from tillsight.storage.files import TemporaryFolder

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in scratch space."""
    return (_scoped_folder.get() or _get_application_folder(spark)) / uuid.uuid4().hex


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and read it back.

    Unlike with a checkpoint, downstream steps get column pruning and accurate size statistics for
    join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Long-running applications use this so that scratch space does not grow with every trigger.
    """
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, checkpoint_dir)
        return _application_folders[key]
