"""Shared streaming job infrastructure: exactly-once store updates and feed replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.expressions import comma_separated
from tillsight.operators.incremental import batch_digests, find_changed_batches
from tillsight.operators.joins import lookup
from tillsight.schema import DATA_TYPES
from tillsight.session import SHUFFLE_PARTITIONS, settings_lock, target_parallelism
from tillsight.sources.tables import split_into_deliveries
from tillsight.storage.scratch import materialize, scratch_scope
from tillsight.storage.store import Store

FEED_TYPES = {
    "row_seq": "bigint",
    "batch_no": "int",
    "arrived_at": "timestamp_ntz",
    **DATA_TYPES,
    "price": "double",
}

# Input size limit per trigger. A larger backlog is split across multiple micro-batches.
TRIGGER_BYTES = 64 * 2**30

_LAST_TRIGGER_KEY = "last_trigger"
# State grows with the number of distinct lines, so use RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Base class for streaming jobs that incrementally update a store's tables.

    Each micro-batch's writes are committed together with its batch ID. On restart, Spark retries
    the in-flight micro-batch and the ID shows whether it was already committed, which gives
    exactly-once semantics. Each job requires its own store.
    """

    def __init__(self, store: Store):
        self.store = store.reserved_for(type(self).__name__)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into a stream of changes to apply to the store."""

    @abstractmethod
    def apply(self, changes: DataFrame) -> None:
        """Write one micro-batch of changes to the store.

        In a stateful query, evaluating ``changes`` updates the state, so it must be fully
        evaluated exactly once. Call ``materialize`` first if it is used more than once.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_state_store_defaults(stream.sparkSession):
            return (
                self.changes(stream)
                .writeStream.outputMode("update")
                .option("checkpointLocation", self.store.folder / "_checkpoint")
                .foreachBatch(self._run_trigger)
                .trigger(**trigger)
                .start()
            )

    def _run_trigger(self, changes: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.notes.get(_LAST_TRIGGER_KEY, -1):
            # Already committed, but the batch must still be evaluated to update streaming state.
            changes.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.store.spark), self.store.transaction():
            self.apply(changes)
            self.store.notes[_LAST_TRIGGER_KEY] = batch_id


def read_feed(
    spark: SparkSession, path: str, trigger_bytes: int = TRIGGER_BYTES
) -> DataFrame:
    """Stream invoice lines from the Parquet files under ``path``."""
    schema = comma_separated(
        f"{column} {dtype}" for column, dtype in FEED_TYPES.items()
    )
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", trigger_bytes)
    return reader.parquet(path)


def read_csv_files(
    spark: SparkSession, path: str, trigger_bytes: int = TRIGGER_BYTES
) -> DataFrame:
    """Stream raw text lines from the files under ``path``. A file never spans micro-batches."""
    lines = spark.readStream.option("maxBytesPerTrigger", trigger_bytes).text(path)
    return lines.select("value", "_metadata")


def replay_feed(feed: DataFrame, job: StreamingJob, runs: int = 3) -> DataFrame:
    """Replay a stored feed through a job in delivery order and return the job's result.

    Batches are written to the landing directory in order, split across ``runs`` runs. The job
    stops after each run and resumes from its checkpoint, as it would under a scheduler. Subsequent
    replays write only the rows missing from the landing directory, regardless of their batch.
    """
    spark, folder = job.store.spark, job.store.folder
    casts = (
        f"CAST({column} AS {dtype}) AS {column}" for column, dtype in FEED_TYPES.items()
    )
    feed = feed.selectExpr(*casts)
    num_landed = len(folder.names("_landing/*"))
    with scratch_scope(spark):
        if num_landed:
            feed = _find_pending_rows(
                feed, spark.read.schema(feed.schema).parquet(folder / "_landing/*")
            )
        # Write an empty delivery if there are no new rows, so a stopped or new job still catches up.
        for index, delivery in enumerate(
            split_into_deliveries(feed, runs).values() or [feed], num_landed
        ):
            staging_dir = folder.claim("_drafts/")
            delivery.write.parquet(folder / staging_dir)
            folder.rename(staging_dir, f"_landing/{index:06d}")
            job.start(read_feed(spark, folder / "_landing/*")).awaitTermination()
    return job.result()


def _find_pending_rows(feed: DataFrame, landed: DataFrame) -> DataFrame:
    """Return feed rows not yet landed, preserving duplicates. Only changed batches are compared."""
    changed_batches = find_changed_batches(feed, batch_digests(landed)).select(
        "batch_no"
    )
    incoming, existing = (
        lookup(df, changed_batches, ["batch_no"], "left_semi") for df in (feed, landed)
    )
    return materialize(incoming.exceptAll(existing))


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults to any unset session configs.

    A streaming query copies the session config on start, so it can be restored right afterwards.
    """
    with settings_lock:
        defaults = _STATE_SETTINGS | {
            SHUFFLE_PARTITIONS: str(target_parallelism(spark))
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
