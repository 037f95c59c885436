"""A job's output directory: named tables with atomic multi-table commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed run leaves
nothing to read. Here each write goes to a new directory, ``<store>/<table>/<write>/``, and a small
versioned manifest, written last, lists the directories that make up each table. Readers use the
latest manifest. Nothing is modified in place, and directories from earlier runs are never deleted.

A store supports only one writer at a time.
"""

import dataclasses
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tillsight.functions.frames import (
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from tillsight.storage.files import Folder
from tillsight.storage.scratch import new_scratch_path, scratch_scope

# Number of similarly sized parts compacted into one, to limit a table's directory count.
FOLDERS_PER_MERGE = 16

_FOLDER_NAME_GLOB = "[0-9]" * 6 + "-" + "[0-9a-f]" * 12


@dataclasses.dataclass(frozen=True)
class _TablePart:
    """One data directory of a table."""

    folder: str
    # Number of incremental writes in this part; 0 for the table's base write.
    additions: int
    # Delete predicates matching the rows in this part that later writes have replaced.
    withdrawn: Sequence[str] = ()


@dataclasses.dataclass(frozen=True)
class _Table:
    """The manifest metadata for one table."""

    schema: str
    format: str
    options: Mapping[str, str]
    partition_by: Sequence[str]
    # Upsert keys: if set, a row supersedes rows with the same key in earlier parts.
    keys: Sequence[str] = ()
    parts: Sequence[_TablePart] = ()

    def with_parts(self, *parts: _TablePart) -> "_Table":
        return dataclasses.replace(self, parts=parts)


class Store:
    """A transactional table store at ``path``, or at a new scratch path if none is given.

    ``notes`` holds small JSON metadata, such as the last batch applied, committed with the tables.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark))
        self.version = _latest_version(self.folder)
        self.notes: dict = {}
        self._tables: dict[str, _Table] = {}
        self._in_transaction = False
        if self.version:
            manifest = json.loads(self.folder.read_text(_manifest_name(self.version)))
            self.notes = manifest["notes"]
            for name, entry in manifest["tables"].items():
                parts = [_TablePart(**part) for part in entry.pop("parts")]
                self._tables[name] = _Table(**entry, parts=parts)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def reopened(self) -> "Store":
        """Return a new instance loaded from the latest committed manifest."""
        return Store(self.spark, self.folder.path)

    def reserved_for(self, job: str) -> "Store":
        """Reserve this store for ``job`` and return it, raising if another job owns it.

        Jobs sharing a store would cause each other to skip input.
        """
        owner = self.notes.setdefault("reserved_for", job)
        if owner != job:
            raise ValueError(
                f"{self.folder.path} is kept by {owner}; {job} needs its own folder"
            )
        return self

    def paths(self, name: str) -> list[str]:
        """Return a table's current data directories, excluding superseded ones."""
        return [self.folder / part.folder for part in self._table(name).parts]

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name``, relative to the store, for the next version."""
        return self.folder.claim(f"{name}/{self.version + 1:06d}-")

    def superseded(self, name: str) -> list[str]:
        """List a table's unreferenced directories, either superseded or never committed."""
        if self._in_transaction:
            raise RuntimeError(
                "Until the transaction ends, readers still need the earlier folders"
            )
        existing = {
            f"{name}/{folder}"
            for folder in self.folder.names(f"{name}/{_FOLDER_NAME_GLOB}")
        }
        return sorted(existing - {part.folder for part in self._table(name).parts})

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, using the schema they were written with."""
        return self._rows(self._table(name))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit all writes and notes in the block, or roll back on failure.

        Inside the block, different tables may be written from different threads.
        """
        if self._in_transaction:
            yield
            return
        snapshot = dict(self._tables), dict(self.notes)
        self._in_transaction = True
        try:
            yield
            tables = {
                name: dataclasses.asdict(table) for name, table in self._tables.items()
            }
            manifest = json.dumps({"tables": tables, "notes": self.notes}, indent=1)
            self.folder.create_text(_manifest_name(self.version + 1), manifest)
            self.version += 1
        except BaseException:
            self._tables, self.notes = snapshot
            raise
        finally:
            self._in_transaction = False

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        table = _Table(
            rows.schema.json(), format, dict(options or {}), list(partition_by)
        )
        self._record(
            name, table.with_parts(self._write(name, table, rows, additions=0))
        )
        return self.read(name)

    def replace_where(self, name: str, rows: DataFrame, condition: str) -> DataFrame:
        """Replace stored rows matching a SQL condition, such as a month filter, with ``rows``."""
        table = self._table(name)
        existing_parts = (
            dataclasses.replace(part, withdrawn=sorted({*part.withdrawn, condition}))
            for part in table.parts
        )
        return self._add(name, table.with_parts(*existing_parts), rows)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the new rows as stored."""
        if name in self:
            return self._add(name, self._table(name), rows)
        return self.replace(name, rows, partition_by)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Update rows with matching keys and insert new ones, leaving other rows unchanged."""
        if name in self:
            self._add(
                name, dataclasses.replace(self._table(name), keys=list(keys)), rows
            )
        else:
            self.replace(name, rows)

    def merge(
        self,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``combine`` to ``changes`` plus stored rows with matching keys, then upsert."""
        if name in self:
            changed_keys = changes.select(*keys).distinct()
            changes = union_by_name(
                self._rows(self._table(name), changed_keys), changes
            )
        self.upsert(name, combine(changes), keys)

    def accumulate(self, name: str, increments: DataFrame, keys: Sequence[str]) -> None:
        """Add ``increments`` to a table of running totals, summing every non-key column."""
        sums = [
            F.sum(column).alias(column)
            for column in increments.columns
            if column not in keys
        ]
        self.merge(name, increments, keys, lambda rows: rows.groupBy(*keys).agg(*sums))

    def _table(self, name: str) -> _Table:
        if name not in self:
            raise LookupError(
                f"No table '{name}' has been completed in {self.folder.path}"
            )
        return self._tables[name]

    def _record(self, name: str, table: _Table) -> None:
        with self.transaction():
            self._tables[name] = table

    def _add(self, name: str, table: _Table, rows: DataFrame) -> DataFrame:
        new_part = self._write(name, table, rows, additions=1)
        parts = [*table.parts, new_part]
        while len(parts) > FOLDERS_PER_MERGE:
            recent_parts = parts[-FOLDERS_PER_MERGE:]
            if recent_parts[0].additions != recent_parts[-1].additions:
                break
            compacted = self._rows(table.with_parts(*recent_parts))
            additions = sum(part.additions for part in recent_parts)
            parts[-FOLDERS_PER_MERGE:] = [
                self._write(name, table, compacted, additions)
            ]
        self._record(name, table.with_parts(*parts))
        return self._rows(table.with_parts(new_part))

    def _write(
        self, name: str, table: _Table, rows: DataFrame, additions: int
    ) -> _TablePart:
        folder = self.new_folder(name)
        writer = rows.write.format(table.format).options(**table.options)
        writer.partitionBy(table.partition_by).save(self.folder / folder)
        return _TablePart(folder, additions)

    def _rows(self, table: _Table, key_filter: DataFrame | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(table.schema))
        reader = (
            self.spark.read.format(table.format).options(**table.options).schema(schema)
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if key_filter is None
                else null_safe_semi_join(rows, key_filter, key_filter.columns)
            )

        def read_part(part: _TablePart) -> DataFrame:
            # The select restores the column order, since Spark puts partition columns last.
            rows = reader.load(self.folder / part.folder).select(*schema.names)
            for condition in part.withdrawn:
                rows = rows.filter(f"({condition}) IS NOT TRUE")
            return rows

        if table.keys and len(table.parts) > 1:
            # Only the smaller delta parts are shuffled. The base is filtered with an anti join.
            base, *deltas = map(read_part, table.parts)
            deltas = (
                part.selectExpr("*", f"{n} AS _order") for n, part in enumerate(deltas)
            )
            changes = union_by_name(*deltas)
            latest_row = max_by(struct(*schema.names), "_order").alias("_row")
            upserts = (
                filter_by_keys(changes)
                .groupBy(*table.keys)
                .agg(latest_row)
                .select("_row.*")
            )
            return union_by_name(
                null_safe_anti_join(filter_by_keys(base), changes, table.keys), upserts
            )
        if table.partition_by or any(part.withdrawn for part in table.parts):
            return filter_by_keys(union_by_name(*map(read_part, table.parts)))
        return filter_by_keys(
            reader.load([self.folder / part.folder for part in table.parts])
        )


@contextmanager
def job_store(spark: SparkSession, path: str | None) -> Iterator[Store]:
    """Yield a job's store. Scratch tables are deleted on exit, so all results must be stored."""
    store = Store(spark, path)
    with scratch_scope(spark):
        yield store


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:06d}.json"


def _latest_version(folder: Folder) -> int:
    """Binary search for the latest manifest; versions are contiguous, so no listing is needed."""
    low, high = 0, 1
    while _manifest_name(high) in folder:
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if _manifest_name(mid) in folder:
            low = mid
        else:
            high = mid
    return low
