"""Write and read a corpus as binary token records with an offset index.

Each task attempt writes its record files under unique names. A file becomes visible only once it is
listed in the ``index`` table, which Spark commits from successful attempts only. Orphaned files
from a lost executor or an aborted run are therefore never read.
"""

import io
import itertools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from tillsight.functions.expressions import aliased_exprs
from tillsight.llm import framing
from tillsight.llm.tasks import map_rows
from tillsight.llm.tokens import Encoder
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import running_totals
from tillsight.session import target_parallelism
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store

_BUFFER_BYTES = 2**20
_INDEX_ENTRY_SCHEMA = "doc_id long, file string, offset long, n_bytes long, start_in_file long, n_tokens long"
# ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
_SEQUENCE_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_records(
    store: Store,
    documents: DataFrame,
    encoder: Encoder,
    end_id: int,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Write each row's full text as one token record ending in ``end_id``, and return the index.

    Records are sorted by ascending ``doc_id`` and split into files of at most roughly
    ``file_bytes``, whose names sort in the same order. The index holds each record's ``file``,
    ``offset``, ``n_bytes``, ``n_tokens`` and ``start``, its global token offset. Null texts are
    treated as empty, null ids sort last, ties are broken by text hash, and duplicate rows are all
    written. Other columns are ignored, and empty input produces an empty index and no files.
    """
    root = store.folder.path
    run_dir = store.new_folder("records")

    def write_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        file_system, base_path = _resolve_file_system(root)
        rows, rows_to_encode = itertools.tee(rows)
        encoded = encoder.encode_each(text for _, text in rows_to_encode)
        sequences = (
            (doc_id, np.append(ids, end_id)) for (doc_id, _), ids in zip(rows, encoded)
        )
        for file_number, first_sequence in enumerate(sequences):
            file_system.create_dir(f"{base_path}/{run_dir}")
            unique_suffix = uuid.uuid4().hex[:12]
            file_name = f"{run_dir}/{TaskContext.get().partitionId():08d}-{file_number:06d}-{unique_suffix}.rec"
            byte_offset = token_offset = 0
            with file_system.open_output_stream(
                f"{base_path}/{file_name}", buffer_size=_BUFFER_BYTES
            ) as stream:
                for doc_id, tokens in itertools.chain([first_sequence], sequences):
                    n_bytes = stream.write(framing.encode_record(doc_id, tokens))
                    yield doc_id, file_name, byte_offset, n_bytes, token_offset, len(
                        tokens
                    )
                    byte_offset, token_offset = (
                        byte_offset + n_bytes,
                        token_offset + len(tokens),
                    )
                    if byte_offset >= file_bytes:
                        break

    # The last sort key lets duplicate rows, which are interchangeable, span several partitions.
    keyed = documents.selectExpr(
        "doc_id", "text", "xxhash64(text) AS digest", "spark_partition_id() AS origin"
    )
    sort_keys = [asc_nulls_last("doc_id"), "digest", "origin"]
    ordered = keyed.repartitionByRange(
        target_parallelism(store.spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_entries = materialize(
        map_rows(ordered.select("doc_id", "text"), write_partition, _INDEX_ENTRY_SCHEMA)
    )

    file_stats = index_entries.groupBy("file").agg(
        *aliased_exprs(n_records="count(*)", n_tokens="sum(n_tokens)")
    )
    manifest = running_totals(file_stats, "file", tokens="n_tokens").selectExpr(
        "file", "n_records", "running_tokens - n_tokens AS file_start"
    )
    with store.transaction():
        index = lookup(
            index_entries, store.replace("files", manifest), ["file"]
        ).selectExpr(
            "doc_id",
            "file",
            "offset",
            "n_bytes",
            "file_start + start_in_file AS start",
            "n_tokens",
        )
        return store.replace("index", index)


def read_records(store: Store) -> DataFrame:
    """Scan the record files into ``doc_id``, ``start``, ``n_tokens`` and the packed ``ids``.

    The read fails if a record is corrupt or a file has fewer records than were written to it.
    """
    root = store.folder.path

    def scan_files(manifest_entries: Iterable[tuple]) -> Iterator[tuple]:
        file_system, base_path = _resolve_file_system(root)
        for file_name, remaining_records, token_offset in manifest_entries:
            with file_system.open_input_stream(
                f"{base_path}/{file_name}", buffer_size=_BUFFER_BYTES
            ) as stream:
                for doc_id, tokens in framing.records(stream):
                    yield _to_sequence_row(doc_id, token_offset, tokens)
                    remaining_records, token_offset = (
                        remaining_records - 1,
                        token_offset + len(tokens),
                    )
            if remaining_records:
                raise framing.DamagedRecord(
                    f"{file_name} does not hold the records written to it"
                )

    manifest = store.read("files").select("file", "n_records", "file_start")
    return map_rows(
        manifest.repartition(target_parallelism(store.spark), "file"),
        scan_files,
        _SEQUENCE_SCHEMA,
    )


def read_shuffled(store: Store, seed: int) -> DataFrame:
    """Return the rows of ``read_records`` in a random order determined by ``seed``.

    Only the index is shuffled. Each record is then fetched by its offset.
    """
    root = store.folder.path

    def fetch_records(index_entries: Iterable[tuple]) -> Iterator[tuple]:
        file_system, base_path = _resolve_file_system(root)
        for file_name, byte_offset, n_bytes, token_offset in index_entries:
            with file_system.open_input_file(f"{base_path}/{file_name}") as file:
                [(doc_id, tokens)] = framing.records(
                    io.BytesIO(file.read_at(n_bytes, byte_offset))
                )
            yield _to_sequence_row(doc_id, token_offset, tokens)

    index = store.read("index").orderBy(xxhash64(lit(seed), "start"), "start")
    return map_rows(
        index.select("file", "offset", "n_bytes", "start"),
        fetch_records,
        _SEQUENCE_SCHEMA,
    )


def _to_sequence_row(doc_id: int | None, start: int, tokens: np.ndarray) -> tuple:
    return doc_id, start, len(tokens), tokens.astype("<u4").tobytes()


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
