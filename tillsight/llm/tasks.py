"""Helpers that apply Python functions per text or per partition with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

_DECODE_BATCH_ROWS = 256
_BATCH_ROWS = 4096
_BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_text_udf(func: Callable[[str], Any], return_type: pa.DataType) -> Column:
    """Apply ``func`` to each ``text`` value as an Arrow UDF, treating nulls as empty strings."""
    return apply_batch_udf(lambda texts: map(func, texts), return_type)


def apply_batch_udf(
    func: Callable[[Iterable[str]], Iterable], return_type: pa.DataType
) -> Column:
    """Like ``apply_text_udf``, but ``func`` takes a batch of texts and returns a value for each."""
    _set_default_batch_size(SparkSession.active())

    @arrow_udf(from_arrow_type(return_type))
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(text.as_py() or "" for text in texts)), return_type)

    # Marking the UDF nondeterministic prevents filter pushdown from evaluating it twice.
    return text_udf.asNondeterministic()("text")


def map_rows(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row tuples, transferring the data in Arrow batches.

    Structs are passed as dictionaries. Only a bounded number of rows are held as Python objects.
    """
    _set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(_iter_tuples(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if it is unset, as each batch is copied several times off-heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _DECODE_BATCH_ROWS)
                )
            )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
