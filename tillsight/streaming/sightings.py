"""Streaming deduplication: detect the first occurrence of a line, customer or other record."""

from pyspark.sql import DataFrame

from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.functions.frames import union_by_name
from tillsight.schema import DATA_COLUMNS

# Hash each line to keep its text out of the state store. JSON encoding keeps nulls distinguishable.
_LINE_DIGEST_SQL = f"unhex(sha2(to_json(array({comma_separated(f'string({c})' for c in DATA_COLUMNS)})), 256))"
# In a streaming query this is the micro-batch's checkpointed start time, stable across retries.
TRIGGER_TIME = "current_timestamp() AS trigger_time"


def line_keys(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each line's ``digest`` along with any extra columns or SQL expressions."""
    return lines.selectExpr(f"{_LINE_DIGEST_SQL} AS digest", *extra_columns)


def passthrough_lines(lines: DataFrame) -> DataFrame:
    """Return full lines and their digests as kind 'copy' rows, which bypass the state store."""
    return union_with_kind(copy=line_keys(lines, *DATA_COLUMNS))


def first_seen_lines(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore full lines by joining a micro-batch's 'line' rows to its deduplicated 'copy' rows."""
    lines = filter_by_kind(changes, "copy").select("digest", *DATA_COLUMNS).distinct()
    return lines.join(
        filter_by_kind(changes, "line").select("digest", *extra_columns), "digest"
    ).drop("digest")


def union_with_kind(**dfs_by_kind: DataFrame) -> DataFrame:
    """Union the DataFrames, adding a ``kind`` column that holds each one's keyword name."""
    return union_by_name(
        *(df.selectExpr(f"'{kind}' AS kind", "*") for kind, df in dfs_by_kind.items())
    )


def deduplicate_streams(**streams_by_kind: DataFrame) -> DataFrame:
    """Emit each distinct row of each stream exactly once, in the first micro-batch containing it.

    Requires update output mode. Duplicates can arrive arbitrarily late, so there is no watermark;
    state is stored in RocksDB, and each micro-batch accesses only its own keys.

    ``dropDuplicates`` would shuffle every duplicate and need one state store per kind. An
    aggregation combines duplicates before the shuffle and handles all kinds at once. It tracks each
    row's first and last trigger time, and the row is new when the two are equal.
    """
    combined = union_with_kind(**streams_by_kind)
    return (
        combined.selectExpr("*", TRIGGER_TIME)
        .groupBy(*combined.columns)
        .agg(*aliased_exprs(is_new="min(trigger_time) = max(trigger_time)"))
        .filter("is_new")
        .drop("is_new")
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Return the rows with the given ``kind``."""
    return df.filter(f"kind = '{kind}'")
