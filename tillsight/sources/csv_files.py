"""Read and write invoice lines as standard CSV files with headers.

Use this module for files known to be well formed, such as exports from this library or another
system. Use ``csv_ingest`` for input that may contain malformed records.
"""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.functions.frames import create_small_df, union_by_name
from tillsight.operators.cleaning import normalize_types
from tillsight.schema import (
    CSV_HEADERS,
    DATA_COLUMNS,
    DATA_TYPES,
    OTHER_FIELDS,
    require_columns,
)
from tillsight.sources.csv_ingest import null_if_missing, with_file_positions
from tillsight.storage.store import Store

# RFC 4180. Spark's defaults treat backslashes and NULs as escapes, and trim fields on write.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORT_OPTIONS = _CSV_OPTIONS | {
    "lineSep": "\n",
    # Multiline CSV files are not splittable across tasks, so cap the file size.
    "maxRecordsPerFile": "2000000",
}


def write_invoice_csv(store: Store, name: str, lines: DataFrame) -> None:
    """Overwrite a table with the eight data columns as CSV files, each with a header row.

    External tools do not read the manifest, so superseded exports are moved to ``_earlier``.
    """
    store.replace(name, select_csv_fields(lines), format="csv", options=EXPORT_OPTIONS)
    for folder in store.superseded(name):
        store.folder.rename(folder, f"_earlier/{folder}")


def select_csv_fields(lines: DataFrame, *extra_exprs: str) -> DataFrame:
    """Alias data columns to their CSV headers, converting empty strings and NaN prices to null."""
    exprs = {
        "price": "IF(isnan(price), NULL, price)",
        # The cast includes fractional seconds only when they are nonzero.
        "invoice_ts": "string(invoice_ts)",
    }
    exprs |= {
        name: f"nullif({name}, '')" for name, dtype in lines.dtypes if dtype == "string"
    }
    fields = (
        f"{exprs.get(column, column)} AS `{header}`"
        for column, header in CSV_HEADERS.items()
    )
    return lines.selectExpr(*extra_exprs, *fields)


def read_exported_csv(store: Store, name: str) -> DataFrame:
    """Read a ``write_invoice_csv`` export, restoring the library's column names and types."""
    lines = store.read(name).toDF(*DATA_COLUMNS)
    return lines.withColumn("invoice_ts", expr("CAST(invoice_ts AS TIMESTAMP_NTZ)"))


def read_invoice_csv(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str] | None = None,
    ts_format: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read raw invoice lines from a CSV file or directory, numbered in file order by ``row_seq``.

    ``headers`` maps data columns to source header names, overriding the defaults. Columns are
    resolved by name, so their order may vary between files; extra columns are collected in
    ``other_fields``. A missing data column, malformed record or unparseable date raises an error.
    Disable ``multiline`` if no field contains a line break, so that large files are splittable.
    """
    headers = CSV_HEADERS | dict(headers or {})
    raw_dfs = []
    for files in _group_files_by_header(spark, path):
        reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
        raw_df = reader.csv(files, enforceSchema=False, multiLine=multiline)
        require_columns(raw_df, headers.values(), files[0])
        raw_dfs.append(raw_df.select("*", "_metadata"))
    if not raw_dfs:
        return create_small_df(
            spark, [], comma_separated(map(" ".join, DATA_TYPES.items()))
        )

    def build_field_expr(header: str) -> str:
        return null_if_missing(f"`{header.replace('`', '``')}`")

    raw_df = union_by_name(*raw_dfs)
    fields = {column: build_field_expr(header) for column, header in headers.items()}
    if extra_columns := sorted(set(raw_df.columns) - {*headers.values(), "_metadata"}):
        fields[OTHER_FIELDS] = (
            f"array({comma_separated(map(build_field_expr, extra_columns))})"
        )
    typed_df = normalize_types(
        raw_df.select(*aliased_exprs(**fields), "_metadata"), ts_format
    )
    return with_file_positions(typed_df).selectExpr("record_id AS row_seq", *fields)


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Recursively list the CSV files under ``path``, grouped by header line."""
    lines = spark.read.text(
        path, pathGlobFilter="*.[cC][sS][vV]{,.gz}", recursiveFileLookup=True
    )
    groups = (
        lines.filter("_metadata.file_block_start = 0 AND value <> ''")
        .select(
            "value",
            *aliased_exprs(
                file="_metadata.file_path", place="monotonically_increasing_id()"
            ),
        )
        .groupBy("file")
        .agg(*aliased_exprs(header="min_by(xxhash64(value), place)"))
        .groupBy("header")
        .agg(*aliased_exprs(files="collect_list(file)"))
    )
    return sorted(sorted(map(unquote, group.files)) for group in groups.collect())
