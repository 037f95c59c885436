"""Validate and load delivered CSV invoice files, parsing each file with its own header.

The input is *CSV text*: one row per line of a file, with ``record_id``, ``file_name``, ``line_no``
and ``line_text``. It comes from an archive table or from raw files via ``read_csv_text``.
Records are single-line, so files of any size can be split across tasks.

Spark's CSV reader is not suitable here: it applies the first file's column order to all files,
and silently repairs records with unclosed quotes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillsight.functions.expressions import (
    content_digest,
    comma_separated,
    aliased_exprs,
    quoted,
)
from tillsight.functions.frames import null_safe_anti_join
from tillsight.operators.joins import lookup
from tillsight.schema import CSV_HEADERS, DATA_COLUMNS, PRICE_TYPE
from tillsight.session import run_concurrently
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store

ACCEPTED_TABLE = "invoice_records"
QUARANTINE_TABLE = "rejected_records"
LOADED_FILES_TABLE = "loaded_files"

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
REJECTION_REASONS = ("bad_header", "bad_shape", "bad_value")

# A field is either quoted, with inner quotes doubled, or extends to the next comma.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|(?!")[^,]*+'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(DATA_COLUMNS) - 1}}}\z"
)
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Maps each typed column to its validation regex and SQL cast expression.
_COLUMN_PARSERS = {
    "quantity": (
        _INTEGER_PATTERN,
        "try_cast(substring_index(quantity, '.', 1) AS BIGINT)",
    ),
    "invoice_ts": (_TIMESTAMP_PATTERN, "try_cast(invoice_ts AS TIMESTAMP_NTZ)"),
    "price": (_NUMBER_PATTERN, f"try_cast(price AS {PRICE_TYPE})"),
    "customer_id": (
        _NUMBER_PATTERN,
        "try_cast(substring_index(customer_id, '.', 1) AS BIGINT)",
    ),
}


def null_if_missing(text: str) -> str:
    """Return a SQL expression that converts any of ``NULL_TOKENS`` to null."""
    return f"IF({text} IN ({comma_separated(map(repr, NULL_TOKENS))}), NULL, {text})"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files in a directory, as CSV text."""
    return as_csv_text(spark.read.text(path).select("value", "_metadata"))


def as_csv_text(text_lines: DataFrame) -> DataFrame:
    """Convert the ``value`` and ``_metadata`` columns of a text file scan to CSV text."""
    return with_file_positions(text_lines.withColumnRenamed("value", "line_text"))


def with_file_positions(scan: DataFrame) -> DataFrame:
    """Replace a file scan's ``_metadata`` with ``record_id``, ``file_name`` and ``line_no``.

    Monotonically increasing IDs are consecutive within a file split. Offsetting them by the row
    counts of the preceding splits gives row numbers without sorting the rows themselves.
    """
    columns = [column for column in scan.columns if column != "_metadata"]
    split_keys = ["file_name", "_offset"]
    rows = materialize(
        scan.selectExpr(
            *columns,
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS _offset",
            "monotonically_increasing_id() AS _id",
        )
    )
    split_stats = rows.groupBy(*split_keys).agg(
        *aliased_exprs(size="count(*)", last_id="max(_id)")
    )
    # These windows process one row per split, no more than Spark already lists to plan the scan.
    id_offsets = split_stats.selectExpr(
        *split_keys,
        "sum(size) OVER (ORDER BY file_name, _offset) - last_id AS _to_record",
        "sum(size) OVER (PARTITION BY file_name ORDER BY _offset) - last_id AS _to_line",
    )
    return lookup(rows, materialize(id_offsets), split_keys).selectExpr(
        "_id + _to_record AS record_id",
        "file_name",
        "_id + _to_line AS line_no",
        *columns,
    )


def validate_lines(text: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and, for accepted records, the eight typed data columns.

    The outcome is 'header', 'blank', 'accepted', or the first of ``REJECTION_REASONS`` that applies.
    """
    with_layout = lookup(text, _parse_header_positions(text), ["file_name"], "left")
    # Using a generator evaluates the split once per line, however many columns and filters use it.
    with_fields = with_layout.selectExpr(
        "*", f"explode(array({_split_fields_sql('line_text')})) AS fields"
    )
    field_exprs = (
        f"get(fields, layout[{index}]) AS {name}"
        for index, name in enumerate(DATA_COLUMNS)
    )
    parsed = with_fields.selectExpr("*", *field_exprs)
    for transform in (_unquote_sql, null_if_missing):
        parsed = parsed.withColumns(
            {name: expr(transform(name)) for name in DATA_COLUMNS}
        )
    typed = parsed.selectExpr(
        "*",
        *(
            f"IF({name} RLIKE r'{pattern}', {cast_expr}, NULL) AS typed_{name}"
            for name, (pattern, cast_expr) in _COLUMN_PARSERS.items()
        ),
    )
    parse_failed = " OR ".join(
        f"{name} IS NOT NULL AND typed_{name} IS NULL" for name in _COLUMN_PARSERS
    )
    return typed.selectExpr(
        *text.columns,
        "layout IS NOT NULL AS header_ok",
        f"""CASE WHEN line_no = 1 THEN 'header'
                 WHEN coalesce(line_text, '') = '' THEN 'blank'
                 WHEN layout IS NULL THEN 'bad_header'
                 WHEN NOT size(fields) <=> {len(DATA_COLUMNS)} THEN 'bad_shape'
                 WHEN {parse_failed} THEN 'bad_value'
                 ELSE 'accepted' END AS outcome""",
        *(
            f"typed_{name} AS {name}" if name in _COLUMN_PARSERS else name
            for name in DATA_COLUMNS
        ),
    )


def validate_and_materialize(text: DataFrame) -> DataFrame:
    """Run ``validate_lines`` and materialize it for reuse. Only rejected records keep their text."""
    rejected_text = expr(f"IF(outcome IN {REJECTION_REASONS}, line_text, NULL)")
    return materialize(validate_lines(text).withColumn("line_text", rejected_text))


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the accepted records as raw invoice lines, with their source file name."""
    accepted = validated.filter("outcome = 'accepted'")
    return accepted.selectExpr("record_id AS row_seq", "file_name", *DATA_COLUMNS)


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected records with their file name, line number, raw text and reason."""
    rejected = validated.filter(f"outcome IN {REJECTION_REASONS}")
    return rejected.selectExpr("file_name", "line_no", "line_text", "outcome AS reason")


def file_report(validated: DataFrame) -> DataFrame:
    """Summarize each file's header validity and line counts by outcome."""
    outcome_counts = {
        name: f"count_if(outcome = '{name}')"
        for name in (*REJECTION_REASONS, "accepted")
    }
    return validated.groupBy("file_name").agg(
        *aliased_exprs(
            header_ok="max(header_ok)",
            blank_lines="count_if(outcome = 'blank')",
            records="count_if(outcome NOT IN ('header', 'blank'))",
            **outcome_counts,
        )
    )


def load_files(store: Store, text: DataFrame) -> DataFrame:
    """Load new or changed files and return their accepted records.

    A changed file's rows replace those previously loaded from it. Accepted records, quarantined
    records and the report with each file's digest are committed atomically, so loading is
    idempotent, even after an interrupted run.
    """
    digests = text.groupBy("file_name").agg(
        *aliased_exprs(digest=content_digest(text.columns))
    )
    changed_files = []
    if LOADED_FILES_TABLE in store:
        digests = materialize(
            null_safe_anti_join(
                digests, store.read(LOADED_FILES_TABLE), digests.columns
            )
        )
        changed_files = digests.join(
            store.read(LOADED_FILES_TABLE), "file_name", "left_semi"
        ).collect()
        text = lookup(text, digests.select("file_name"), ["file_name"], "left_semi")
    validated = validate_and_materialize(text)

    def write_table(name: str, rows: DataFrame) -> DataFrame:
        if not changed_files:
            return store.append(name, rows)
        file_names = comma_separated(quoted(file.file_name) for file in changed_files)
        return store.replace_where(name, rows, f"file_name IN ({file_names})")

    with store.transaction():
        accepted, *_ = run_concurrently(
            store.spark,
            lambda: write_table(ACCEPTED_TABLE, accepted_records(validated)),
            lambda: write_table(QUARANTINE_TABLE, rejected_records(validated)),
            lambda: write_table(
                LOADED_FILES_TABLE, file_report(validated).join(digests, "file_name")
            ),
        )
    return accepted


def _split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into raw fields, or null for a malformed line with quotes."""
    quoted_fields = f"regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1)"
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN {line} RLIKE r'{_RECORD_PATTERN}' THEN {quoted_fields} END"""


def _unquote_sql(field: str) -> str:
    inner_text = f"substr({field}, 2, length({field}) - 2)"
    return (
        f"""IF(startswith({field}, '"'), replace({inner_text}, '""', '"'), {field})"""
    )


def _parse_header_positions(text: DataFrame) -> DataFrame:
    """Return the field index of every data column for each file with a valid header."""
    positions = (
        f"int(array_position(names, '{name}')) - 1" for name in CSV_HEADERS.values()
    )
    return (
        text.filter("line_no = 1")
        .groupBy("file_name")
        .agg(*aliased_exprs(header="min_by(line_text, record_id)"))
        .selectExpr(
            "file_name", f"explode(array({_split_fields_sql('header')})) AS fields"
        )
        .filter(f"size(fields) = {len(DATA_COLUMNS)}")
        .selectExpr(
            "file_name", f"transform(fields, field -> {_unquote_sql('field')}) AS names"
        )
        .selectExpr("file_name", f"array({comma_separated(positions)}) AS layout")
        .filter("array_min(layout) >= 0")
    )
