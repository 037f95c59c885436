"""Test CSV parsing, validation and export. The malformed records are synthetic."""

import math
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.datasets import (
    HEADER,
    EDGE_CASE_TEXTS,
    SMALL_CSV,
    make_csv_rows,
    make_df,
    line,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    session_settings,
)
from tillsight.operators.cleaning import clean_lines
from tillsight.plans import ingestion
from tillsight.schema import DATA_COLUMNS
from tillsight.sources import csv_files, csv_ingest

VALID_RECORD = dict(
    zip(DATA_COLUMNS, "A1,P1,Mug,1,2024-01-01 10:00:00,2.5,7,Chile".split(","))
)
REJECTED = object()

# Each case is (column name, raw field text, expected parsed value).
FIELD_CASES = [
    ("description", '"a ""b"", c"', 'a "b", c'),
    ("description", '""""', '"'),
    ("description", '12" plate', '12" plate'),
    ("description", '"ends\\"', "ends\\"),
    ("description", " NA", " NA"),
    ("description", '"NA"', None),
    ("description", '""', None),
    ("description", '"' + 'x,""' * 50_000 + '"', 'x,"' * 50_000),
    ("stock_code", "007", "007"),
    ("quantity", "6.000", 6),
    ("quantity", "-9223372036854775808", -(2**63)),
    ("quantity", "0" * 50 + "3", 3),
    ("quantity", "6.000000000000000000000000001", REJECTED),
    ("quantity", "+6", REJECTED),
    ("quantity", "6.", REJECTED),
    ("quantity", "\u0666", REJECTED),
    ("price", "1.00005", Decimal("1.0001")),
    ("price", "-1.00005", Decimal("-1.0001")),
    ("price", "1.00004" + "9" * 60, Decimal("1.0000")),
    ("price", "0" * 50 + "2.5", Decimal("2.5")),
    ("price", "99999999999999.99995", REJECTED),
    ("price", ".5", REJECTED),
    ("price", "Infinity", REJECTED),
    ("customer_id", "9223372036854775807.9", 2**63 - 1),
    ("customer_id", "-0.5", 0),
    ("customer_id", "9223372036854775808", REJECTED),
    ("invoice_ts", "2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
    ("invoice_ts", "1582-10-10 00:00:00", datetime(1582, 10, 10)),
    ("invoice_ts", "2024-01-01 24:00:00", REJECTED),
    ("invoice_ts", "2024-01-01 23:59:60", REJECTED),
    ("invoice_ts", "2024-1-01 10:00:00", REJECTED),
    ("invoice_ts", "2024-01-01", REJECTED),
    ("invoice_ts", "0000-01-01 00:00:00", REJECTED),
]


def test_fields_are_parsed_strictly(spark):
    records = [
        ",".join((VALID_RECORD | {column: text}).values())
        for column, text, _ in FIELD_CASES
    ]
    text = make_df(spark, make_csv_rows(cases=[HEADER, *records]), "invoice_csv")
    _, *validated_rows = sorted(csv_ingest.validate_lines(text).collect())
    for row, (column, text, expected) in zip(validated_rows, FIELD_CASES, strict=True):
        if expected is REJECTED:
            assert row.outcome == "bad_value", text
        else:
            assert (row.outcome, row[column]) == ("accepted", expected), text


def test_header_requires_exactly_the_expected_columns(spark):
    headers = {
        "quoted": '"' + HEADER.replace(",", '","') + '"',
        "repeated": HEADER.replace("Country", "Price"),
        "extra": HEADER + ",Note",
        "lower_case": HEADER.lower(),
        "padded": HEADER + " ",
    }
    csv_df = make_df(
        spark,
        make_csv_rows(**{name: [row] for name, row in headers.items()}),
        "invoice_csv",
    )
    report_df = csv_ingest.file_report(csv_ingest.validate_lines(csv_df))
    assert collect_sorted_rows(report_df.filter("header_ok"), "file_name") == [
        ("quoted",)
    ]


def test_reload_ingests_only_new_files(spark, store):
    record = ",".join(VALID_RECORD.values())
    files = {"first": [HEADER, record, "cut,off"]}
    for input_files in (files, files, files | {"second": [HEADER, record, record]}):
        csv_ingest.load_files(
            store.reopened(),
            make_df(spark, make_csv_rows(**input_files), "invoice_csv"),
        )
    reopened_store = store.reopened()
    assert collect_sorted_rows(
        reopened_store.read(csv_ingest.ACCEPTED_TABLE), "row_seq"
    ) == [(2,), (5,), (6,)]
    assert collect_sorted_rows(reopened_store.read(csv_ingest.QUARANTINE_TABLE)) == [
        ("first", 3, "cut,off", "bad_shape")
    ]


def test_modified_file_replaces_its_previously_loaded_rows(spark, store):
    record = ",".join(VALID_RECORD.values())
    file_name = "it's a \\ ${name}"
    for lines in ([HEADER.lower(), record], [HEADER, record, record], [HEADER, record]):
        csv_rows = make_csv_rows(**{"steady": [HEADER, record], file_name: lines})
        csv_ingest.load_files(store, make_df(spark, csv_rows, "invoice_csv"))
    accepted_rows = collect_sorted_rows(
        store.read(csv_ingest.ACCEPTED_TABLE), "row_seq", "file_name"
    )
    assert accepted_rows == [(2, "steady"), (4, file_name)]
    assert (
        store.read(csv_ingest.QUARANTINE_TABLE).isEmpty()
        and store.read(csv_ingest.LOADED_FILES_TABLE).count() == 2
    )


def test_read_invoice_csv_allows_reordered_and_extra_columns(spark, tmp_path):
    record = VALID_RECORD | {
        "description": '"two\nlines"',
        "invoice_ts": "12/1/2010 8:26",
    }
    rows = [
        [*HEADER.split(","), "Till"],
        *([*record.values(), till] for till in ("A", "NA")),
    ]
    (tmp_path / "a.csv").write_text("\n".join(",".join(row) for row in rows))
    rows += [[*(record | {"quantity": "2.5"}).values(), "B"], [*record.values(), "B"]]
    (tmp_path / "b c.csv").write_text(
        "\n".join(",".join(reversed(row)) for row in rows)
    )
    raw_df = csv_files.read_invoice_csv(spark, str(tmp_path), ts_format="M/d/yyyy H:mm")
    assert collect_sorted_rows(
        clean_lines(raw_df), "row_seq", "description", "invoice_ts"
    ) == [
        (row_seq, "two\nlines", datetime(2010, 12, 1, 8, 26)) for row_seq in (1, 2, 6)
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"a{n}" if n % 9 else "" for n in range(3000)],
        "b c.csv": ["b0", "b1"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", encoding="utf-8-sig")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        csv_rows = collect_sorted_rows(csv_ingest.read_csv_text(spark, str(tmp_path)))
    assert [(id_, line_no, text) for id_, _, line_no, text in csv_rows] == [
        (id_, line_no, text) for id_, _, line_no, text in make_csv_rows(**files)
    ]


def test_segment_report_from_csv_directory_persists_all_outputs(spark, tmp_path, store):
    (tmp_path / "sales.csv").write_text(SMALL_CSV + "cut,off\n")
    summary_df = ingestion.segment_report_from_csv(
        spark, str(tmp_path), store.folder.path
    )
    reopened_store = store.reopened()
    assert collect_sorted_rows(summary_df, "segment", "total_revenue") == [
        ("At-Risk", 30.25),
        ("Loyal Customers", 57.0),
    ]
    assert collect_sorted_rows(
        reopened_store.read("quarantine"), "line_no", "reason"
    ) == [(14, "bad_shape")]
    assert collect_sorted_rows(
        reopened_store.read("audit"), "raw_rows", "clean_rows"
    ) == [(12, 6)]
    assert reopened_store.read("customers").count() == 3


def test_read_invoice_csv_supports_custom_column_mapping(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(SMALL_CSV.replace("Customer ID", "Account"))
    with pytest.raises(ValueError, match="Customer ID"):
        csv_files.read_invoice_csv(spark, str(tmp_path))
    lines_df = csv_files.read_invoice_csv(
        spark, str(tmp_path), {"customer_id": "Account"}
    )
    assert collect_sorted_rows(lines_df, "row_seq", "customer_id")[4:7] == [
        (5, 1),
        (6, None),
        (7, 2),
    ]


def test_export_round_trips_edge_case_strings_numbers_and_timestamps(
    spark, tmp_path, store
):
    rng = random.Random(2)
    alphabet = '",\n\r\\ \t#a\0\ufeff\u2028\x85'
    random_strings = (
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)
    )
    prices = (math.inf, -math.inf, 5e-324, 0.1 + 0.2, 1.7976931348623157e308)
    timestamps = (datetime.min, datetime.max, datetime(2024, 3, 10, 2, 30))
    rows = [
        line(invoice=text, description=text, country=text)
        for text in (*EDGE_CASE_TEXTS, *random_strings)
    ]
    rows += [line(price=price) for price in prices] + [
        line(invoice_ts=ts) for ts in timestamps
    ]
    rows += [dict.fromkeys(DATA_COLUMNS)] * 2
    data_dir = write_tables(tmp_path / "input", invoice_lines=rows)

    for _ in range(2):
        round_trip_df = ingestion.export_invoice_csv(spark, data_dir, store.folder.path)
    assert_same_rows(round_trip_df, run_reference_query(data_dir, "export_invoice_csv"))
    (export_dir,) = Path(tmp_path, "store", "invoice_export").iterdir()
    files = list(export_dir.glob("*.csv"))
    assert files and all(
        file.read_bytes().startswith(f"{HEADER}\n".encode()) for file in files
    )
