"""Builders for small test datasets.

All customers, products and invoices are synthetic. The invalid values and malformed CSV lines
are intentional.
"""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillsight.schema import CSV_HEADERS, DATA_COLUMNS, Z_COLUMNS

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TIMESTAMP = pa.timestamp("us")
_LINE_FIELDS = list(
    zip(DATA_COLUMNS, [_TEXT, _TEXT, _TEXT, _LONG, _TIMESTAMP, _DOUBLE, _LONG, _TEXT])
)

SCHEMAS = {
    "invoice_lines": [("row_seq", _LONG), *_LINE_FIELDS],
    "invoice_feed": [
        ("row_seq", _LONG),
        ("batch_no", _INT),
        ("arrived_at", _TIMESTAMP),
        *_LINE_FIELDS,
    ],
    "invoice_csv": [
        ("record_id", _LONG),
        ("file_name", _TEXT),
        ("line_no", _INT),
        ("line_text", _TEXT),
    ],
    "product_catalog": [
        ("stock_code", _TEXT),
        ("description", _TEXT),
        ("list_price", _DOUBLE),
    ],
    "country_weights": [("country", _TEXT), ("weight", _DOUBLE)],
    "segment_playbook": [
        *(
            (name, _TEXT)
            for name in "segment color emoji value_tier description strategy".split()
        ),
        ("actions", pa.list_(_TEXT)),
        ("clv_outlook", _TEXT),
        ("risk", _TEXT),
    ],
    "cluster_centres": [
        ("model_name", _TEXT),
        ("cluster_no", _INT),
        *((z, _DOUBLE) for z in Z_COLUMNS),
    ],
    "lineitem": [
        ("l_orderkey", _LONG),
        ("l_partkey", _LONG),
        ("l_quantity", _DOUBLE),
        ("l_returnflag", _TEXT),
    ],
    "orders": [
        ("o_orderkey", _LONG),
        ("o_custkey", _LONG),
        ("o_orderdate", _TIMESTAMP),
    ],
    "part": [("p_partkey", _LONG), ("p_name", _TEXT), ("p_retailprice", _DOUBLE)],
}

HEADER = ",".join(CSV_HEADERS.values())
START = datetime(2024, 1, 1, 9)

# Twelve invoice lines, few enough to compute every expected result by hand.
SMALL_CSV = f"""{HEADER}
A1,P1,Kettle,2,2024-01-01 18:00:00,10.00,1.0,
A1,P2,Mug,1,2024-01-01 18:00:00,5.00,1.0,Norway
A1,P2,Mug,1,2024-01-01 18:00:00,5.00,1.0,Norway
A2,P2,Mug,1,2024-01-03 06:00:00,5.25,1.0,Chile
C3,P1,Kettle,-2,2024-01-04 09:00:00,10.00,1.0,Norway
C4,P1,Kettle,-1,2024-01-05 09:00:00,10.00,,Norway
A5,P1,Kettle,0,2024-01-06 09:00:00,10.00,2.0,Chile
A6,P1,Kettle,1,2024-01-07 09:00:00,NaN,2.0,Chile
c7,P3,,3,2024-03-09 18:00:00,4.00,2.0,Chile
,P2,Mug,1,2024-03-01 12:00:00,5.00,3.0,Kenya
A8,P1,Kettle,4,2024-03-10 12:00:00,10.00,3.0,Kenya
A9,P1,Kettle,1,2024-04-01 12:00:00,0.00,4.0,Peru
"""

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "null",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        "ends\\",
        "it's",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "cr\ralone",
        "\ttab",
        "#hash",
        "caf\xe9",
        "cafe\u0301",
    ),
    *("\U0001f600", "\uff21", "x" * 4000),
]
_EDGE_CASE_PRICES = [
    *(None, math.nan, math.inf, -math.inf, 0.0, -1.5, 1e14, 1e300),
    *(0.00004, 0.00005, 1.00005, 2.675, 1e7),
]
_MALFORMED_RECORDS = [
    None,
    "",
    " ",
    HEADER,
    "X1,P1,cut off,1",
    "X2,P1,extra field,1,2024-02-01 10:00:00,1.5,7,Norway,more",
    'X3,P1,"never closed,1,2024-02-01 10:00:00,1.5,7,Norway',
    'X4,P1,last never closed,1,2024-02-01 10:00:00,1.5,7,"Norway',
    "X5,P1,half a unit,1.5,2024-02-01 10:00:00,1.5,7,Norway",
    "X6,P1,no such day,1,2023-02-29 10:00:00,1.5,7,Norway",
    "X7,P1,exponent,1,2024-02-01 10:00:00,1e3,7,Norway",
    "X8,P1,too many units,9223372036854775808,2024-02-01 10:00:00,1.5,7,Norway",
    "X9,P1,padded number, 1,2024-02-01 10:00:00,1.5,7,Norway",
    '"X10","P1","all quoted","6.0","2024-03-10 02:30:00","1.00005","7.9","N/A"',
    ",,,,,,,",
]


def line(**overrides) -> dict:
    """Build a valid invoice line with column overrides. ``day`` is an offset from ``START``."""
    day = overrides.pop("day", 0)
    return {
        "invoice": "INV1",
        "stock_code": "P1",
        "description": "Kettle",
        "quantity": 1,
        "invoice_ts": START + timedelta(days=day),
        "price": 10.0,
        "customer_id": 1,
        "country": "Norway",
    } | overrides


def make_feed_row(batch_no: int, **overrides) -> dict:
    """Build a feed row. ``arrived_at`` defaults to ``START``."""
    return {"batch_no": batch_no, "arrived_at": START} | line(**overrides)


def make_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an input table from tuples or dicts. ``row_seq`` defaults to the 1-based position."""
    schema = pa.schema(SCHEMAS[name])
    records = [
        {"row_seq": position}
        | dict(row if isinstance(row, Mapping) else zip(schema.names, row))
        for position, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Iterable, name: str = "invoice_lines"
) -> DataFrame:
    """Return the result of ``make_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_table(name, rows))


def make_csv_rows(**files: Iterable[str | None]) -> list[tuple]:
    """Build ``invoice_csv`` rows from the lines of the given files."""
    lines = [
        (name, *entry)
        for name, file_lines in files.items()
        for entry in enumerate(file_lines, 1)
    ]
    return [(record_id, *entry) for record_id, entry in enumerate(lines, 1)]


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Build all input tables with nulls, ties, duplicates, extreme values and customer key skew."""
    rng = random.Random(seed)
    # May has no sales, so that months are not contiguous.
    history = _make_edge_case_lines(
        rng, 420, [*range(120), *range(153, 300)], customers=90
    )
    history += [
        line(customer_id=901, invoice_ts=None),
        line(customer_id=902, invoice=None, day=40),
        line(customer_id=903, country=None, day=41),
        line(customer_id=2**63 - 1, day=42, quantity=10**6),
        line(customer_id=-(2**63), invoice_ts=datetime(2024, 3, 10, 2, 30, 0, 123456)),
        line(customer_id=904, invoice="C77", quantity=-(2**63)),
    ]
    row_seqs = rng.sample(range(5 * len(history)), len(history))

    feed_lines = _make_edge_case_lines(
        rng, 200, range(260, 360), customers=110
    ) + rng.sample(history, 60)
    delay_hours = [-5, 168, 169]
    feed = [
        row
        | {
            "row_seq": position,
            "batch_no": rng.choice([0, 2, 3, 7, 11]),
            "arrived_at": (row["invoice_ts"] or START)
            + timedelta(hours=rng.choice(delay_hours)),
        }
        for position, row in enumerate(feed_lines)
    ]
    feed += rng.sample(feed, 30)

    export_lines = _make_edge_case_lines(rng, 150, range(200), customers=40)
    reversed_columns = DATA_COLUMNS[::-1]
    csv_rows = make_csv_rows(
        usual=[
            HEADER,
            *_to_csv_records(export_lines[::2], DATA_COLUMNS),
            *_MALFORMED_RECORDS,
        ],
        reordered=_to_csv_records(
            [CSV_HEADERS, *export_lines[1::2], *export_lines[:20]], reversed_columns
        ),
        misnamed=[
            HEADER.replace("Price", "Amount"),
            *_to_csv_records(export_lines[:3], DATA_COLUMNS),
            "",
        ],
        header_only=[HEADER],
        null_header=[None, HEADER],
    )
    csv_rows.append((len(csv_rows) + 1, "no first line", 2, HEADER))

    prices = [1.5, 2.0, 2.2, 2.675, None, math.nan, 0.0, -1.0, math.inf]
    return {
        "invoice_lines": [
            row | {"row_seq": row_seq} for row, row_seq in zip(history, row_seqs)
        ],
        "invoice_feed": feed,
        "invoice_csv": csv_rows,
        "product_catalog": [
            (f"P{n}", f"Product {n}", rng.choice(prices)) for n in range(5, 50)
        ],
        "country_weights": [
            *[("Norway", 6.0), ("Chile", 3.0), ("it's", 1.0)],
            *[
                ("none", 0.0),
                ("negative", -1.0),
                ("nan", math.nan),
                ("endless", math.inf),
            ],
        ],
        "segment_playbook": [
            (
                "Champions",
                "#111",
                None,
                "high",
                "d",
                "s",
                ["call", None, "call"],
                "large",
                "low",
            ),
            ("Promising", None, None, None, None, None, [], None, None),
            ("At-Risk", "#222", "x", "intervene", "", "s", None, "open", "high"),
            ("hibernating", "#333", None, None, None, None, ["wrong case"], None, None),
        ],
        "cluster_centres": [
            *[("pair", 5, -1.0, 1.0, 1.0), ("pair", 2, 1.0, -1.0, -0.5)],
            *[("it's tied", n, 0.5, 0.0, 0.0) for n in (0, 1)],
            *[("it's tied", 2, -1.0, 0.0, 0.0), ("it's tied", 3, 50.0, 50.0, 50.0)],
            *[("single", 0, 0.0, 0.0, 0.0), ("single", 1, math.nan, 0.0, 0.0)],
            ("unusable", 0, 0.0, math.inf, 0.0),
        ],
        "orders": [
            (
                key,
                rng.choice([None, *range(25)]),
                rng.choice([None, *[START + timedelta(key)] * 9]),
            )
            for key in range(100)
        ],
        "part": [(key, f"Part {key % 7}", rng.choice(prices)) for key in range(30)],
        "lineitem": [
            (
                rng.choice([0, rng.randrange(110), rng.randrange(110)]),
                rng.choice([None, *range(33)]),
                rng.choice([1.0, 1.9, 2.0, 3.0, 7.5, 0.5, None, math.nan, 1e30]),
                rng.choice(["R", "A", "N", "N", "r", None]),
            )
            for _ in range(900)
        ],
    }


def make_extreme_tables() -> dict[str, list]:
    """Extend the edge-case tables with boundary timestamps and numbers, and many models."""
    tables = make_edge_case_tables(seed=3)
    extreme_lines = [
        *(
            line(invoice=invoice, invoice_ts=timestamp, customer_id=5)
            for invoice in ("INV1", "C1")
            for timestamp in (datetime.min, datetime(1582, 10, 10), datetime.max)
        ),
        line(quantity=2**63 - 1, price=99999999999999.5, customer_id=9),
        line(quantity=2**63 - 1, price=9.5, customer_id=9),
    ]
    for offset, row in enumerate(extreme_lines):
        feed_metadata = {
            "batch_no": (-(2**31), 2**31 - 1)[offset % 2],
            "arrived_at": datetime.min,
        }
        tables["invoice_lines"].append(row | {"row_seq": 2**63 - 1 - offset})
        tables["invoice_feed"].append(row | feed_metadata | {"row_seq": offset - 2**63})
    tables["cluster_centres"] += [
        *(
            ("large", n, n % 7 / 3 - 1, n % 5 / 2 - 1, n % 11 / 5 - 1)
            for n in range(-3, 150)
        ),
        *((f"model {m}", n, n - m / 9, 0.0, 0.0) for m in range(20) for n in range(2)),
    ]
    return tables


def _make_edge_case_lines(
    rng: random.Random, orders: int, days: Iterable[int], customers: int
) -> list[dict]:
    days, rows = list(days), []
    for _ in range(orders):
        invoice_no = rng.randrange(3 * orders)
        order = {
            "invoice": rng.choice([*["INV"] * 12, "c", " C", "inv"]) + str(invoice_no),
            "customer_id": 0 if rng.random() < 1 / 3 else rng.randrange(1, customers),
            "day": rng.choice(days) + rng.randrange(4) / 4,
            "country": rng.choice(
                [*["Norway"] * 9, "Chile", "norway", "", " Chile", "\U0001f600"]
            ),
        }
        for _ in range(rng.choice([1, 2, 3, 5])):
            code = rng.randrange(40)
            row = line(
                **order,
                stock_code=f"P{code}",
                description=f"Product {code + rng.choice([0, 0, code % 8 > 0])}",
                quantity=rng.choice([1, 2, 3]),
                price=rng.choice([1.35, 1.5, 1.65, 2.0, 2.675]),
            )
            rows += _inject_anomalies(rng, row, invoice_no)
    return rows


def _inject_anomalies(rng: random.Random, row: dict, invoice_no: int) -> list[dict]:
    """Randomly corrupt, duplicate or cancel an invoice line to simulate real-world data."""
    shifted_ts = row["invoice_ts"] + timedelta(
        hours=rng.choice([-1, 0, 0.5, 30, 720, 721])
    )
    match rng.randrange(20):
        case 0 | 1 | 2:
            row = row | {rng.choice(DATA_COLUMNS): None}
        case 3:
            row = row | {"price": rng.choice(_EDGE_CASE_PRICES)}
        case 4:
            row = row | {"quantity": rng.choice([0, -2, 5000])}
        case 5 | 6:
            row = row | {
                rng.choice(["description", "stock_code"]): rng.choice(EDGE_CASE_TEXTS)
            }
        case 7:
            row = row | {"invoice_ts": shifted_ts}
    rows = [row]
    if rng.random() < 0.12:
        rows.append(
            row
            | {"invoice": f"C{invoice_no}", "quantity": -1, "invoice_ts": shifted_ts}
        )
    return rows * rng.choice([*[1] * 8, 2, 3])


def _to_csv_records(rows: Iterable[Mapping], columns: tuple[str, ...]) -> list[str]:
    """Format rows as CSV records, skipping multiline records."""
    records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            row[column] for column in columns
        )
        records.append(buffer.getvalue())
    return [record for record in records if not {"\n", "\r"} & set(record)]
