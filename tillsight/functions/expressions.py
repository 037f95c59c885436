"""SQL expressions for rounding, dates and monetary amounts, shared by the operators.

Expressions are SQL strings: each function takes column names or other expressions and returns a
new one. ``aliased_exprs`` converts them to columns for ``select`` and ``agg``.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions into a SQL argument list."""
    return ", ".join(expressions)


def double(value: float | None) -> str:
    """Format ``value`` as a double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def quoted(value: str) -> str:
    """Format ``value`` as a string literal, escaping special characters."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def timestamp_literal(value: datetime | None) -> str:
    """Format ``value`` as a ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    literal = "NULL" if value is None else f"'{value.isoformat(sep=' ')}'"
    return f"CAST({literal} AS TIMESTAMP_NTZ)"


def calendar_day(value: date | None) -> str:
    """Format ``value`` as a date literal."""
    return "date(NULL)" if value is None else f"DATE '{value}'"


def round_scaled(value: str, digits: int) -> str:
    """Round like NumPy: scale the double, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the double's decimal string representation instead, so
    some amounts differ by a cent.
    """
    return f"(rint(double({value}) * 1e{digits}) / 1e{digits})"


def round_binary(value: str, digits: int) -> str:
    """Round like Python, using the double's exact binary value (e.g. 0.95 rounds down to 0.9)."""
    return f"double(format_number(double({value}), '0.{'0' * digits}'))"


def cents_to_decimal(amount: str) -> str:
    """Cast a double already rounded to cents to decimal, so sums are order-independent."""
    return f"CAST({amount} AS DECIMAL(38,2))"


def whole_days(start: str, end: str) -> str:
    """Count full 24-hour periods between timestamps; ``datediff`` counts date boundaries."""
    return f"(({end} - {start}) DIV INTERVAL '1' DAY)"


def elapsed_days(start: str, end: str) -> str:
    """Return the time between two timestamps in fractional days."""
    return f"((({end} - {start}) DIV INTERVAL '0.000001' SECOND) / 86400e6)"


def whole_hours(start: str, end: str) -> str:
    """Count full hours between two timestamps."""
    return f"(({end} - {start}) DIV INTERVAL '1' HOUR)"


def month_start(ts_expr: str) -> str:
    """Truncate a timestamp to the first day of its month, a cheap grouping key."""
    return f"trunc(CAST({ts_expr} AS DATE), 'MONTH')"


def month_number(ts_expr: str) -> str:
    """Convert a timestamp to a ``yyyyMM`` integer, a safe partition directory name for any year."""
    return f"(year({ts_expr}) * 100 + month({ts_expr}))"


def month_label(date_expr: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def day_label(ts_expr: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return f"CAST(CAST({ts_expr} AS DATE) AS STRING)"


def content_digest(columns: Iterable[str]) -> str:
    """Build an order-independent checksum aggregate, sensitive to values and duplicate rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = comma_separated(f"{column}, {column} IS NULL" for column in columns)
    return f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28,0)))"


def array_element_exprs(array: str, size: int = 3) -> list[str]:
    """Return an expression for each of the first ``size`` elements of an array."""
    return [f"{array}[{index}]" for index in range(size)]


def squared_distance(left: Iterable[str], right: Iterable[str]) -> str:
    """Return the squared Euclidean distance between two points, given their coordinates."""
    terms = (f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True))
    return f"({' + '.join(terms)})"
