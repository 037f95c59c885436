"""Validate and deduplicate raw invoice lines to produce clean sales lines.

Four rules apply in order: a line must have a customer, must not be a cancellation, must have a
positive quantity and price, and must not duplicate an earlier line. Strings are compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    startswith,
    to_timestamp_ntz,
    when,
)

from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.functions.frames import union_by_name
from tillsight.operators.joins import lookup
from tillsight.operators.repeats import group_copies, split_off_singles
from tillsight.schema import (
    AMOUNT_TYPE,
    DATA_COLUMNS,
    DATA_TYPES,
    OTHER_FIELDS,
    PRICE_TYPE,
    require_columns,
)
from tillsight.storage.scratch import materialize

# A sale is numbered INV123, and its cancellation C123.
SALE_PREFIX = "INV"
CANCELLATION_PREFIX = "C"

MISSING_CUSTOMER = "missing_customer"
CANCELLATION = "cancellation"
BAD_QUANTITY_OR_PRICE = "bad_quantity_or_price"
DUPLICATE = "duplicate"

# Prices that stay positive and do not overflow when rounded to four decimals. Filtering on the
# raw value allows predicate pushdown. The upper bound also excludes NaN and infinity.
_IS_VALID_PRICE = "price >= 0.00005 AND price < 100000000000000"


def normalize_types(raw: DataFrame, ts_format: str | None = None) -> DataFrame:
    """Cast the data columns to their expected types, regardless of the inferred source schema.

    Customer ids may be formatted like ``12000.0`` and are truncated. Unparseable numbers and
    fractional quantities become null, while an unparseable date raises an error.
    Double prices are left for ``with_exact_price`` to cast.
    """
    require_columns(raw, DATA_COLUMNS, "the invoice lines")
    source_types = dict(raw.dtypes)
    casts = {}
    for column, target_type in DATA_TYPES.items():
        if source_types[column] == target_type or (column, source_types[column]) == (
            "price",
            "double",
        ):
            continue
        if target_type == "timestamp_ntz":
            casts[column] = to_timestamp_ntz(
                column, lit(ts_format) if ts_format else None
            )
        elif target_type == "bigint":
            as_decimal = col(column).try_cast("decimal(38,18)")
            as_int = as_decimal.try_cast(target_type)
            casts[column] = (
                when(as_int == as_decimal, as_int) if column == "quantity" else as_int
            )
        else:
            casts[column] = col(column).try_cast(target_type)
    return raw.withColumns(casts) if casts else raw


def with_exact_price(lines: DataFrame) -> DataFrame:
    """Cast the price to a four-place decimal; NaN, infinite and overflowing prices become null."""
    return lines.withColumn("price", expr(f"try_cast(price AS {PRICE_TYPE})"))


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``line_total``, the exact product of quantity and price."""
    return lines.selectExpr(
        "*", f"CAST(quantity * price AS {AMOUNT_TYPE}) AS line_total"
    )


def drop_missing_customers(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``customer_id``."""
    return lines.filter("customer_id IS NOT NULL")


def drop_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Drop cancellation lines, keeping the original sales and lines with a null invoice."""
    return lines.filter(isnull("invoice") | ~startswith("invoice", lit(prefix)))


def drop_non_positive(lines: DataFrame) -> DataFrame:
    """Keep the lines whose quantity and price are both non-null and positive."""
    return lines.filter(f"quantity > 0 AND {_IS_VALID_PRICE}")


def drop_duplicate_lines(
    lines: DataFrame, order: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on all data columns with null-safe equality, keeping the first occurrence.

    ``order`` lists the ordering columns and defaults to ``source_order_columns``. Only those and
    the data columns are returned. For large inputs, only potential duplicates are shuffled.
    The input is scanned several times, so pass a materialized table or a cheap view of one.
    """
    order = source_order_columns(lines) if order is None else order
    dedup_keys = [
        column for column in (*DATA_COLUMNS, OTHER_FIELDS) if column in lines.columns
    ]
    unique_lines, possible_duplicates = split_off_singles(lines, dedup_keys)
    deduplicated = group_copies(
        possible_duplicates, lambda df: _keep_first_occurrences(df, dedup_keys, order)
    )
    if unique_lines is None:
        return deduplicated
    return union_by_name(
        unique_lines.select(deduplicated.columns), materialize(deduplicated)
    )


def _keep_first_occurrences(
    lines: DataFrame, dedup_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    grouped = lines.groupBy(*dedup_keys)
    match order:
        case []:
            return lines.select(*dedup_keys).distinct().drop(OTHER_FIELDS)
        case [order_column]:
            first_rows = grouped.agg(
                *aliased_exprs(**{order_column: f"min({order_column})"})
            )
            return first_rows.selectExpr(order_column, *DATA_COLUMNS)
        case _:
            first_rows = grouped.agg(
                *aliased_exprs(position=f"min(struct({comma_separated(order)}))")
            )
            return first_rows.selectExpr("position.*", *DATA_COLUMNS)


def source_order_columns(lines: DataFrame) -> list[str]:
    """Return the available columns that define source order: batch number, then row sequence."""
    return [column for column in ("batch_no", "row_seq") if column in lines.columns]


def sales(raw: DataFrame) -> DataFrame:
    """Return the lines that pass the three row-level rules, including duplicates.

    This needs no shuffle, so results that duplicates cannot affect (first and last dates, sets of
    products) should start from here rather than from ``clean_lines``.
    """
    return (
        normalize_types(raw)
        .transform(drop_missing_customers)
        .transform(drop_cancellations)
        .transform(drop_non_positive)
        .transform(with_exact_price)
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Apply all four rules and add ``line_total``."""
    return with_line_total(drop_duplicate_lines(sales(raw)))


def filter_cancellations(raw: DataFrame) -> DataFrame:
    """Return the cancellation lines that have a customer id, including duplicates."""
    customer_lines = drop_missing_customers(normalize_types(raw))
    return with_exact_price(
        customer_lines.filter(f"startswith(invoice, '{CANCELLATION_PREFIX}')")
    )


def with_failed_rule(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first row-level rule that a raw line fails, or null for a valid sale."""
    return normalize_types(raw).selectExpr(
        "*",
        f"""CASE
            WHEN customer_id IS NULL THEN '{MISSING_CUSTOMER}'
            WHEN startswith(invoice, '{CANCELLATION_PREFIX}') THEN '{CANCELLATION}'
            WHEN (quantity > 0 AND {_IS_VALID_PRICE}) IS NOT TRUE THEN '{BAD_QUANTITY_OR_PRICE}'
        END AS reason""",
    )


def filter_failed_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines that fail a row-level rule, with that rule as ``reason``."""
    return with_failed_rule(raw).filter("reason IS NOT NULL")


def get_dropped_lines(raw: DataFrame) -> DataFrame:
    """Return every raw line that cleaning drops, unchanged, with its ``reason``.

    For duplicates, ``kept_row_seq`` identifies the occurrence that was kept.
    """
    dedup_key_expr = f"struct({comma_separated(DATA_COLUMNS)}) AS line"
    candidates = sales(normalize_types(raw).selectExpr("*", "price AS raw_price"))
    unique_lines, possible_duplicates = split_off_singles(candidates, DATA_COLUMNS)
    if unique_lines is not None:
        candidates = materialize(possible_duplicates.select(unique_lines.columns))
    agg_exprs = aliased_exprs(kept_row_seq="min(row_seq)", copies="count(*)")
    duplicate_keys = materialize(
        group_copies(
            possible_duplicates, lambda df: df.groupBy(*DATA_COLUMNS).agg(*agg_exprs)
        )
        .filter("copies > 1")
        .selectExpr(dedup_key_expr, "kept_row_seq")
    )
    duplicates = (
        lookup(
            candidates.selectExpr("*", dedup_key_expr).drop(*DATA_COLUMNS),
            duplicate_keys,
            ["line"],
        )
        .filter("row_seq > kept_row_seq")
        .select("*", "line.*")
        .withColumns({"price": col("raw_price"), "reason": lit(DUPLICATE)})
        .drop("line", "raw_price")
    )
    return union_by_name(filter_failed_lines(raw), duplicates)
