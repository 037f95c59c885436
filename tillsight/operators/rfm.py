"""The customer feature table: recency, frequency, monetary value and a few descriptive columns.

It is built in two steps. *Totals* are exact, unrounded and mergeable, so incremental jobs persist
them as state. *Features* are derived from totals as of a snapshot time.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from tillsight.functions.expressions import (
    comma_separated,
    month_start,
    aliased_exprs,
    round_scaled,
    timestamp_literal,
    whole_days,
)
from tillsight.functions.frames import union_by_name
from tillsight.operators.cleaning import source_order_columns
from tillsight.session import shuffles_sized_for
from tillsight.storage.scratch import materialize

SNAPSHOT_OFFSET = timedelta(days=1)


def partial_totals(lines: DataFrame, /, **more: str) -> DataFrame:
    """Aggregate clean lines into partial customer totals, excluding frequency.

    ``more`` adds extra aggregates. ``home`` is a (position, country) struct whose minimum gives the
    home country: the customer's first country in source order. Without source order columns,
    lines are ordered by timestamp and invoice.
    """
    return _aggregate_totals(lines, [], more).drop("country")


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Compute ``partial_totals`` by ``country`` and ``month``, so reports can reuse them."""
    return _aggregate_totals(
        lines, aliased_exprs(month=month_start("invoice_ts")), {"lines": "count(*)"}
    )


def order_keys(lines: DataFrame) -> DataFrame:
    """Select the customer and invoice of each line, excluding lines with a null invoice."""
    return lines.filter("invoice IS NOT NULL").select("customer_id", "invoice")


def order_counts(orders: DataFrame) -> DataFrame:
    """Count already deduplicated orders per customer, as a partial ``frequency`` total."""
    # Pre-aggregate here, because ``combine_totals`` has to sort its input.
    return orders.groupBy("customer_id").agg(*aliased_exprs(frequency="count(*)"))


def combine_totals(parts: DataFrame, **more: str) -> DataFrame:
    """Merge partial totals into one row per customer, with any extra aggregates in ``more``.

    Any total may be null in the input.
    """
    return parts.groupBy("customer_id").agg(
        *aliased_exprs(
            frequency="coalesce(sum(frequency), 0)",
            spend="sum(spend)",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            home="min(home)",
            **more,
        )
    )


def customer_totals(
    lines: DataFrame, activity: DataFrame | None = None, sales: DataFrame | None = None
) -> DataFrame:
    """Aggregate clean lines per customer, reusing their ``monthly_activity`` if provided.

    Orders are counted in a separate branch of the plan, which avoids skew by spreading a very large
    customer's invoices over all tasks. Duplicate lines do not affect that count, so it reads
    ``sales`` instead of ``lines`` if provided.
    """
    orders = order_keys(lines if sales is None else sales).distinct()
    partials = partial_totals(lines) if activity is None else activity
    return combine_totals(union_by_name(partials, order_counts(orders)))


def latest_purchase(totals: DataFrame) -> datetime | None:
    """Return the latest purchase timestamp across all customers."""
    return totals.selectExpr("max(last_ts)").first()[0]


def rfm_features(
    totals: DataFrame, latest_ts: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table as of one day after ``latest_ts``, by default the latest purchase.

    Customers with no timestamped lines have null recency and span; those with no invoice numbers
    have frequency 0 and a null average order value. ``keep`` lists extra expressions to select.
    """
    latest_ts = latest_ts or latest_purchase(totals)
    snapshot = (
        f"({timestamp_literal(latest_ts)} + INTERVAL '{SNAPSHOT_OFFSET.days}' DAY)"
    )
    return totals.selectExpr(
        "customer_id",
        f"{whole_days('last_ts', snapshot)} AS recency",
        "frequency",
        f"{round_scaled('spend', 2)} AS monetary",
        f"{round_scaled('try_divide(double(spend), frequency)', 2)} AS aov",
        f"{whole_days('first_ts', 'last_ts')} AS purchase_span",
        "home.country AS country",
        *keep,
    )


def customer_rfm(lines: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Build the feature table from clean lines, with recency as of ``snapshot`` if provided."""
    with shuffles_sized_for(lines.sparkSession, lines.count()):
        totals = materialize(customer_totals(lines))
    return rfm_features(totals, snapshot and snapshot - SNAPSHOT_OFFSET)


def _aggregate_totals(
    lines: DataFrame, keys: Sequence[Column], more: dict[str, str]
) -> DataFrame:
    sort_cols = source_order_columns(lines) or ["invoice_ts", "invoice"]
    batch_cols = []
    first_position = (
        f"min({sort_cols[0]})"
        if len(sort_cols) == 1
        else f"min(struct({comma_separated(sort_cols)}))"
    )
    if sort_cols == ["batch_no", "row_seq"]:
        # Also group by batch, because min() over a struct would make Spark sort all lines.
        batch_cols = ["batch_no"]
        first_position = "struct(batch_no, min(row_seq) AS row_seq)"
    totals = lines.groupBy("customer_id", "country", *keys, *batch_cols).agg(
        *aliased_exprs(
            spend="sum(line_total)",
            first_ts="min(invoice_ts)",
            last_ts="max(invoice_ts)",
            home=f"IF(country IS NULL, NULL, struct({first_position} AS position, country))",
            **more,
        )
    )
    return totals.drop(*batch_cols)
