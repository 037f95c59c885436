"""Incremental updates of stored tables from new batches of lines, without a full recompute.

A store's ``lines`` table holds every distinct cleaned line ingested so far. Merging a batch returns
only the newly inserted lines, and all other tables are updated from that delta. Within a single
``Store.transaction``, this gives exactly-once semantics: an interrupted run commits nothing, and
replaying a batch is a no-op.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.functions.expressions import (
    content_digest,
    comma_separated,
    month_number,
    aliased_exprs,
)
from tillsight.functions.frames import null_safe_anti_join, union_by_name
from tillsight.operators import cleaning, revenue, rfm
from tillsight.operators.joins import find_candidate_keys, lookup
from tillsight.schema import DATA_COLUMNS
from tillsight.session import (
    run_concurrently,
    shuffles_sized_for,
    max_rows_per_task,
    num_tasks_for_rows,
)
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store

LINES_TABLE = "lines"
ORDERS_TABLE = "orders"
CUSTOMER_TOTALS_TABLE = "customer_totals"
MONTHLY_REVENUE_TABLE = "monthly_revenue"
APPLIED_BATCHES_TABLE = "applied_batches"
MONTH_PARTITION_COLUMNS = ["sales_month"]

# Use an integer because Spark shifts October 1582 dates when pushing a filter down to Parquet.
_EPOCH_DAY_SQL = "unix_date(date(invoice_ts))"


def cluster_by_day(lines: DataFrame, row_count: int = 0) -> DataFrame:
    """Cluster lines by time, adding ``sales_month`` for partition pruning and ``day`` for skipping.

    Spark does not use Parquet statistics for filters on ``TIMESTAMP_NTZ`` columns. Each month is
    rebalanced by size; otherwise every task would write a small file for every month.
    Rebalancing cannot divide a month's rows within one file split, so pass an approximate
    ``row_count`` for lines read directly from files. Large inputs are range-partitioned by time.
    """
    date_columns = aliased_exprs(
        day=_EPOCH_DAY_SQL, sales_month=month_number("invoice_ts")
    )
    spark = lines.sparkSession
    dated_lines = lines.select("*", *date_columns)
    if row_count > max_rows_per_task(spark):
        range_columns = [
            *MONTH_PARTITION_COLUMNS,
            "invoice_ts",
            *cleaning.source_order_columns(lines),
        ]
        partitioned = dated_lines.repartitionByRange(
            num_tasks_for_rows(spark, row_count), *range_columns
        )
    else:
        partitioned = dated_lines.hint("rebalance", *MONTH_PARTITION_COLUMNS)
    return partitioned.sortWithinPartitions(*MONTH_PARTITION_COLUMNS, "invoice_ts")


def build_date_range_filter(lines: DataFrame, margin_days: int = 0) -> tuple[str, int]:
    """Return a predicate for stored rows within ``margin_days`` of ``lines``, and the input row count."""
    months, row_count, min_day, max_day = lines.selectExpr(
        "collect_set(struct(year(invoice_ts) * 12 + month(invoice_ts) - 1))",
        "count(*)",
        f"coalesce(min({_EPOCH_DAY_SQL}), 0)",
        f"coalesce(max({_EPOCH_DAY_SQL}), 0)",
    ).first()
    month_offsets = range(-margin_days // 28, -(-margin_days // 28) + 1)
    year_months = {
        divmod(month + offset, 12)
        for (month,) in months
        if month is not None
        for offset in month_offsets
    }
    partition_values = (
        comma_separated(
            str(year * 100 + month + 1) for year, month in sorted(year_months)
        )
        or "NULL"
    )
    predicate = f"sales_month IN ({partition_values}) AND day BETWEEN {min_day - margin_days} AND {max_day + margin_days}"
    if (None,) in months:
        predicate += " OR sales_month IS NULL AND day IS NULL"
    return predicate, row_count


def batch_digests(feed: DataFrame) -> DataFrame:
    """Compute a content ``digest`` for each ``batch_no``."""
    return feed.groupBy("batch_no").agg(
        *aliased_exprs(digest=content_digest(feed.columns))
    )


def find_changed_batches(feed: DataFrame, known_digests: DataFrame | None) -> DataFrame:
    """Materialize and return the feed's batch digests that are not in ``known_digests``."""
    digests = batch_digests(feed)
    return materialize(
        digests
        if known_digests is None
        else null_safe_anti_join(digests, known_digests, digests.columns)
    )


def merge_pending_batches(
    store: Store, feed: DataFrame, merge_fn: Callable[[Store, DataFrame], object]
) -> None:
    """Merge new or changed batches, skipping the rest without reading stored lines."""
    changed = find_changed_batches(
        feed,
        store.read(APPLIED_BATCHES_TABLE) if APPLIED_BATCHES_TABLE in store else None,
    )
    if not changed.isEmpty():
        with store.transaction():
            pending_lines = lookup(
                feed, changed.select("batch_no"), ["batch_no"], "left_semi"
            )
            run_concurrently(
                store.spark,
                lambda: merge_fn(store, pending_lines),
                lambda: store.append(APPLIED_BATCHES_TABLE, changed),
            )


def initialize_line_table(store: Store, raw: DataFrame) -> DataFrame:
    """Overwrite the line table with the cleaned historical lines, setting ``batch_no`` to null."""
    lines = cleaning.clean_lines(raw).selectExpr("int(NULL) AS batch_no", "*")
    return store.replace(
        LINES_TABLE, cluster_by_day(lines, raw.count()), MONTH_PARTITION_COLUMNS
    )


def merge_lines(store: Store, raw: DataFrame) -> DataFrame:
    """Clean a batch, deduplicate it against the line table, then append and return the new lines.

    Duplicates share the same date, so only the month partitions present in the batch are read.
    """
    sales = cleaning.sales(raw)
    lines = cleaning.drop_duplicate_lines(sales)
    if LINES_TABLE in store:
        date_filter, row_count = build_date_range_filter(sales)
        existing_keys = find_candidate_keys(
            store.read(LINES_TABLE).filter(date_filter), sales, DATA_COLUMNS, row_count
        )
        lines = null_safe_anti_join(lines, existing_keys, DATA_COLUMNS)
    return store.append(
        LINES_TABLE,
        cluster_by_day(cleaning.with_line_total(lines)),
        MONTH_PARTITION_COLUMNS,
    )


def initialize_monthly_totals(store: Store, raw: DataFrame) -> DataFrame:
    """Rebuild the line table and the monthly totals, and return the totals."""
    with store.transaction():
        return store.replace(
            MONTHLY_REVENUE_TABLE,
            revenue.monthly_totals(initialize_line_table(store, raw)),
        )


def initialize_customer_tables(store: Store, raw: DataFrame) -> DataFrame:
    """Rebuild the line, order and customer tables from historical data.

    Alongside the standard totals, ``in_history`` and ``added_lines`` track whether a customer's
    lines came from the initial load or from later batches.
    """
    with store.transaction():
        lines, _ = run_concurrently(
            store.spark,
            lambda: initialize_line_table(store, raw),
            lambda: store.replace(
                ORDERS_TABLE, rfm.order_keys(cleaning.sales(raw)).distinct()
            ),
        )
        provenance_columns = aliased_exprs(in_history="true", added_lines="0L")
        with shuffles_sized_for(store.spark, lines.count()):
            return store.replace(
                CUSTOMER_TOTALS_TABLE,
                rfm.customer_totals(lines).select("*", *provenance_columns),
            )


def merge_customers(store: Store, raw: DataFrame) -> None:
    """Merge a batch and upsert the totals of the affected customers.

    Totals store the last purchase timestamp rather than recency, so customers with no new
    purchases do not need rewriting when the snapshot date advances.
    """
    with store.transaction():
        new_lines, new_orders = run_concurrently(
            store.spark,
            lambda: merge_lines(store, raw),
            lambda: _merge_orders(store, raw),
        )
        deltas = union_by_name(
            rfm.partial_totals(new_lines, in_history="false", added_lines="count(*)"),
            rfm.order_counts(new_orders),
        )
        store.merge(
            CUSTOMER_TOTALS_TABLE, deltas, ["customer_id"], _combine_customer_totals
        )


def merge_months(store: Store, raw: DataFrame) -> None:
    """Merge a batch and rewrite the totals only for months with new lines."""
    with store.transaction():
        deltas = revenue.monthly_totals(merge_lines(store, raw))
        store.accumulate(MONTHLY_REVENUE_TABLE, deltas, ["month"])


def segment_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers in ``new`` that are missing from ``old`` or have changed segment."""
    old_segments = old.selectExpr("customer_id", "segment AS old_segment")
    joined = new.withColumnRenamed("segment", "new_segment").join(
        old_segments, "customer_id", "left"
    )
    return joined.filter("old_segment IS DISTINCT FROM new_segment")


def compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the monthly totals, marking months as new, unchanged or restated."""
    snapshots = union_by_name(
        before.selectExpr("month", "lines AS old_lines", "revenue AS old_revenue"),
        after,
    )
    return snapshots.groupBy("month").agg(
        *aliased_exprs(
            revenue_before="coalesce(double(sum(old_revenue)), 0D)",
            revenue_after="double(sum(revenue))",
            added_lines="sum(lines) - coalesce(sum(old_lines), 0)",
            status="""CASE WHEN sum(old_lines) IS NULL THEN 'new'
                           WHEN sum(old_lines) = sum(lines) THEN 'unchanged'
                           ELSE 'restated' END""",
        )
    )


def _merge_orders(store: Store, raw: DataFrame) -> DataFrame:
    """Append and return only new orders, so an order split across batches is counted once."""
    orders = rfm.order_keys(cleaning.sales(raw))
    existing_keys = find_candidate_keys(
        store.read(ORDERS_TABLE), orders, orders.columns, orders.count()
    )
    return store.append(
        ORDERS_TABLE,
        null_safe_anti_join(orders.distinct(), existing_keys, orders.columns),
    )


def _combine_customer_totals(parts: DataFrame) -> DataFrame:
    return rfm.combine_totals(
        parts, in_history="max(in_history)", added_lines="sum(added_lines)"
    )
