"""Incremental jobs that bootstrap tables from historical data and then merge in the invoice feed.

The initial load runs only if the tables are missing from the output directory. Each delivery is
then processed from persisted state alone, so jobs can be safely interrupted, resumed or rerun.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import incremental, monitoring, rfm, segments
from tillsight.operators.saved_model import CustomerModel
from tillsight.schema import DATA_COLUMNS, PCA_COLUMNS, Z_COLUMNS
from tillsight.session import run_concurrently
from tillsight.sources import tables
from tillsight.storage.scratch import materialize, scratch_scope
from tillsight.storage.store import Store


def merge_feed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge feed batches into the cleaned line table, inserting only lines not already present."""
    store = Store(spark, output).reserved_for("merge_feed_lines")
    if incremental.LINES_TABLE not in store:
        incremental.initialize_line_table(store, tables.invoice_lines(spark, data_dir))
    _merge_feed(store, data_dir, incremental.merge_lines)
    source_expr = "IF(batch_no IS NULL, 'history', 'feed') AS source"
    lines = store.reopened().read(incremental.LINES_TABLE)
    return lines.selectExpr(
        source_expr, "row_seq", "batch_no", *DATA_COLUMNS, "line_total"
    )


def upsert_customer_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert customer totals from the feed and return RFM features with the upsert status."""
    store = Store(spark, output).reserved_for("upsert_customer_rfm")
    if incremental.CUSTOMER_TOTALS_TABLE not in store:
        incremental.initialize_customer_tables(
            store, tables.invoice_lines(spark, data_dir)
        )
    _merge_feed(store, data_dir, incremental.merge_customers)
    status_expr = """CASE WHEN NOT in_history THEN 'inserted'
                     WHEN added_lines = 0 THEN 'kept'
                     ELSE 'updated' END AS status"""
    return rfm.rfm_features(
        store.reopened().read(incremental.CUSTOMER_TOTALS_TABLE), keep=[status_expr]
    )


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate monthly revenue for new and late-arriving lines, and report which months changed."""
    store = Store(spark, output).reserved_for("restate_monthly_revenue")
    if incremental.MONTHLY_REVENUE_TABLE not in store:
        with store.transaction():
            monthly_totals = incremental.initialize_monthly_totals(
                store, tables.invoice_lines(spark, data_dir)
            )
            store.replace("history_months", monthly_totals)
    with scratch_scope(spark):
        feed = tables.invoice_feed(spark, data_dir)
        incremental.merge_pending_batches(store, feed, incremental.merge_months)
    return incremental.compare_monthly_totals(
        store.read("history_months"), store.read(incremental.MONTHLY_REVENUE_TABLE)
    )


def refresh_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh stored segments from the feed and return the customers whose segment changed.

    All customers are compared, since elapsed time and shifting thresholds also change segments.
    Changes are relative to the historical baseline, so a retry returns the same result.
    """
    store = Store(spark, output).reserved_for("refresh_segments")
    if "segments" not in store:
        with store.transaction():
            totals = incremental.initialize_customer_tables(
                store, tables.invoice_lines(spark, data_dir)
            )
            baseline = store.replace(
                "history_segments", _segment_customer_totals(totals).drop("added_lines")
            )
            store.replace("segments", baseline)

    with scratch_scope(spark), store.transaction():
        feed = tables.invoice_feed(spark, data_dir)
        incremental.merge_pending_batches(store, feed, incremental.merge_customers)
        current = _segment_customer_totals(
            materialize(store.read(incremental.CUSTOMER_TOTALS_TABLE))
        )
        updates = incremental.segment_changes(store.read("segments"), current)
        updates = updates.selectExpr("customer_id", "new_segment AS segment")
        store.upsert("segments", updates, ["customer_id"])
        changes = incremental.segment_changes(store.read("history_segments"), current)
        changes = changes.select(
            "customer_id", "old_segment", "new_segment", "added_lines"
        )
        return store.replace("segment_changes", changes)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift after merging the feed, to show when a model needs refitting."""
    store = Store(spark)
    history = incremental.initialize_customer_tables(
        store, tables.invoice_lines(spark, data_dir)
    )
    incremental.merge_customers(store, tables.invoice_feed(spark, data_dir))
    updated = store.read(incremental.CUSTOMER_TOTALS_TABLE)
    return monitoring.feature_drift(
        rfm.rfm_features(history), rfm.rfm_features(updated)
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on historical data, then score updated customers without refitting."""
    store = Store(spark, output)
    customer_store = Store(spark)
    history = incremental.initialize_customer_tables(
        customer_store, tables.invoice_lines(spark, data_dir)
    )
    run_concurrently(
        spark,
        lambda: CustomerModel.fit(rfm.rfm_features(history)).save(store),
        lambda: incremental.merge_customers(
            customer_store, tables.invoice_feed(spark, data_dir)
        ),
    )

    customers = rfm.rfm_features(customer_store.read(incremental.CUSTOMER_TOTALS_TABLE))
    scored = CustomerModel.load(store.reopened()).score(customers)
    columns = ["customer_id", *Z_COLUMNS, *PCA_COLUMNS, "segment", "cluster", "centre"]
    return store.replace("scored_customers", scored.select(*columns))


def _merge_feed(
    store: Store, data_dir: str, merge: Callable[[Store, DataFrame], object]
) -> None:
    for delivery in tables.split_into_deliveries(
        tables.invoice_feed(store.spark, data_dir)
    ).values():
        with scratch_scope(store.spark):
            incremental.merge_pending_batches(store.reopened(), delivery, merge)


def _segment_customer_totals(totals: DataFrame) -> DataFrame:
    customers = segments.assign_segments(rfm.rfm_features(totals, keep=["added_lines"]))
    return customers.select("customer_id", "segment", "added_lines")
