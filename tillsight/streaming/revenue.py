"""Streaming revenue reports. Late-arriving invoice lines are never dropped."""

from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import aliased_exprs, timestamp_literal
from tillsight.functions.frames import (
    null_safe_semi_join,
    null_safe_anti_join,
    create_small_df,
    union_by_name,
)
from tillsight.operators import cleaning, incremental
from tillsight.operators.segments import NEW_CUSTOMER
from tillsight.plans.analysis import analyze_history
from tillsight.schema import DATA_COLUMNS
from tillsight.sources import csv_ingest, tables
from tillsight.storage.files import Folder
from tillsight.storage.scratch import materialize, scratch_scope
from tillsight.storage.store import Store
from tillsight.streaming.job import StreamingJob, read_csv_files, replay_feed
from tillsight.streaming.sightings import (
    TRIGGER_TIME,
    deduplicate_streams,
    union_with_kind,
    passthrough_lines,
    line_keys,
    first_seen_lines,
)

_FILE_VERSIONS_TABLE = "file_versions"
_FILE_VERSION_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


class DailyRevenue(StreamingJob):
    """Aggregate revenue by day and country, counting and storing late lines separately.

    A line is on time if any of its duplicates is. If an on-time duplicate is processed after a late
    one, the line moves from the late totals to the on-time totals, so results are order-independent.
    """

    def __init__(self, store: Store, grace: timedelta = timedelta(days=7)):
        super().__init__(store)
        self.grace = grace

    def changes(self, stream: DataFrame) -> DataFrame:
        sales = cleaning.sales(stream).filter("invoice_ts IS NOT NULL")
        flagged_sales = sales.withColumn(
            "on_time", sales.arrived_at - sales.invoice_ts <= self.grace
        )
        is_new = "int(min(trigger_time) = max(trigger_time))"
        is_first_on_time = (
            "int(min(IF(on_time, trigger_time, NULL)) <=> max(trigger_time))"
        )
        # Each new line adds 1 to the late count, and its first on-time occurrence retracts it.
        line_deltas = (
            line_keys(flagged_sales, "on_time", TRIGGER_TIME)
            .groupBy("digest")
            .agg(
                *aliased_exprs(
                    timely=is_first_on_time, late=f"{is_new} - {is_first_on_time}"
                )
            )
            .filter("timely <> 0 OR late <> 0")
        )
        return union_by_name(
            union_with_kind(line=line_deltas), passthrough_lines(sales)
        )

    def apply(self, changes: DataFrame) -> None:
        changed_lines = first_seen_lines(materialize(changes), "timely", "late")
        line_deltas = materialize(cleaning.with_line_total(changed_lines))
        daily_deltas = line_deltas.groupBy(
            *aliased_exprs(sale_date="date(invoice_ts)"), "country"
        ).agg(
            *aliased_exprs(
                lines="sum(timely)",
                revenue="sum(timely * line_total)",
                late_lines="sum(late)",
                late_revenue="sum(late * line_total)",
            )
        )
        self.store.accumulate("daily_revenue", daily_deltas, ["sale_date", "country"])
        self.store.append("late_lines", _net_late_counts(line_deltas))

    def result(self) -> DataFrame:
        return self.store.read("daily_revenue").selectExpr(
            "sale_date",
            "country",
            "lines",
            "double(revenue) AS revenue",
            "late_lines",
            "double(late_revenue) AS late_revenue",
        )

    def late_lines(self) -> DataFrame:
        """Return the late lines that have no on-time duplicate."""
        return _net_late_counts(self.store.read("late_lines")).drop("late")


class SegmentRevenue(StreamingJob):
    """Aggregate weekly totals by static customer segment for sales made after segmentation."""

    def __init__(
        self, store: Store, customers: DataFrame, analysed_until: datetime | None
    ):
        super().__init__(store)
        self.segment_of = customers.select("customer_id", "segment")
        self.analysed_until = analysed_until

    def changes(self, stream: DataFrame) -> DataFrame:
        sales = cleaning.sales(stream).filter("invoice_ts IS NOT NULL")
        if self.analysed_until:
            sales = sales.filter(
                f"invoice_ts > {timestamp_literal(self.analysed_until)}"
            )
        sales = sales.selectExpr(
            *DATA_COLUMNS, "trunc(date(invoice_ts), 'WEEK') AS week_start"
        )
        lines = line_keys(sales, "week_start", "customer_id", "quantity", "price")
        return deduplicate_streams(
            line=lines, buyer=sales.select("week_start", "customer_id")
        )

    def apply(self, changes: DataFrame) -> None:
        customer_deltas = materialize(
            cleaning.with_line_total(changes)
            .groupBy("week_start", "customer_id")
            .agg(
                *aliased_exprs(
                    lines="count_if(kind = 'line')",
                    customers="count_if(kind = 'buyer')",
                    revenue="sum(line_total)",
                )
            )
        )
        # Filter to this micro-batch's customers first to avoid shuffling the full customer table.
        segment_lookup = null_safe_semi_join(
            self.segment_of, customer_deltas, ["customer_id"]
        )
        weekly_deltas = customer_deltas.join(segment_lookup, "customer_id", "left")
        weekly_deltas = weekly_deltas.fillna({"segment": NEW_CUSTOMER}).drop(
            "customer_id"
        )
        self.store.accumulate(
            "weekly_revenue", weekly_deltas, ["week_start", "segment"]
        )

    def result(self) -> DataFrame:
        return self.store.read("weekly_revenue").selectExpr(
            "week_start", "segment", "lines", "customers", "double(revenue) AS revenue"
        )


class CsvMonthlyRevenue(StreamingJob):
    """Ingest CSV files as they arrive, quarantine bad records and update the monthly report.

    Parsing a record requires its file's header, so each micro-batch runs the batch load and
    merge. Expects a stream from ``read_csv_files``.
    """

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, changes: DataFrame) -> None:
        records = csv_ingest.load_files(self.store, csv_ingest.as_csv_text(changes))
        incremental.merge_months(self.store, records)
        self.store.append(
            _FILE_VERSIONS_TABLE, changes.select(*_FILE_VERSION_COLUMNS).distinct()
        )

    def reload_corrected_files(self, path: str) -> None:
        """Reload files under ``path`` modified after ingestion, which streaming sources ignore.

        A corrected file can also delete lines, so the report is rebuilt from the stored records.
        """
        spark = self.store.spark
        if _FILE_VERSIONS_TABLE not in self.store:
            return
        listing = (
            spark.read.format("binaryFile").load(path).select(*_FILE_VERSION_COLUMNS)
        )
        changed_files = null_safe_anti_join(
            listing, self.store.read(_FILE_VERSIONS_TABLE), listing.columns
        )
        if paths := [unquote(file.file_path) for file in changed_files.collect()]:
            lines = spark.read.text(paths).select("value", "_metadata")
            with scratch_scope(spark), self.store.transaction():
                csv_ingest.load_files(self.store, csv_ingest.as_csv_text(lines))
                incremental.initialize_monthly_totals(
                    self.store, self.store.read(csv_ingest.ACCEPTED_TABLE)
                )
                self.store.append(
                    _FILE_VERSIONS_TABLE,
                    lines.select(*_FILE_VERSION_COLUMNS).distinct(),
                )

    def result(self) -> DataFrame:
        if incremental.MONTHLY_REVENUE_TABLE not in self.store:
            return create_small_df(
                self.store.spark, [], "month string, lines bigint, revenue double"
            )
        monthly_totals = self.store.read(incremental.MONTHLY_REVENUE_TABLE)
        return monthly_totals.selectExpr("month", "lines", "double(revenue) AS revenue")


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the feed's revenue by day and country, counting lines over a week late separately."""
    return replay_feed(
        tables.invoice_feed(spark, data_dir), DailyRevenue(Store(spark, output))
    )


def stream_segment_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the feed's new sales by week and segment, using segments from historical data."""
    history = analyze_history(spark, data_dir)
    job = SegmentRevenue(
        Store(spark, output), history.segments, history.latest_purchase
    )
    return replay_feed(tables.invoice_feed(spark, data_dir), job)


def watch_csv_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the monthly report from a folder's new and corrected CSV files."""
    job = CsvMonthlyRevenue(Store(spark, output))
    job.start(read_csv_files(spark, f"{data_dir}/*.csv")).awaitTermination()
    if Folder(spark, data_dir).names("*.csv"):
        job.reload_corrected_files(f"{data_dir}/*.csv")
    return job.result()


def _net_late_counts(line_deltas: DataFrame) -> DataFrame:
    return (
        line_deltas.groupBy(*DATA_COLUMNS)
        .agg(*aliased_exprs(late="sum(late)"))
        .filter("late <> 0")
    )
