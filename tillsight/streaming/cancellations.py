"""Match streaming cancellations to their original sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import whole_hours
from tillsight.functions.frames import union_by_name
from tillsight.operators import cleaning
from tillsight.operators.incremental import (
    MONTH_PARTITION_COLUMNS,
    build_date_range_filter,
    cluster_by_day,
)
from tillsight.operators.joins import lookup
from tillsight.sources import tables
from tillsight.storage.store import Store
from tillsight.streaming.job import StreamingJob, replay_feed
from tillsight.streaming.sightings import deduplicate_streams, filter_by_kind

_ORDER_LINE_KEYS = ["customer_id", "sale_invoice", "stock_code"]


class CancelledSales(StreamingJob):
    """Appends each matched sale and cancellation pair exactly once, regardless of arrival order.

    Either side may arrive arbitrarily late, so deduplicated events are persisted in a table.
    Each trigger reads back only the stored events within ``window`` of its own events.
    """

    def __init__(self, store: Store, window: timedelta = timedelta(days=30)):
        super().__init__(store)
        self.window = window

    def changes(self, stream: DataFrame) -> DataFrame:
        def select_events(lines: DataFrame, invoice_expr: str) -> DataFrame:
            columns = (
                "customer_id",
                f"{invoice_expr} AS sale_invoice",
                "stock_code",
                "invoice_ts",
            )
            return lines.selectExpr(*columns).dropna()

        sales = cleaning.sales(stream).filter(
            f"startswith(invoice, '{cleaning.SALE_PREFIX}')"
        )
        invoice_number = f"substr(invoice, {len(cleaning.CANCELLATION_PREFIX) + 1})"
        return deduplicate_streams(
            sale=select_events(sales, "invoice"),
            cancellation=select_events(
                cleaning.filter_cancellations(stream),
                f"'{cleaning.SALE_PREFIX}' || {invoice_number}",
            ),
        )

    def apply(self, changes: DataFrame) -> None:
        stored_events = self.store.read("events") if "events" in self.store else None
        batch = self.store.append(
            "events", cluster_by_day(changes), MONTH_PARTITION_COLUMNS
        )
        # Each pair is emitted by the trigger in which its second event arrives.
        if stored_events is None:
            pairs = self._pairs(batch, batch)
        else:
            date_filter, _ = build_date_range_filter(batch, self.window.days + 1)
            candidates = stored_events.filter(date_filter)
            pairs = union_by_name(
                self._pairs(union_by_name(candidates, batch), batch),
                self._pairs(batch, candidates),
            )
        self.store.append("cancelled_sales", pairs)

    def result(self) -> DataFrame:
        return self.store.read("cancelled_sales")

    def _pairs(
        self, sale_events: DataFrame, cancellation_events: DataFrame
    ) -> DataFrame:
        """Join sales to the cancellations that follow them within the window.

        The join key includes a window-sized time bucket, so distant events are never compared.
        """
        interval = f"INTERVAL '{self.window.total_seconds():.0f}' SECOND"
        time_bucket = (
            f"(invoice_ts - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {interval}"
        )
        sales = filter_by_kind(sale_events, "sale").selectExpr(
            *_ORDER_LINE_KEYS, "invoice_ts AS sold_at", f"{time_bucket} AS period"
        )
        cancellations = filter_by_kind(cancellation_events, "cancellation").selectExpr(
            *_ORDER_LINE_KEYS,
            "invoice_ts AS cancelled_at",
            f"explode(array({time_bucket} - 1, {time_bucket})) AS period",
        )
        return (
            lookup(sales, cancellations, [*_ORDER_LINE_KEYS, "period"])
            .filter(f"sold_at <= cancelled_at AND cancelled_at - sold_at <= {interval}")
            .selectExpr(
                *_ORDER_LINE_KEYS,
                "sold_at",
                "cancelled_at",
                f"{whole_hours('sold_at', 'cancelled_at')} AS hours_after",
            )
        )


def stream_cancelled_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the feed's cancellations to their original sales within a 30-day window."""
    return replay_feed(
        tables.invoice_feed(spark, data_dir), CancelledSales(Store(spark, output))
    )
