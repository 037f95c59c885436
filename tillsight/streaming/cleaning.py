"""Streaming jobs that clean and audit the invoice feed."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import day_label, aliased_exprs, round_scaled
from tillsight.functions.frames import union_by_name
from tillsight.operators import audit, cleaning
from tillsight.session import run_concurrently
from tillsight.sources import tables
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store
from tillsight.streaming.job import StreamingJob, replay_feed
from tillsight.streaming.sightings import (
    deduplicate_streams,
    union_with_kind,
    passthrough_lines,
    line_keys,
    filter_by_kind,
    first_seen_lines,
)

# Stored with the audit so that the next trigger resumes from exact values.
_UNROUNDED_COLUMNS = ("revenue", "first_ts", "last_ts")


class CleanLines(StreamingJob):
    """Appends deduplicated sales lines and quarantines rows that fail a cleaning rule."""

    def changes(self, stream: DataFrame) -> DataFrame:
        sales = cleaning.sales(stream)
        new_lines = deduplicate_streams(line=line_keys(sales))
        failures = cleaning.filter_failed_lines(stream).selectExpr(
            "struct(*) AS failure"
        )
        return union_by_name(
            new_lines, passthrough_lines(sales), union_with_kind(failure=failures)
        )

    def apply(self, changes: DataFrame) -> None:
        changes = materialize(changes)
        lines = first_seen_lines(changes)
        failures = filter_by_kind(changes, "failure").select("failure.*")
        run_concurrently(
            self.store.spark,
            lambda: self.store.append("clean_lines", cleaning.with_line_total(lines)),
            lambda: self.store.append("quarantine", failures),
        )

    def result(self) -> DataFrame:
        return self.store.read("clean_lines")


class CleaningAudit(StreamingJob):
    """Maintains a cumulative cleaning audit of all rows received so far.

    Customers and countries are counted only on first occurrence, so exact distinct counts can be
    maintained as running sums.
    """

    def changes(self, stream: DataFrame) -> DataFrame:
        sales = cleaning.sales(stream)
        first_seen = deduplicate_streams(
            line=line_keys(sales, "quantity", "price", "invoice_ts"),
            buyer=sales.select("customer_id"),
            country=sales.filter("country IS NOT NULL").select("country"),
            account=cleaning.drop_missing_customers(stream).select("customer_id"),
        )
        return union_by_name(
            first_seen,
            union_with_kind(row=cleaning.with_failed_rule(stream).select("reason")),
        )

    def apply(self, changes: DataFrame) -> None:
        additive_exprs = audit.RULE_COUNTS | {
            "raw_rows": "count_if(kind = 'row')",
            "raw_customers": "count_if(kind = 'account')",
            "clean_rows": "count_if(kind = 'line')",
            "clean_customers": "count_if(kind = 'buyer')",
            "countries": "count_if(kind = 'country')",
            "revenue": "coalesce(sum(line_total), 0)",
        }
        metrics = cleaning.with_line_total(changes).agg(
            *aliased_exprs(
                **additive_exprs, first_ts="min(invoice_ts)", last_ts="max(invoice_ts)"
            )
        )
        if "audit" in self.store:
            metrics = union_by_name(self.store.read("audit"), metrics).agg(
                *aliased_exprs(**{name: f"sum({name})" for name in additive_exprs}),
                *aliased_exprs(first_ts="min(first_ts)", last_ts="max(last_ts)"),
            )
        display_columns = aliased_exprs(
            date_min=day_label("first_ts"),
            date_max=day_label("last_ts"),
            total_revenue=round_scaled("revenue", 2),
        )
        report = audit.select_audit_columns(
            metrics.select("*", *display_columns), keep=_UNROUNDED_COLUMNS
        )
        self.store.replace("audit", report)

    def result(self) -> DataFrame:
        return self.store.read("audit").drop(*_UNROUNDED_COLUMNS)


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into a table of clean, deduplicated lines, quarantining invalid rows."""
    return replay_feed(
        tables.invoice_feed(spark, data_dir), CleanLines(Store(spark, output))
    )


def stream_cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running cleaning audit of the feed."""
    return replay_feed(
        tables.invoice_feed(spark, data_dir), CleaningAudit(Store(spark, output))
    )
