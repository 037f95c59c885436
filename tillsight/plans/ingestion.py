"""Jobs that ingest invoice lines from other formats and schemas, or export them."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import normalize_types
from tillsight.plans.analysis import CustomerAnalysis
from tillsight.session import run_concurrently
from tillsight.sources import csv_files, csv_ingest, tables
from tillsight.sources.order_book import order_book_lines
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store, job_store


def validate_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input CSV file and report what a load would accept or reject, and why."""
    return csv_ingest.file_report(
        csv_ingest.validate_lines(tables.invoice_csv(spark, data_dir))
    )


def ingest_invoice_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new and corrected CSV files into a typed table, quarantining malformed records."""
    with job_store(spark, output) as store:
        csv_ingest.load_files(store, tables.invoice_csv(spark, data_dir))
    return store.read(csv_ingest.ACCEPTED_TABLE)


def export_invoice_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw invoice history as CSV files with headers, then read the export back."""
    store = Store(spark, output)
    lines = normalize_types(tables.invoice_lines(spark, data_dir))
    csv_files.write_invoice_csv(store, "invoice_export", lines)
    return csv_files.read_exported_csv(store.reopened(), "invoice_export")


def segment_report_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the segment summary from raw CSV files in one run, without fitting any model."""
    with job_store(spark, output) as store, store.transaction():
        validated = csv_ingest.validate_and_materialize(
            tables.invoice_csv(spark, data_dir)
        )
        analysis = CustomerAnalysis(
            csv_ingest.accepted_records(validated), reuse_lines=True
        )
        customers = analysis.segments
        summary, *_ = run_concurrently(
            spark,
            lambda: store.replace("summary", analysis.summary),
            lambda: store.replace("customers", customers, partition_by=["segment"]),
            lambda: store.replace("audit", analysis.audit),
            lambda: store.replace("quarantine", csv_ingest.rejected_records(validated)),
        )
    return summary


def order_book_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment summary from the ``lineitem``, ``orders`` and ``part`` tables."""
    items, orders, parts = (
        tables.read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "part")
    )
    return CustomerAnalysis(materialize(order_book_lines(items, orders, parts))).summary
