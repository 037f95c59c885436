"""Jobs that clean the sales history and audit the dropped lines."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import audit, cleaning
from tillsight.sources import tables
from tillsight.storage.store import Store


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw invoice lines, and write the resulting sales table and its audit."""
    raw = tables.invoice_lines(spark, data_dir)
    store = Store(spark, output)
    with store.transaction():
        lines = store.replace("clean_lines", cleaning.clean_lines(raw))
        store.replace("audit", audit.cleaning_audit(raw, lines))
    return lines


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each cleaning rule, and profile the lines that remain."""
    raw = tables.invoice_lines(spark, data_dir)
    return audit.cleaning_audit(raw, cleaning.clean_lines(raw))


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every dropped line with its reason, so that the source can be corrected."""
    dropped = cleaning.get_dropped_lines(tables.invoice_lines(spark, data_dir))
    quarantined = Store(spark, output).replace("quarantine", dropped)
    return quarantined.select(
        "row_seq", "invoice", "customer_id", "reason", "kept_row_seq"
    )


def monthly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped lines by month and country."""
    raw = tables.invoice_lines(spark, data_dir)
    return audit.quality_by_month(raw, cleaning.clean_lines(raw))
