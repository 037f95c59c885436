"""Jobs that report on sales by segment, country, month, order and cohort."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, cohorts, returns, revenue
from tillsight.plans.analysis import analyze_history
from tillsight.sources import tables
from tillsight.storage.store import Store, job_store


def lines_with_segment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write cleaned lines enriched with the customer's segment, for downstream reports."""
    with job_store(spark, output) as store:
        analysis = analyze_history(spark, data_dir, reuse_lines=True)
        enriched_lines = revenue.lines_with_segment(analysis.lines, analysis.segments)
        return store.replace("segment_lines", enriched_lines)


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each segment."""
    analysis = analyze_history(spark, data_dir, reuse_lines=True)
    return revenue.top_products(analysis.lines, analysis.segments)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten destination countries by revenue."""
    return revenue.top_countries(analyze_history(spark, data_dir).lines)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by calendar month."""
    return revenue.monthly_revenue(analyze_history(spark, data_dir).lines)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue changes to gained, expanding, contracting and lost customers."""
    return revenue.revenue_bridge(analyze_history(spark, data_dir).lines)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute exact totals for every dashboard filter over segment, country and month."""
    analysis = analyze_history(spark, data_dir, reuse_lines=True)
    return revenue.revenue_cube(analysis.lines, analysis.segments)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write buyer sketches per country and month, and roll them up to estimate distinct counts."""
    analysis = analyze_history(spark, data_dir)
    sketches = revenue.buyer_sketches(analysis.lines, analysis.raw.count())
    return revenue.active_customers(
        Store(spark, output).replace("buyer_sketches", sketches)
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to order level, flagging invoice numbers shared by multiple customers."""
    return revenue.invoice_totals(analyze_history(spark, data_dir).lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and spend over time for each monthly acquisition cohort."""
    return cohorts.cohort_retention(analyze_history(spark, data_dir).lines)


def repeat_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new customers who order again within 30, 60 and 90 days."""
    return cohorts.repeat_purchase_rates(
        cleaning.sales(tables.invoice_lines(spark, data_dir))
    )


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the customer's most recent prior purchase of that product."""
    return returns.match_cancellations(tables.invoice_lines(spark, data_dir))


def net_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend net of cancellations."""
    return returns.net_spend(tables.invoice_lines(spark, data_dir))
