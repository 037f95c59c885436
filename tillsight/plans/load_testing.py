"""Jobs that generate load-test data from the real customer list."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, load_testing
from tillsight.sources import tables
from tillsight.sources.csv_files import write_invoice_csv
from tillsight.storage.store import Store


def assign_weighted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each known customer a cohort and country using deterministic weighted sampling."""
    lines = cleaning.drop_missing_customers(tables.invoice_lines(spark, data_dir))
    weights = tables.read_table(spark, data_dir, "country_weights")
    return load_testing.assign_profiles(lines.select("customer_id").distinct(), weights)


def expand_load_test_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate synthetic invoice lines from the customer list and write them as CSV."""
    profiles = assign_weighted_categories(spark, data_dir)
    catalog = tables.read_table(spark, data_dir, "product_catalog")
    lines = load_testing.expand_to_lines(profiles, catalog)
    write_invoice_csv(Store(spark, output), "load_test_lines", lines)
    return lines


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel about 2% of the cleaned lines and anonymise about 1%, to test cleaning at scale."""
    return load_testing.inject_defects(
        cleaning.clean_lines(tables.invoice_lines(spark, data_dir))
    )
