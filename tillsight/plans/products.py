"""Product analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import baskets, cleaning, products
from tillsight.sources import tables


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are bought together, with confidence and lift, as bundle candidates."""
    return baskets.basket_pairs(cleaning.sales(tables.invoice_lines(spark, data_dir)))


def catalog_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unknown codes, unsold products and prices deviating from the catalog by over 10%."""
    lines = cleaning.clean_lines(tables.invoice_lines(spark, data_dir))
    return products.check_catalog_prices(
        lines, tables.read_table(spark, data_dir, "product_catalog")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared or changed names to consolidate revenue per product."""
    return products.group_linked_stock_codes(
        cleaning.clean_lines(tables.invoice_lines(spark, data_dir))
    )
