"""Column names and types shared across the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(38,4)"

# The eight data columns of an invoice line. Together they form the deduplication key.
DATA_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp_ntz",
    "price": PRICE_TYPE,
    "customer_id": "bigint",
    "country": "string",
}
DATA_COLUMNS = tuple(DATA_TYPES)
# Holds the values of any extra source columns. Part of the deduplication key when present.
OTHER_FIELDS = "other_fields"

# Maps each data column to its header name in invoice CSV files.
CSV_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

MEASURES = ("recency", "frequency", "monetary")
RFM_COLUMNS = ("customer_id", *MEASURES, "aov", "purchase_span", "country")
LOG_COLUMNS = tuple(f"log_{measure}" for measure in MEASURES)
Z_COLUMNS = tuple(f"z_{measure}" for measure in MEASURES)
PCA_COLUMNS = ("pca1", "pca2", "pca3")


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing any of ``columns``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"Missing column in {source_name}: {', '.join(missing)}")
