"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.playbook import starter_playbook
from tillsight.schema import DATA_COLUMNS, Z_COLUMNS, require_columns
from tillsight.sources.csv_ingest import read_csv_text
from tillsight.storage.files import Folder

_REQUIRED_COLUMNS = {
    "invoice_lines": ("row_seq", *DATA_COLUMNS),
    "invoice_feed": ("row_seq", "batch_no", "arrived_at", *DATA_COLUMNS),
    "invoice_csv": ("record_id", "file_name", "line_no", "line_text"),
    "product_catalog": ("stock_code", "description", "list_price"),
    "country_weights": ("country", "weight"),
    "cluster_centres": ("model_name", "cluster_no", *Z_COLUMNS),
    "segment_playbook": (
        "segment",
        "color",
        "emoji",
        "value_tier",
        "description",
        "strategy",
        "actions",
        "clv_outlook",
        "risk",
    ),
    "lineitem": ("l_orderkey", "l_partkey", "l_quantity", "l_returnflag"),
    "orders": ("o_orderkey", "o_custkey", "o_orderdate"),
    "part": ("p_partkey", "p_name", "p_retailprice"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the required columns of an input table, raising an error if any are missing."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(table, _REQUIRED_COLUMNS[name], name)
    return table.selectExpr(*_REQUIRED_COLUMNS[name])


def fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the path, size and modification time of a table's files without reading their data."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(f"{data_dir}/{name}.parquet")
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales history; ``row_seq`` is each line's position in the source files."""
    return read_table(spark, data_dir, "invoice_lines")


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines delivered after the history, in batches numbered by ``batch_no``."""
    return read_table(spark, data_dir, "invoice_feed")


def invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV text from the archive table, falling back to the ``*.csv`` files in ``data_dir``."""
    if _has_table(spark, data_dir, "invoice_csv"):
        return read_table(spark, data_dir, "invoice_csv")
    return read_csv_text(spark, f"{data_dir}/*.csv")


def segment_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the marketing guidance per segment, falling back to the starter playbook."""
    if _has_table(spark, data_dir, "segment_playbook"):
        return read_table(spark, data_dir, "segment_playbook")
    return starter_playbook(spark)


def split_into_deliveries(feed: DataFrame, num_splits: int = 3) -> dict[int, DataFrame]:
    """Split a feed into up to ``num_splits`` ordered batch ranges, keyed by last batch number."""
    min_batch, max_batch = feed.selectExpr("min(batch_no)", "max(batch_no)").first()
    if min_batch is None:
        return {}
    num_batches = max_batch - min_batch + 1
    boundaries = sorted(
        {min_batch + num_batches * i // num_splits for i in range(num_splits + 1)}
    )
    return {
        end - 1: feed.filter(f"batch_no BETWEEN {start} AND {end - 1}")
        for start, end in pairwise(boundaries)
    }


def _has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return f"{name}.parquet" in Folder(spark, data_dir)
