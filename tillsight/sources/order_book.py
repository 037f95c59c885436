"""Convert a normalized order book (orders, line items and parts) to invoice lines."""

from pyspark.sql import DataFrame

from tillsight.functions.expressions import aliased_exprs
from tillsight.operators.cleaning import CANCELLATION_PREFIX
from tillsight.operators.joins import lookup

RETURNED_FLAG = "R"


def order_book_lines(
    items: DataFrame, orders: DataFrame, parts: DataFrame
) -> DataFrame:
    """Build one raw invoice line per item, mapping returned items to cancellations.

    Items with no matching order or part are kept with nulls in those columns, so that cleaning
    accounts for them like any other incomplete line.
    """
    orders = orders.selectExpr("o_orderkey AS l_orderkey", "o_custkey", "o_orderdate")
    parts = parts.selectExpr("p_partkey AS l_partkey", "p_name", "p_retailprice")
    lines = lookup(items, orders, ["l_orderkey"], "left")
    lines = lookup(lines, parts, ["l_partkey"], "left", key_counts_from=items)
    prefix = f"IF(l_returnflag = '{RETURNED_FLAG}', '{CANCELLATION_PREFIX}', '')"
    return lines.select(
        *aliased_exprs(
            invoice=f"{prefix} || string(l_orderkey)",
            stock_code="string(l_partkey)",
            description="p_name",
            quantity="try_cast(l_quantity AS BIGINT)",
            invoice_ts="CAST(o_orderdate AS TIMESTAMP_NTZ)",
            price="p_retailprice",
            customer_id="o_custkey",
            country="string(NULL)",
        )
    )
