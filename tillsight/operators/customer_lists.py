"""Customer sampling, pagination and ranking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.functions.expressions import cents_to_decimal, aliased_exprs
from tillsight.functions.frames import top_per_group
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import running_totals
from tillsight.storage.scratch import materialize

PAGE_SIZE = 500
SAMPLE_SIZE = 2000


def sample_customers(
    customers: DataFrame, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` customers, or all if fewer exist; deterministic for a given seed."""
    random_key = expr(KeyedRandom(("customer_id",), seed).bits("sample"))
    return customers.orderBy(random_key, "customer_id").limit(n)


def paginate(customers: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``page_no`` and ``place`` (position on the page) per segment, ordered by customer ID."""
    numbered = running_totals(customers, "customer_id", ["segment"], rows="1L")
    return numbered.selectExpr(
        *customers.columns,
        f"(running_rows - 1) DIV {int(page_size)} + 1 AS page_no",
        f"int((running_rows - 1) % {int(page_size)} + 1) AS place",
    )


def spend_concentration(rfm: DataFrame) -> DataFrame:
    """Rank customers by spend, with the cumulative share of customers and revenue at each rank.

    Ranks distinct amounts rather than customers, so even a very common amount is a single row.
    """
    amounts = rfm.groupBy("monetary").agg(
        *aliased_exprs(
            spenders="count(*)", spent=f"sum({cents_to_decimal('monetary')})"
        )
    )
    cumulative = running_totals(
        amounts, desc("monetary"), customers="spenders", revenue="spent"
    )
    spend_ranks = cumulative.select(
        "monetary",
        *aliased_exprs(
            spend_rank="running_customers - spenders + 1",
            customer_fraction="running_customers / total_customers",
            revenue_fraction="try_divide(double(running_revenue), double(total_revenue))",
        ),
    )
    customers = lookup(
        rfm.select("customer_id", "monetary"), materialize(spend_ranks), ["monetary"]
    )
    return customers.select("customer_id", *spend_ranks.columns)


def filter_lines_by_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter raw or cleaned lines to the given customers."""
    return lookup(lines, customers.select("customer_id"), ["customer_id"], "left_semi")


def top_products_per_customer(lines: DataFrame, n: int = 3) -> DataFrame:
    """Return each customer's top ``n`` products by spend."""
    product_spend = (
        lines.filter("description IS NOT NULL")
        .groupBy("customer_id", "description")
        .agg(*aliased_exprs(spend="sum(line_total)", last_bought="max(invoice_ts)"))
    )
    return top_per_group(
        product_spend, "customer_id", [desc("spend"), "description"], n
    ).selectExpr(
        "customer_id", "place", "description", "double(spend) AS spend", "last_bought"
    )
