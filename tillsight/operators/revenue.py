"""Aggregate revenue from cleaned lines by product, country, month, order and segment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillsight.functions.expressions import (
    calendar_day,
    comma_separated,
    month_label,
    month_start,
    aliased_exprs,
)
from tillsight.functions.frames import top_per_group
from tillsight.operators.joins import lookup
from tillsight.operators.segments import SEGMENTS
from tillsight.operators.tagging import join_label
from tillsight.session import max_rows_per_task
from tillsight.storage.scratch import materialize

# Sketches of 2**14 registers: about 16 KB each at most, with a standard error below 1%.
_SKETCH_PRECISION = 14


def lines_with_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Tag every row with the current segment of its customer."""
    return join_label(lines, customers, "customer_id", "segment", SEGMENTS)


def top_products(lines: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue per segment, identifying products by description."""
    product_lines = lines.filter("description IS NOT NULL")
    revenue = (
        lines_with_segment(
            product_lines.select("customer_id", "description", "line_total"), customers
        )
        .groupBy("segment", "description")
        .agg(*aliased_exprs(revenue="sum(line_total)"))
    )
    top_n = top_per_group(revenue, "segment", [desc("revenue"), "description"], n)
    return top_n.selectExpr(
        "segment", "description", "place", "double(revenue) AS revenue"
    )


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` countries by revenue, using each line's destination country."""
    return (
        lines.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(*aliased_exprs(total="sum(line_total)"))
        .orderBy(desc("total"), "country")
        .limit(n)
        .selectExpr(
            "country",
            "row_number() OVER (ORDER BY total DESC, country) AS place",
            "double(total) AS revenue",
        )
    )


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Return line count and exact revenue per calendar month; undated lines have a null month."""
    return (
        lines.groupBy(*aliased_exprs(month=month_start("invoice_ts")))
        .agg(*aliased_exprs(lines="count(*)", revenue="sum(line_total)"))
        .selectExpr(f"{month_label('month')} AS month", "lines", "revenue")
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Return monthly revenue in chronological order, omitting months without sales."""
    return (
        monthly_totals(lines)
        .selectExpr("month", "double(revenue) AS revenue")
        .orderBy("month")
    )


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Break down each month's customers and revenue by month-over-month ``movement``."""
    monthly_spend = materialize(
        lines.filter("invoice_ts IS NOT NULL")
        .groupBy("customer_id", *aliased_exprs(month=month_start("invoice_ts")))
        .agg(*aliased_exprs(spent="sum(line_total)"))
    )
    last_month = calendar_day(monthly_spend.selectExpr("max(month)").first()[0])
    # Each window partition holds one row per month, regardless of the customer's purchase volume.
    customer_window = "OVER (PARTITION BY customer_id ORDER BY month)"
    lag_lead_cols = aliased_exprs(
        away=f"months_between(month, lag(month) {customer_window})",
        earlier=f"lag(spent) {customer_window}",
        stays=f"lead(month) {customer_window} <=> add_months(month, 1)",
    )
    movement = """CASE WHEN away IS NULL THEN 'new' WHEN away > 1 THEN 'returned'
                       WHEN spent > earlier THEN 'grew' WHEN spent < earlier THEN 'shrank'
                       ELSE 'steady' END"""
    return (
        monthly_spend.select("month", "spent", *lag_lead_cols)
        .selectExpr(f"""stack(2, month, {movement}, IF(away = 1, earlier, NULL), spent,
                         add_months(month, 1), IF(stays, NULL, 'lapsed'), spent, NULL)
                AS (month, movement, before, now)""")
        .filter(f"movement IS NOT NULL AND month <= {last_month}")
        .groupBy(*aliased_exprs(month=month_label("month")), "movement")
        .agg(
            *aliased_exprs(
                customers="count(*)",
                revenue_before="double(coalesce(sum(before), 0))",
                revenue="double(coalesce(sum(now), 0))",
                revenue_change="double(coalesce(sum(now), 0) - coalesce(sum(before), 0))",
            )
        )
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate by customer and invoice, flagging invoice numbers shared between customers."""
    orders = materialize(
        lines.filter("invoice IS NOT NULL")
        .groupBy("customer_id", "invoice")
        .agg(
            *aliased_exprs(
                ordered_at="min(invoice_ts)",
                lines="count(*)",
                products="count(DISTINCT stock_code)",
                units="try_sum(quantity)",
                revenue="double(sum(line_total))",
            )
        )
    )
    shared_invoices = materialize(orders.groupBy("invoice").count().filter("count > 1"))
    return lookup(orders, shared_invoices, ["invoice"], "left").selectExpr(
        *orders.columns, "count IS NOT NULL AS number_shared"
    )


def revenue_cube(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of lines, revenue, customers and invoices by segment, country and month.

    Distinct counts are not additive across countries or months, so those dimensions are cubed per
    invoice and then per customer. Each customer has one segment, so all measures are additive from
    there, and segments are joined to this much smaller aggregate rather than to the lines.
    """
    totals = aliased_exprs(lines="sum(lines)", revenue="sum(revenue)")
    invoice_keys = ["customer_id", "invoice"]
    cell_keys = ["grain", "country", "month"]
    per_invoice = (
        lines.groupBy(
            *invoice_keys, "country", *aliased_exprs(month=month_start("invoice_ts"))
        )
        .agg(*aliased_exprs(lines="count(*)", revenue="sum(line_total)"))
        .groupingSets(
            [
                invoice_keys,
                [*invoice_keys, "country"],
                [*invoice_keys, "month"],
                [*invoice_keys, "country", "month"],
            ],
            *invoice_keys,
            "country",
            "month",
        )
        .agg(*aliased_exprs(grain=_grouping_set_name_sql("country", "month")), *totals)
    )
    per_customer = per_invoice.groupBy("customer_id", *cell_keys).agg(
        *totals, *aliased_exprs(invoices="count(invoice)")
    )
    customer_segments = customers.select("customer_id", "segment")
    return (
        lookup(per_customer, customer_segments, ["customer_id"], key_counts_from=lines)
        .groupingSets([cell_keys, [*cell_keys, "segment"]], *cell_keys, "segment")
        .agg(*totals, *aliased_exprs(customers="count(*)", invoices="sum(invoices)"))
        .selectExpr(
            """IF(segment IS NULL, coalesce(grain, 'total'), concat_ws('+', 'segment', grain))
               AS grain""",
            "segment",
            "country",
            f"{month_label('month')} AS month",
            "lines",
            "double(revenue) AS revenue",
            "customers",
            "invoices",
        )
    )


def buyer_sketches(lines: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of buyers per country and month.

    Spark sorts the input when aggregating many sketches. If ``estimated_rows`` exceeds the per-task
    row limit, the lines are therefore pre-aggregated to one row per buyer in each group.
    """
    keys = ["country", "month", "customer_id"]
    activity = lines.select(
        "country", "customer_id", *aliased_exprs(month=month_start("invoice_ts"))
    )
    if estimated_rows > max_rows_per_task(lines.sparkSession):
        activity = activity.groupBy(*keys).agg(*aliased_exprs(lines="count(*)"))
    else:
        activity = activity.select(*keys, *aliased_exprs(lines="1L"))
    return (
        activity.groupBy("country", "month")
        .agg(
            *aliased_exprs(
                lines="sum(lines)",
                buyers=f"hll_sketch_agg(customer_id, {_SKETCH_PRECISION})",
            )
        )
        .withColumn("month", expr(month_label("month")))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct buyers by country, by month, by both and overall."""
    return (
        sketches.cube("country", "month")
        .agg(
            *aliased_exprs(
                grain=f"coalesce({_grouping_set_name_sql('country', 'month')}, 'total')",
                lines="sum(lines)",
                customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
        .select("grain", "country", "month", "lines", "customers")
    )


def _grouping_set_name_sql(*dimensions: str) -> str:
    """Return SQL for a grouping set's dimension names joined by '+', or null if it has none."""
    names = comma_separated(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    return f"nullif(concat_ws('+', {names}), '')"
