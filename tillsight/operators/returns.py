"""Match cancellations to sales and compute net spend. Customer features exclude cancellations."""

from pyspark.sql import DataFrame

from tillsight.functions.expressions import aliased_exprs, whole_days
from tillsight.functions.frames import union_by_name
from tillsight.operators import cleaning
from tillsight.operators.joins import lookup
from tillsight.schema import AMOUNT_TYPE
from tillsight.storage.scratch import materialize

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Match each cancellation to the customer's latest sale of that product at or before it."""
    cancellations = materialize(
        cleaning.drop_duplicate_lines(cleaning.filter_cancellations(raw)).select(
            "row_seq", *_CUSTOMER_PRODUCT_KEYS, "invoice_ts"
        )
    )
    is_matchable = "stock_code IS NOT NULL AND invoice_ts IS NOT NULL"
    lookup_keys = cancellations.filter(is_matchable).select(
        *_CUSTOMER_PRODUCT_KEYS, "invoice_ts"
    )
    # No need to deduplicate sales: ties are broken by the lowest row_seq.
    sales = cleaning.sales(raw).filter(is_matchable)
    sales = sales.select(*_CUSTOMER_PRODUCT_KEYS, "invoice_ts", "row_seq", "invoice")
    sales = lookup(
        sales,
        lookup_keys.select(*_CUSTOMER_PRODUCT_KEYS).distinct(),
        _CUSTOMER_PRODUCT_KEYS,
        "left_semi",
    )
    matches = materialize(_latest_sales_as_of(lookup_keys, sales))
    return lookup(
        cancellations, matches, [*_CUSTOMER_PRODUCT_KEYS, "invoice_ts"], "left"
    ).selectExpr(
        "row_seq",
        *_CUSTOMER_PRODUCT_KEYS,
        "sale.row_seq AS sale_row_seq",
        "sale.invoice AS sale_invoice",
        f"{whole_days('sale.invoice_ts', 'invoice_ts')} AS days_after",
    )


def net_spend(raw: DataFrame) -> DataFrame:
    """Compute each customer's gross spend and their spend net of cancellations."""
    credits = cleaning.filter_cancellations(raw).filter("quantity <> 0 AND price > 0")
    lines = cleaning.drop_duplicate_lines(
        union_by_name(cleaning.sales(raw), credits), order=()
    )
    is_credit = f"startswith(invoice, '{cleaning.CANCELLATION_PREFIX}')"
    totals = {
        "gross_spend": f"sum(IF({is_credit}, 0, line_total))",
        "credited": f"sum(IF({is_credit}, abs(line_total), 0))",
        "net_spend": f"sum(IF({is_credit}, -abs(line_total), line_total))",
    }
    return (
        cleaning.with_line_total(lines)
        .groupBy("customer_id")
        .agg(
            *aliased_exprs(
                **{
                    name: f"CAST({sql} AS {AMOUNT_TYPE})"
                    for name, sql in totals.items()
                }
            ),
            *aliased_exprs(credit_lines=f"count_if({is_credit})"),
        )
    )


def _latest_sales_as_of(lookup_keys: DataFrame, sales: DataFrame) -> DataFrame:
    """As-of join each customer, product and timestamp to the latest ``sale`` at or before it.

    Sales and lookup keys are unioned into one timeline, bucketed by hour so that a hot customer-
    product key cannot overload a task. Each lookup takes the latest sale so far in its own hour,
    falling back to the last sale of an earlier hour. This avoids a many-to-many join.
    """
    hour_sql = (
        "(invoice_ts - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL '1' HOUR"
    )
    timeline = union_by_name(
        lookup_keys.selectExpr("*", "true AS asked"),
        sales.selectExpr(
            *_CUSTOMER_PRODUCT_KEYS,
            "invoice_ts",
            "struct(invoice_ts, row_seq, invoice) AS sale",
        ),
    )
    events = timeline.groupBy(*_CUSTOMER_PRODUCT_KEYS, "invoice_ts").agg(
        *aliased_exprs(asked="max(asked)", sale="min(sale)")
    )
    events = materialize(events).selectExpr("*", f"{hour_sql} AS hour")

    carried_forward = (
        events.groupBy(*_CUSTOMER_PRODUCT_KEYS, "hour")
        .agg(*aliased_exprs(closing="max(sale)"))
        .selectExpr(
            *_CUSTOMER_PRODUCT_KEYS,
            "hour",
            """max(closing) OVER (PARTITION BY customer_id, stock_code ORDER BY hour
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sale""",
        )
    )
    return (
        union_by_name(events, carried_forward)
        .selectExpr(
            *_CUSTOMER_PRODUCT_KEYS,
            "invoice_ts",
            "asked",
            """max(sale) OVER (PARTITION BY customer_id, stock_code, hour
                   ORDER BY invoice_ts NULLS FIRST ROWS UNBOUNDED PRECEDING) AS sale""",
        )
        .filter("asked AND sale IS NOT NULL")
        .drop("asked")
    )
