"""Cohort analysis of retention and repeat purchases, by month of first purchase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions.expressions import (
    month_label,
    month_start,
    aliased_exprs,
    whole_days,
)
from tillsight.functions.frames import top_per_group


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by cohort and months since first purchase.

    Lines are first aggregated to one row per customer and month, so the size of each window
    partition is bounded by the number of months.
    """
    monthly_activity = (
        lines.filter("invoice_ts IS NOT NULL")
        .groupBy("customer_id", *aliased_exprs(month=month_start("invoice_ts")))
        .agg(*aliased_exprs(spend="sum(line_total)"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort")
    )
    return (
        monthly_activity.groupBy("cohort", "month")
        .agg(*aliased_exprs(active="count(*)", revenue="double(sum(spend))"))
        .selectExpr(
            "*",
            "first(active) OVER (PARTITION BY cohort ORDER BY month) AS cohort_size",
        )
        .selectExpr(
            f"{month_label('cohort')} AS cohort_month",
            "int(months_between(month, cohort)) AS months_since",
            "cohort_size",
            "active AS active_customers",
            "active / cohort_size AS retention",
            "revenue",
        )
    )


def repeat_purchase_rates(
    sales: DataFrame, horizon_days: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Count each cohort's repeat customers, overall and within each horizon.

    Also returns the median gap between first and second orders. Gaps are in whole days, so the
    exact median needs one counter per day of history rather than one per customer.
    """
    orders = (
        sales.filter("invoice IS NOT NULL AND invoice_ts IS NOT NULL")
        .groupBy("customer_id", "invoice")
        .agg(*aliased_exprs(ordered_at="min(invoice_ts)"))
    )
    gap_days_sql = (
        f"IF(count(*) = 2, {whole_days('min(ordered_at)', 'max(ordered_at)')}, NULL)"
    )
    return (
        top_per_group(orders, "customer_id", ["ordered_at"], 2)
        .groupBy("customer_id")
        .agg(
            *aliased_exprs(
                cohort_month=month_start("min(ordered_at)"), gap=gap_days_sql
            )
        )
        .groupBy("cohort_month")
        .agg(
            *aliased_exprs(
                customers="count(*)",
                repeaters="count(gap)",
                **{
                    f"within_{days}": f"count_if(gap <= {int(days)})"
                    for days in horizon_days
                },
                median_gap="percentile(gap, 0.5)",
            )
        )
        .withColumn("cohort_month", expr(month_label("cohort_month")))
    )
