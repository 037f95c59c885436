"""Data quality audits: dropped row counts per cleaning rule and a profile of the clean lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillsight.functions.expressions import (
    day_label,
    month_label,
    month_start,
    aliased_exprs,
    round_scaled,
)
from tillsight.functions.frames import create_small_df, union_by_name
from tillsight.operators import cleaning, rfm
from tillsight.schema import AMOUNT_TYPE

# Aggregates over raw lines tagged with their failed rule: total rows and rows dropped per rule.
RULE_COUNTS = {
    "raw_rows": "count(*)",
    "dropped_missing_cid": f"count_if(reason = '{cleaning.MISSING_CUSTOMER}')",
    "dropped_cancellations": f"count_if(reason = '{cleaning.CANCELLATION}')",
    "dropped_bad_qty_price": f"count_if(reason = '{cleaning.BAD_QUANTITY_OR_PRICE}')",
}
_DROP_COUNT_COLUMNS = (
    "dropped_missing_cid",
    "dropped_cancellations",
    "dropped_bad_qty_price",
)
_PROFILE_COLUMNS = (
    "clean_rows",
    "clean_customers",
    "date_min",
    "date_max",
    "total_revenue",
    "countries",
)
# Rows that passed the row-level rules but are missing from the clean output are duplicates.
_DUPLICATE_COUNT_EXPR = (
    f"raw_rows - {' - '.join(_DROP_COUNT_COLUMNS)} - clean_rows AS dropped_duplicates"
)


def dataset_profile(lines: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Profile the clean lines in one row: row count, customers, date range, revenue and countries.

    If their ``monthly_activity`` is passed as ``activity``, ``lines`` is not scanned.
    """
    customer_totals = (
        rfm.partial_totals(lines, lines="count(*)") if activity is None else activity
    )
    return customer_totals.agg(
        *aliased_exprs(
            clean_rows="coalesce(sum(lines), 0)",
            clean_customers="count(DISTINCT customer_id)",
            date_min=day_label("min(first_ts)"),
            date_max=day_label("max(last_ts)"),
            total_revenue=round_scaled("coalesce(sum(spend), 0)", 2),
            countries="count(DISTINCT home.country)",
        )
    )


def cleaning_audit(
    raw: DataFrame, lines: DataFrame, activity: DataFrame | None = None
) -> DataFrame:
    """Return one row with drop counts by first failed rule and a profile of the clean lines.

    ``lines`` are the clean lines of ``raw``; pass a materialized copy to avoid cleaning twice.
    """
    rule_counts = (
        cleaning.with_failed_rule(raw)
        .groupBy("customer_id")
        .agg(*aliased_exprs(**RULE_COUNTS))
        .agg(
            *aliased_exprs(
                raw_customers="count(customer_id)", **_sum_exprs(*RULE_COUNTS)
            )
        )
    )
    metrics = union_by_name(rule_counts, dataset_profile(lines, activity))
    return select_audit_columns(
        metrics.agg(
            *aliased_exprs(**{name: f"max({name})" for name in metrics.columns})
        )
    )


def select_audit_columns(metrics: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the audit metrics in report order and derive the duplicate count from them."""
    return metrics.selectExpr(
        "raw_rows",
        "raw_customers",
        *_DROP_COUNT_COLUMNS,
        _DUPLICATE_COUNT_EXPR,
        *_PROFILE_COLUMNS,
        *keep,
    )


def quality_by_month(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the audit row counts and the drop rate for each month and country."""
    keys = [*aliased_exprs(month=month_start("invoice_ts")), "country"]
    rule_counts = (
        cleaning.with_failed_rule(raw).groupBy(*keys).agg(*aliased_exprs(**RULE_COUNTS))
    )
    clean_counts = lines.groupBy(*keys).agg(*aliased_exprs(clean_rows="count(*)"))
    return (
        union_by_name(rule_counts, clean_counts)
        .groupBy("month", "country")
        .agg(*aliased_exprs(**_sum_exprs(*RULE_COUNTS, "clean_rows")))
        .selectExpr(
            f"{month_label('month')} AS month",
            "country",
            *RULE_COUNTS,
            _DUPLICATE_COUNT_EXPR,
            "clean_rows",
            "(raw_rows - clean_rows) / raw_rows AS drop_rate",
        )
    )


def control_totals(
    tables: Mapping[str, DataFrame], amount_columns: Mapping[str, str]
) -> DataFrame:
    """Return each table's ``name``, ``row_count`` and ``amount`` for reconciliation.

    ``amount`` is the sum of the table's amount column, or null if it has none or is empty.
    """
    spark = next(iter(tables.values())).sparkSession
    amounts = (
        table.selectExpr(
            f"'{name}' AS name",
            "true AS is_row",
            f"CAST({amount_columns.get(name, 'NULL')} AS {AMOUNT_TYPE}) AS amount",
        )
        for name, table in tables.items()
    )
    return (
        union_by_name(create_small_df(spark, zip(tables), "name string"), *amounts)
        .groupBy("name")
        .agg(*aliased_exprs(row_count="count(is_row)", amount="double(sum(amount))"))
    )


def _sum_exprs(*columns: str) -> dict[str, str]:
    return {column: f"coalesce(sum({column}), 0)" for column in columns}
