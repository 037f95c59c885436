"""Dashboard payloads (segment detail and overview), built from stored results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.functions.frames import create_small_df, union_by_name, top_per_group
from tillsight.operators.customer_lists import PAGE_SIZE


def first_customers_per_segment(
    customers: DataFrame, names: Sequence[str], n: int = PAGE_SIZE
) -> DataFrame:
    """Return the ``n`` customers with the lowest IDs in each of the named segments."""
    filtered = customers.filter(col("segment").isin(list(names)))
    return top_per_group(filtered, "segment", ["customer_id"], n).drop("place")


def segment_detail(
    names: Sequence[str],
    customers: DataFrame,
    playbook: DataFrame,
    summary: DataFrame,
    top_products: DataFrame,
) -> DataFrame:
    """Return one row per named segment: first page of customers, playbook, stats and top products.

    Unknown segment names yield empty arrays and null structs.
    """

    def get_value_columns(df: DataFrame) -> list[str]:
        return [column for column in df.columns if column != "segment"]

    def as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "segment", f"struct({comma_separated(get_value_columns(df))}) AS {alias}"
        )

    payload = create_small_df(
        customers.sparkSession, zip(dict.fromkeys(names)), "segment string"
    )
    sections = (
        first_customers_per_segment(customers, names)
        .groupBy("segment")
        .agg(
            *aliased_exprs(
                customers=_sorted_list_sql(
                    get_value_columns(customers), ["customer_id"]
                )
            )
        ),
        as_struct(playbook, "meta"),
        as_struct(summary, "stats"),
        top_products.groupBy("segment").agg(
            *aliased_exprs(
                top_products=_sorted_list_sql(["description", "revenue"], ["place"])
            )
        ),
    )
    for section in sections:
        payload = payload.join(section, "segment", "left")
    return payload.withColumns(
        {
            name: expr(f"coalesce({name}, array())")
            for name in ("customers", "top_products")
        }
    )


def overview(
    reports: Mapping[str, DataFrame], sort_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row with each report as an array of structs, ordered by its ``sort_columns``.

    Reports must be bounded in size, so do not pass the full customer table.
    """
    report_arrays = (
        report.agg(
            *aliased_exprs(
                **{name: _sorted_list_sql(report.columns, sort_columns[name])}
            )
        )
        for name, report in reports.items()
    )
    return union_by_name(*report_arrays).agg(
        *aliased_exprs(**{name: f"first({name}, true)" for name in reports})
    )


def _sorted_list_sql(columns: Sequence[str], sort_columns: Sequence[str]) -> str:
    entry = f"struct(struct({comma_separated(sort_columns)}) AS position, struct({comma_separated(columns)}) AS record)"
    return f"sort_array(collect_list({entry})).record"
