"""Validate sale prices against the catalogue and group related stock codes."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillsight.functions.expressions import aliased_exprs
from tillsight.functions.frames import union_by_name
from tillsight.operators.components import connected_components
from tillsight.operators.joins import lookup
from tillsight.schema import PRICE_TYPE
from tillsight.storage.scratch import materialize


def check_catalog_prices(
    lines: DataFrame, catalog: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Total the sales per sold or listed code, and count lines outside the list price tolerance."""
    list_prices = catalog.selectExpr(
        "stock_code", f"try_cast(list_price AS {PRICE_TYPE}) AS list_price"
    )
    price_points = materialize(
        lines.filter("stock_code IS NOT NULL")
        .groupBy("stock_code", "price")
        .agg(*aliased_exprs(lines="count(*)", revenue="sum(line_total)"))
    )

    def line_count_sql(condition: str) -> str:
        return f"IF(max(list_price) > 0, sum(IF({condition}, lines, 0)), NULL)"

    # Union with the catalogue to include products with no sales.
    return (
        union_by_name(
            lookup(price_points, list_prices, ["stock_code"], "left"),
            list_prices.selectExpr("*", "true AS listed"),
        )
        .groupBy("stock_code")
        .agg(
            *aliased_exprs(
                in_catalog="count(listed) > 0",
                lines="coalesce(sum(lines), 0)",
                revenue="coalesce(double(sum(revenue)), 0D)",
                below_list=line_count_sql(f"price < list_price * {1 - tolerance}"),
                above_list=line_count_sql(f"price > list_price * {1 + tolerance}"),
            )
        )
    )


def group_linked_stock_codes(
    lines: DataFrame, min_share: Decimal = Decimal("0.1")
) -> DataFrame:
    """Group stock codes that are linked, directly or transitively, by a shared description.

    A description counts only if it appears on at least ``min_share`` of a code's lines, so that a
    one-off note entered for two products does not merge them.
    """
    description_totals = materialize(
        lines.filter("stock_code IS NOT NULL")
        .groupBy("stock_code", "description")
        .agg(*aliased_exprs(lines="count(*)", revenue="sum(line_total)"))
    )
    code_totals = materialize(
        description_totals.groupBy("stock_code").agg(
            *aliased_exprs(all_lines="sum(lines)", revenue="sum(revenue)")
        )
    )
    valid_descriptions = lookup(
        description_totals, code_totals.drop("revenue"), ["stock_code"]
    ).filter(f"lines >= all_lines * {min_share} AND trim(description) <> ''")
    # Link each code to the smallest code with the same description to avoid generating all pairs.
    min_codes = valid_descriptions.groupBy("description").agg(
        *aliased_exprs(other="min(stock_code)", codes="count(*)")
    )
    edges = lookup(
        valid_descriptions, materialize(min_codes.filter("codes > 1")), ["description"]
    )
    components = connected_components(edges.selectExpr("stock_code AS node", "other"))

    members = code_totals.join(
        components.withColumnRenamed("node", "stock_code"), "stock_code", "left"
    )
    members = members.selectExpr("*", "coalesce(root, stock_code) AS group_code")
    group_totals = members.groupBy("group_code").agg(
        *aliased_exprs(group_size="count(*)", group_revenue="double(sum(revenue))")
    )
    enriched = lookup(members, materialize(group_totals), ["group_code"])
    return enriched.select("stock_code", *group_totals.columns)
