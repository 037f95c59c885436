"""Customer totals are aggregated without sorting the invoice lines."""

from tests.datasets import make_feed_row, make_df
from tests.support import physical_plan, collect_sorted_rows
from tillsight.operators import cleaning, rfm


def test_home_country_comes_from_first_batch_without_sort_aggregate(spark):
    batch_countries = [(2, "Chile"), (1, None), (1, "Peru"), (1, "Chile"), (2, "Peru")]
    feed = make_df(
        spark,
        [make_feed_row(batch, country=name) for batch, name in batch_countries],
        "invoice_feed",
    )
    partial_totals = rfm.partial_totals(
        cleaning.with_line_total(cleaning.sales(feed)), frequency="0L"
    )
    assert "SortAggregate" not in physical_plan(partial_totals)
    assert collect_sorted_rows(
        rfm.combine_totals(partial_totals), "home.country", "spend"
    ) == [("Peru", 50)]


def test_order_counts_are_preaggregated_per_customer(spark):
    orders = spark.range(100).selectExpr(
        "id % 2 AS customer_id", "string(id) AS invoice"
    )
    assert collect_sorted_rows(rfm.order_counts(orders)) == [(0, 50), (1, 50)]
