"""Check reports against hand-calculated results for a synthetic shop with one customer per segment.

    customer  country  recency  frequency  spend  segment
           1   Norway        1          3    300  Champions
           2   Norway        6          2     40  Loyal Customers
           3    Chile        9          1     40  Promising
           4    Chile       61          2    200  At-Risk
           5        -       69          1     10  Hibernating
           6        -        -          1     30  Needs Attention

The quartiles are 6, 9 and 61 days; 1, 1.5 and 2 orders; and a spend of 32.5, 40 and 160.
"""

from datetime import date, timedelta

import pytest

from tests.datasets import START, make_feed_row, line, write_tables
from tests.support import collect_sorted_rows
from tillsight.operators.segments import (
    AT_RISK,
    CHAMPIONS,
    HIBERNATING,
    LOYAL,
    NEEDS_ATTENTION,
    PROMISING,
    SEGMENTS,
)
from tillsight.plans import (
    cleaning,
    clustering,
    history,
    ingestion,
    publishing,
    sales,
    segmentation,
)
from tillsight.streaming.revenue import stream_segment_revenue


def timestamp_for_day(day: int):
    return START + timedelta(days=day)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    def make_at_risk_line(invoice, day, stock_code, description, price) -> dict:
        product = {"stock_code": stock_code, "description": description, "price": price}
        return line(customer_id=4, country="Chile", invoice=invoice, day=day, **product)

    lines = [
        *(
            line(invoice=f"INV{n}", day=day, price=100.0)
            for n, day in enumerate((0, 40, 70), 1)
        ),
        line(customer_id=2, invoice="INV4", day=35, price=20.0),
        line(customer_id=2, invoice="INV5", day=65, price=20.0),
        line(customer_id=3, invoice="INV6", day=62, price=40.0, country="Chile"),
        make_at_risk_line("INV7", 1, "P2", "Mug", 50.0),
        make_at_risk_line("INV7", 1, "P3", "Bowl", 50.0),
        make_at_risk_line("INV8", 10, "P4", "Vase", 80.0),
        make_at_risk_line("INV8", 10, "P4", "Jug", 10.0),
        make_at_risk_line("INV8", 9, None, None, 10.0),
        line(customer_id=5, invoice="INV1", day=2, country=None),
        line(customer_id=6, invoice="INV9", invoice_ts=None, quantity=3, country=None),
        *(
            line(customer_id=None),
            line(invoice="C1"),
            line(quantity=0),
            line(price=100.0),
        ),
    ]
    feed = [make_feed_row(batch, day=day) for batch, day in ((1, 70), (1, 71), (2, 71))]
    feed += [
        make_feed_row(2, day=76, quantity=2),
        make_feed_row(2, day=77, customer_id=9),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        invoice_lines=lines,
        invoice_feed=[*feed, make_feed_row(1, invoice_ts=None)],
        # Low and high spenders. The third centroid ties with the second, so its cluster is empty.
        cluster_centres=[
            ("spend", n, 0.0, 0.0, z) for n, z in enumerate((-1.0, 1.0, 1.0))
        ],
        orders=[(1, 1, timestamp_for_day(0)), (2, 2, timestamp_for_day(9))],
        part=[(1, "Kettle", 10.0)],
        lineitem=[
            *((1, 1, 2.9, "N"), (1, 1, 2.0, None), (1, 1, 5.0, "R")),
            *((2, 1, 4.0, "r"), (2, 9, 1.0, "N"), (3, 1, 1.0, "N")),
        ],
    )


def test_monthly_quality_report(spark, shop):
    assert collect_sorted_rows(cleaning.monthly_quality_report(spark, shop)) == [
        (None, None, 1, 0, 0, 0, 0, 1, 0),
        ("2024-01", None, 1, 0, 0, 0, 0, 1, 0),
        ("2024-01", "Chile", 5, 0, 0, 0, 0, 5, 0),
        ("2024-01", "Norway", 5, 1, 1, 1, 1, 1, 0.8),
        ("2024-02", "Norway", 2, 0, 0, 0, 0, 2, 0),
        ("2024-03", "Chile", 1, 0, 0, 0, 0, 1, 0),
        ("2024-03", "Norway", 2, 0, 0, 0, 0, 2, 0),
    ]


def test_rfm_quartile_scores(spark, shop):
    assert collect_sorted_rows(segmentation.rfm_quartile_scores(spark, shop)) == [
        (1, 4, 4, 4, "444"),
        (2, 4, 4, 3, "443"),
        (3, 3, 2, 3, "323"),
        (4, 2, 4, 4, "244"),
        (5, 1, 2, 1, "121"),
        (6, None, 2, 1, None),
    ]


def test_champion_gap(spark, shop):
    assert collect_sorted_rows(segmentation.champion_gap(spark, shop)) == [
        (2, 2, 40, 0, 120)
    ]


def test_customers_with_equal_spend_share_rank(spark, shop):
    assert collect_sorted_rows(segmentation.spend_concentration(spark, shop)) == [
        (1, 300, 1, 1 / 6, 300 / 620),
        (2, 40, 3, 4 / 6, 580 / 620),
        (3, 40, 3, 4 / 6, 580 / 620),
        (4, 200, 2, 2 / 6, 500 / 620),
        (5, 10, 6, 1, 1),
        (6, 30, 5, 5 / 6, 610 / 620),
    ]


def test_win_back_offers_list_top_products_for_at_risk_customer(spark, shop):
    assert collect_sorted_rows(segmentation.win_back_offers(spark, shop)) == [
        (4, 1, "Vase", 80, timestamp_for_day(10)),
        (4, 2, "Bowl", 50, timestamp_for_day(1)),
        (4, 3, "Mug", 50, timestamp_for_day(1)),
    ]


def test_segments_within_country(spark, shop):
    assert collect_sorted_rows(segmentation.country_segments(spark, shop)) == [
        (1, "Norway", 2, CHAMPIONS, CHAMPIONS),
        (2, "Norway", 2, HIBERNATING, LOYAL),
        (3, "Chile", 2, PROMISING, PROMISING),
        (4, "Chile", 2, AT_RISK, AT_RISK),
        (5, None, 2, LOYAL, HIBERNATING),
        (6, None, 2, NEEDS_ATTENTION, NEEDS_ATTENTION),
    ]


def test_page_size_is_500_even_when_customers_tie(spark, tmp_path):
    lines = [line(customer_id=2 * n) for n in range(501)] + [
        line(customer_id=999, invoice_ts=None)
    ]
    pages = segmentation.segment_customer_pages(
        spark, write_tables(tmp_path, invoice_lines=lines)
    )
    assert collect_sorted_rows(pages)[-3:] == [
        (998, CHAMPIONS, 1, 500, 1, 1, 10),
        (999, NEEDS_ATTENTION, 1, 1, None, 1, 10),
        (1000, CHAMPIONS, 2, 1, 1, 1, 10),
    ]


def test_unknown_segment_returns_empty_drill_down(spark, shop):
    detail = publishing.segment_detail(spark, shop, names=["champions"])
    assert collect_sorted_rows(detail) == [("champions", [], None, None, [])]


def test_invoice_totals(spark, shop):
    assert collect_sorted_rows(
        sales.invoice_totals(spark, shop).filter("customer_id > 3")
    ) == [
        (4, "INV7", timestamp_for_day(1), 2, 2, 2, 100, False),
        (4, "INV8", timestamp_for_day(9), 3, 1, 3, 100, False),
        (5, "INV1", timestamp_for_day(2), 1, 1, 1, 10, True),
        (6, "INV9", None, 1, 1, 3, 30, False),
    ]


def test_cohort_retention(spark, shop):
    assert collect_sorted_rows(sales.cohort_retention(spark, shop)) == [
        ("2024-01", 0, 3, 3, 1, 310),
        ("2024-01", 1, 3, 1, 1 / 3, 100),
        ("2024-01", 2, 3, 1, 1 / 3, 100),
        ("2024-02", 0, 1, 1, 1, 20),
        ("2024-02", 1, 1, 1, 1, 20),
        ("2024-03", 0, 1, 1, 1, 40),
    ]


def test_revenue_bridge(spark, shop):
    assert collect_sorted_rows(sales.revenue_bridge(spark, shop)) == [
        ("2024-01", "new", 3, 0, 310, 310),
        ("2024-02", "lapsed", 2, 210, 0, -210),
        ("2024-02", "new", 1, 0, 20, 20),
        ("2024-02", "steady", 1, 100, 100, 0),
        ("2024-03", "new", 1, 0, 40, 40),
        ("2024-03", "steady", 2, 120, 120, 0),
    ]


def test_segment_migration(spark, shop):
    assert collect_sorted_rows(history.segment_migration(spark, shop)) == [
        ("2024-01", "New", AT_RISK, 1, 1 / 3),
        ("2024-01", "New", CHAMPIONS, 1, 1 / 3),
        ("2024-01", "New", LOYAL, 1, 1 / 3),
        ("2024-02", AT_RISK, CHAMPIONS, 1, 1),
        ("2024-02", CHAMPIONS, AT_RISK, 1, 1),
        ("2024-02", LOYAL, HIBERNATING, 1, 1),
        ("2024-02", "New", PROMISING, 1, 1),
        ("2024-03", AT_RISK, AT_RISK, 1, 1),
        ("2024-03", CHAMPIONS, CHAMPIONS, 1, 1),
        ("2024-03", HIBERNATING, HIBERNATING, 1, 1),
        ("2024-03", "New", PROMISING, 1, 1),
        ("2024-03", PROMISING, LOYAL, 1, 1),
    ]


def test_segment_mix_forecast(spark, shop):
    forecast = {
        row[:2]: row[2]
        for row in collect_sorted_rows(history.segment_mix_forecast(spark, shop))
    }
    monthly_mix = [
        [forecast[horizon, segment] for segment in SEGMENTS] for horizon in range(13)
    ]
    assert monthly_mix == [
        [1, 1, 1, 1, 1, 0],
        [1, 1, 0, 1, 2, 0],
        *[[1, 0, 0, 1, 3, 0]] * 11,
    ]


def test_cluster_profiles(spark, shop):
    assert collect_sorted_rows(clustering.cluster_profiles(spark, shop)) == [
        ("spend", 0, 3, 28, 1.33, 30, 90, 23.33, 15.3, 60),
        ("spend", 1, 2, 31, 2.5, 250, 500, 100, 84.7, 40),
    ]


def test_dominant_segment_ties_are_broken_alphabetically(spark, shop):
    assert collect_sorted_rows(clustering.cluster_segment_overlap(spark, shop)) == [
        ("spend", 0, HIBERNATING, 1, 1 / 3, 1, True),
        ("spend", 0, LOYAL, 1, 1 / 3, 1, False),
        ("spend", 0, PROMISING, 1, 1 / 3, 1, False),
        ("spend", 1, AT_RISK, 1, 0.5, 1, True),
        ("spend", 1, CHAMPIONS, 1, 0.5, 1, False),
    ]


def test_order_book_segment_summary(spark, shop):
    assert collect_sorted_rows(ingestion.order_book_segment_summary(spark, shop)) == [
        (CHAMPIONS, 1, 1, 1, 40, 40, 40, 66.7, 50),
        (NEEDS_ATTENTION, 1, 10, 1, 20, 20, 20, 33.3, 50),
    ]


def test_streaming_revenue_by_segment_and_week(spark, shop):
    assert collect_sorted_rows(stream_segment_revenue(spark, shop)) == [
        (date(2024, 3, 11), CHAMPIONS, 2, 1, 30),
        (date(2024, 3, 18), "New", 1, 1, 10),
    ]
