"""Edge-case tests for the time-based and product reports, using small inputs."""

from datetime import timedelta

import pytest

from tests.datasets import START, make_df, line
from tests.support import collect_sorted_rows
from tillsight.functions.frames import create_small_df
from tillsight.operators import cleaning, cohorts, history, products, returns, revenue


@pytest.fixture
def clean(spark):
    return lambda *rows: cleaning.clean_lines(make_df(spark, rows))


def test_cancellation_matches_latest_sale_as_of_its_timestamp(spark):
    def make_line_at(seconds: int, invoice: str) -> dict:
        return line(invoice=invoice, invoice_ts=START + timedelta(seconds=seconds))

    sales = [
        make_line_at(-1, "last hour"),
        make_line_at(10, "first of two"),
        make_line_at(10, "second of two"),
    ]
    cancellations = [
        make_line_at(seconds, "C1") for seconds in (-2, 9, 10, 2 * 86_400 + 9)
    ]
    matches = returns.match_cancellations(make_df(spark, sales + cancellations))
    assert collect_sorted_rows(matches, "row_seq", "sale_invoice", "days_after") == [
        (4, None, None),
        (5, "last hour", 0),
        (6, "first of two", 0),
        (7, "first of two", 1),
    ]


def test_credits_need_no_matching_sale_and_can_exceed_spend(spark):
    raw = make_df(
        spark, [line(), *[line(invoice="C9", quantity=n) for n in (-2, -2, 3, 0)]]
    )
    assert collect_sorted_rows(returns.net_spend(raw)) == [(1, 10, 50, -40, 2)]


def test_history_skips_empty_months_and_counts_a_split_invoice_once(clean):
    lines = clean(
        line(day=30), line(day=31), line(day=100, customer_id=2), line(invoice_ts=None)
    )
    monthly_segments = history.segment_history(lines).filter("customer_id = 1")
    assert collect_sorted_rows(
        monthly_segments, "month", "recency", "frequency", "monetary"
    ) == [
        ("2024-01", 0, 1, 10.0),
        ("2024-02", 28, 1, 20.0),
        ("2024-04", 89, 1, 20.0),
    ]


def test_reentering_a_segment_starts_a_new_interval(spark):
    rows = zip(["2024-01", "2024-02", "2024-05", "2024-06"], [1] * 4, "AABA")
    monthly_segments = create_small_df(
        spark, rows, "month string, customer_id bigint, segment string"
    )
    assert collect_sorted_rows(history.segment_spells(monthly_segments)) == [
        (1, "2024-01", "2024-05", "A", 2),
        (1, "2024-05", "2024-06", "B", 1),
        (1, "2024-06", None, "A", 1),
    ]


def test_repeat_purchase_interval_uses_first_two_orders(clean):
    days_by_customer = {1: [0, 30.9, 31], 2: [0, 31], 3: [5, 5], 4: [0, 91], 5: [9]}
    rows = [
        line(customer_id=customer, invoice=f"INV{order_no}", day=day)
        for customer, order_days in days_by_customer.items()
        for order_no, day in enumerate(order_days)
    ]
    rates = cohorts.repeat_purchase_rates(clean(*rows))
    assert collect_sorted_rows(rates) == [("2024-01", 5, 4, 2, 3, 3, 30.5)]


def test_cube_counts_invoice_spanning_multiple_cells_once(spark, clean):
    lines = clean(line(), line(country=None, day=40), line(invoice=None))
    customers = create_small_df(
        spark, [(1, "Champions")], "customer_id bigint, segment string"
    )
    cube = revenue.revenue_cube(lines, customers).filter(
        "grain IN ('country', 'total')"
    )
    assert collect_sorted_rows(
        cube, "grain", "country", "lines", "customers", "invoices"
    ) == [
        ("country", None, 1, 1, 1),
        ("country", "Norway", 2, 1, 1),
        ("total", None, 3, 1, 1),
    ]


def test_ten_percent_list_price_tolerance_is_inclusive(spark, clean):
    lines = clean(*(line(price=price) for price in (0.9899, 0.99, 1.21, 1.2101)))
    catalog = make_df(
        spark, [("P1", "Kettle", 1.1), ("P2", "Unsold", None)], "product_catalog"
    )
    price_checks = products.check_catalog_prices(lines, catalog)
    assert collect_sorted_rows(
        price_checks, "stock_code", "lines", "below_list", "above_list"
    ) == [
        ("P1", 4, 1, 1),
        ("P2", 0, None, None),
    ]


def test_renames_link_codes_but_rare_and_blank_descriptions_do_not(clean):
    descriptions_by_code = {
        "A": ["Kettle", " "],
        "B": ["Kettle", *["Jug"] * 9],
        "C": ["Jug"],
        "D": ["Jug", *[" "] * 10],
    }
    rows = [
        line(stock_code=code, description=description, day=day)
        for code, descriptions in descriptions_by_code.items()
        for day, description in enumerate(descriptions)
    ]
    groups = dict(
        collect_sorted_rows(
            products.group_linked_stock_codes(clean(*rows)), "stock_code", "group_code"
        )
    )
    assert groups == {"A": "A", "B": "A", "C": "A", "D": "D"}
