"""Tests for customer features, segment rules and segment reports against hand-computed values."""

from datetime import datetime

import numpy as np
import pytest

from tests.datasets import SMALL_CSV, make_df, line
from tests.support import run_reference_query, physical_plan, collect_sorted_rows
from tillsight.functions.expressions import round_binary, round_scaled
from tillsight.functions.frames import create_small_df
from tillsight.operators import (
    cleaning,
    customer_lists,
    playbook,
    revenue,
    rfm,
    segments,
)
from tillsight.plans import sales, segmentation
from tillsight.plans.analysis import CustomerAnalysis, analyze_history
from tillsight.sources.csv_files import read_invoice_csv


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory) -> CustomerAnalysis:
    path = tmp_path_factory.mktemp("csv") / "sales.csv"
    path.write_text(SMALL_CSV)
    return CustomerAnalysis(read_invoice_csv(spark, str(path)), reuse_lines=True)


def test_worked_example_audit(worked_example):
    expected = (12, 4, 1, 1, 3, 1, 6, 3, "2024-01-01", "2024-03-10", 87.25, 3)
    assert collect_sorted_rows(worked_example.audit) == [expected]


def test_worked_example_customers(worked_example):
    assert worked_example.snapshot == datetime(2024, 3, 11, 12)
    assert worked_example.thresholds == segments.Thresholds(1, 1, 1.5, 30.25, 37.625)
    assert collect_sorted_rows(worked_example.segments) == [
        (1, 68, 2, 30.25, 15.12, 1, "Norway", "At-Risk"),
        (2, 1, 1, 12.0, 12.0, 0, "Chile", "Loyal Customers"),
        (3, 1, 1, 45.0, 45.0, 9, "Kenya", "Loyal Customers"),
    ]


def test_worked_example_segment_reports(spark, worked_example):
    assert collect_sorted_rows(
        worked_example.summary, "segment", "revenue_share", "customer_share"
    ) == [
        ("At-Risk", 34.7, 33.3),
        ("Loyal Customers", 65.3, 66.7),
    ]
    at_risk_playbook = playbook.starter_playbook(spark).where("segment = 'At-Risk'")
    assert collect_sorted_rows(
        playbook.radar_scores(worked_example.summary, at_risk_playbook)
    ) == [
        ("At-Risk", 81.1, 10.0, 0.6, 0.5, at_risk_playbook.first().color),
        ("Loyal Customers", 99.7, 5.0, 0.6, 0.9, "#888"),
    ]


def test_worked_example_revenue_reports(worked_example):
    lines = worked_example.lines
    assert collect_sorted_rows(
        revenue.top_products(lines, worked_example.segments)
    ) == [
        ("At-Risk", "Kettle", 1, 20.0),
        ("At-Risk", "Mug", 2, 10.25),
        ("Loyal Customers", "Kettle", 1, 40.0),
        ("Loyal Customers", "Mug", 2, 5.0),
    ]
    assert collect_sorted_rows(revenue.top_countries(lines, n=2)) == [
        ("Chile", 2, 17.25),
        ("Kenya", 1, 45.0),
    ]
    assert collect_sorted_rows(revenue.monthly_revenue(lines)) == [
        ("2024-01", 30.25),
        ("2024-03", 57.0),
    ]


def test_segment_rules_at_threshold_boundaries(spark):
    cases = [
        (30, 8, 500.00, "Champions"),
        (30, 8, 499.99, "Loyal Customers"),
        (30, 4, 1.00, "Loyal Customers"),
        (30, 3, 900.00, "Promising"),
        (31, 4, 100.00, "At-Risk"),
        (31, 3, 900.00, "Hibernating"),
        (31, 4, 99.99, "Needs Attention"),
        (None, 9, 900.00, "Needs Attention"),
    ]
    customers = create_small_df(
        spark, cases, "recency int, frequency int, monetary double, due string"
    )
    assigned = segments.assign_segments(
        customers, segments.Thresholds(30, 4, 8, 100, 500)
    )
    assert [row.segment for row in assigned.collect()] == [case[-1] for case in cases]


def test_recency_counts_elapsed_days_to_a_given_snapshot(spark):
    lines = cleaning.clean_lines(
        make_df(spark, [line(invoice_ts=datetime(2024, 3, 9, 23))])
    )
    assert rfm.customer_rfm(lines, datetime(2024, 3, 11, 22, 59)).first().recency == 1
    assert rfm.customer_rfm(lines, datetime(2024, 3, 11, 23)).first().recency == 2


def test_home_country_uses_file_order_with_date_fallback(spark):
    raw = make_df(
        spark, [line(country=None), line(day=9, country="Peru"), line(country="Chile")]
    )
    assert rfm.customer_rfm(cleaning.clean_lines(raw)).first().country == "Peru"
    assert (
        rfm.customer_rfm(cleaning.clean_lines(raw.drop("row_seq"))).first().country
        == "Chile"
    )


def test_order_count_does_not_recompute_cleaning(spark, small_dir):
    lines = analyze_history(spark, small_dir).lines
    plan = physical_plan(rfm.customer_totals(lines))
    scans = [
        plan_line
        for plan_line in plan.splitlines()
        if plan_line.startswith("ReadSchema")
    ]
    assert sorted("description" in scan for scan in scans) == [False, True]


def test_rounding_matches_numpy_and_python(spark):
    values = spark.range(20_001).selectExpr(
        "explode(array(id / 100D * 5, id / 100D / 30, id / 100D / 50, id / 200D)) AS x"
    )
    rounded = values.selectExpr(
        "x", round_scaled("x", 2), round_binary("x", 1)
    ).toArrow()
    unrounded, scaled, binary = (column.to_pylist() for column in rounded.columns)
    assert scaled == np.round(unrounded, 2).tolist()
    assert binary == [round(value, 1) for value in unrounded]


def test_starter_playbook_covers_every_segment(spark):
    entries = playbook.starter_playbook(spark).collect()
    assert tuple(entry.segment for entry in entries) == segments.SEGMENTS
    assert all(len(entry.actions) == 4 for entry in entries)


@pytest.mark.parametrize(
    "job", [segmentation.customer_segments, segmentation.customer_actions]
)
def test_segment_filter_uses_partition_pruning(spark, odd_dir, job):
    plan = physical_plan(job(spark, odd_dir).where("segment = 'At-Risk'"))
    (partition_filters,) = [
        plan_line
        for plan_line in plan.splitlines()
        if plan_line.startswith("PartitionFilters")
    ]
    assert "At-Risk" in partition_filters


def test_sample_has_exact_size_and_is_representative(spark, large_dir):
    population = run_reference_query(large_dir, "customer_segments").to_pandas()
    sample = segmentation.customer_sample(spark, large_dir).toPandas()
    assert (
        len(sample)
        == len(sample.merge(population))
        == sample.customer_id.nunique()
        == 2000
    )
    shares = [
        group.segment.value_counts(normalize=True) for group in (sample, population)
    ]
    assert (shares[0] - shares[1]).abs().max() < 0.05
    assert (
        abs((sample.customer_id <= population.customer_id.median()).mean() - 0.5) < 0.05
    )


def test_sample_depends_on_the_seed_but_not_on_partitioning(spark):
    customers = spark.range(500).toDF("customer_id")
    sample = collect_sorted_rows(customer_lists.sample_customers(customers, 50))
    assert (
        collect_sorted_rows(
            customer_lists.sample_customers(customers.repartition(7), 50)
        )
        == sample
    )
    assert (
        collect_sorted_rows(customer_lists.sample_customers(customers, 50, seed=1))
        != sample
    )
    assert customer_lists.sample_customers(customers).count() == 500


def assert_within_rank_error(values, probability, estimate):
    values = values.dropna()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers = run_reference_query(data_dir, "customer_rfm").to_pandas()
    estimates = segmentation.approx_rfm_quartiles(spark, data_dir).collect()
    assert len({(row.measure, row.percent) for row in estimates}) == 9
    for row in estimates:
        assert row.customers == customers[row.measure].count()
        assert_within_rank_error(
            customers[row.measure], row.percent / 100, row.estimate
        )


def test_approx_segments_match_reported_thresholds(spark, odd_dir):
    result = segmentation.approx_customer_segments(spark, odd_dir)
    (threshold_row,) = (
        result.select("r50", "f50", "f75", "m50", "m75").distinct().collect()
    )
    customers = run_reference_query(odd_dir, "customer_rfm")
    for name, estimate in threshold_row.asDict().items():
        measure = {"r": "recency", "f": "frequency", "m": "monetary"}[name[0]]
        assert_within_rank_error(
            customers[measure].to_pandas(), int(name[1:]) / 100, estimate
        )
    thresholds = segments.Thresholds(*threshold_row)
    expected = segments.assign_segments(spark.createDataFrame(customers), thresholds)
    assert collect_sorted_rows(result, "customer_id", "segment") == collect_sorted_rows(
        expected, "customer_id", "segment"
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_sketches_estimate_distinct_customers_at_every_grain(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cube = run_reference_query(data_dir, "revenue_cube").to_pandas()
    exact = cube[~cube.grain.str.contains("segment")]
    estimated = sales.approx_active_customers(spark, data_dir).toPandas()
    join_keys = ["grain", "country", "month", "lines"]
    joined = exact.merge(estimated, on=join_keys, suffixes=("", "_guess"))
    assert len(joined) == len(exact) == len(estimated)
    assert (
        (joined.customers_guess - joined.customers).abs()
        <= (0.05 * joined.customers).clip(2)
    ).all()
