"""Tests that generated load-test data follows the configured distributions and is deterministic."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import mode

from tests.datasets import make_df
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    run_sql,
)
from tillsight.operators import cleaning
from tillsight.operators.load_testing import (
    COHORTS,
    assign_profiles,
    expand_to_lines,
    generate_lines,
)
from tillsight.plans import load_testing
from tillsight.plans.analysis import CustomerAnalysis
from tillsight.schema import DATA_COLUMNS
from tillsight.sources import tables
from tillsight.sources.csv_files import read_exported_csv


def assert_hit_rate_close(hits: pd.Series, probability: float) -> None:
    std_dev = math.sqrt(len(hits) * probability * (1 - probability))
    assert abs(hits.sum() - len(hits) * probability) <= 3 + 4 * std_dev


def test_cohorts_and_countries_are_sampled_independently_by_weight(spark, odd_dir):
    weights = tables.read_table(spark, odd_dir, "country_weights")
    profiles = assign_profiles(
        spark.range(50_000).toDF("customer_id"), weights
    ).toPandas()
    countries = {"Norway": 0.6, "Chile": 0.3, "it's": 0.1}
    assert len(profiles) == 50_000 and set(profiles.country) == set(countries)
    for cohort in COHORTS:
        for country, probability in countries.items():
            matches = (profiles.cohort == cohort.name) & (profiles.country == country)
            assert_hit_rate_close(matches, cohort.share * probability)


def test_profile_assignment_is_independent_of_other_rows(
    spark, small_dir, no_broadcasts
):
    profiles = load_testing.assign_weighted_categories(spark, small_dir)
    assert (
        profiles.count()
        == run_reference_query(small_dir, "cleaning_audit")["raw_customers"][0].as_py()
    )
    subset = profiles.where("customer_id % 3 = 0")
    weights = tables.read_table(spark, small_dir, "country_weights").repartition(5)
    assert_same_rows(
        assign_profiles(subset.select("customer_id").repartition(3), weights), subset
    )


def test_country_is_null_without_valid_weights(spark):
    weights = make_df(spark, [("Chile", 0.0), ("Peru", math.nan)], "country_weights")
    profiles = assign_profiles(spark.range(2).toDF("customer_id"), weights)
    assert collect_sorted_rows(profiles, "customer_id", "country") == [
        (0, None),
        (1, None),
    ]


@pytest.mark.parametrize("tables_name", ["odd_dir", "medium_dir"])
def test_expanded_lines_match_workload_spec(spark, request, store, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    result = load_testing.expand_load_test_lines(spark, data_dir, store.folder.path)
    profiles = load_testing.assign_weighted_categories(spark, data_dir).toPandas()
    catalog = run_sql(data_dir, "FROM product_catalog").to_pandas()
    lines = result.toPandas().merge(profiles).merge(catalog)
    assert len(lines) == result.count() and set(lines.customer_id) == set(
        profiles.customer_id
    )
    assert lines.invoice.str.fullmatch(r"INV\d{6}").all()
    assert set(lines.quantity) == set(range(1, 15))
    assert (lines.list_price > 0).all() and np.allclose(
        lines.price, lines.price.round(2)
    )
    assert (
        (lines.price - lines.list_price).abs() <= 0.1 * lines.list_price + 0.005
    ).all()
    assert abs(lines.quantity.mean() - 7.5) < 4 * lines.quantity.sem()

    orders = lines.groupby(["cohort", "customer_id", "order_no"]).agg(
        size=("line_no", "size"), last_no=("line_no", "max"), day=("invoice_ts", "max")
    )
    assert (orders["size"] == orders.last_no).all() and set(orders["size"]) == set(
        range(1, 8)
    )
    assert abs(orders["size"].mean() - 4) < 4 * orders["size"].sem()
    for cohort in COHORTS:
        cohort_orders = orders.loc[cohort.name]
        latest_date = pd.Timestamp("2011-12-09") - pd.Timedelta(
            days=cohort.idle_days[0]
        )
        assert (
            cohort_orders.groupby("customer_id").size().between(*cohort.invoices).all()
        )
        assert cohort_orders.day.isin(pd.date_range("2010-12-02", latest_date)).all()

    exported = read_exported_csv(store.reopened(), "load_test_lines")
    assert_same_rows(exported, result.select(*DATA_COLUMNS))


def test_generated_cohorts_map_to_expected_segments(spark, small_dir):
    customers = spark.range(2000).toDF("customer_id")
    weights = tables.read_table(spark, small_dir, "country_weights")
    catalog = tables.read_table(spark, small_dir, "product_catalog")
    analysis = CustomerAnalysis(generate_lines(customers, weights, catalog))
    cohorts = assign_profiles(customers, weights).join(analysis.segments, "customer_id")
    modal_segments = dict(cohorts.groupBy("cohort").agg(mode("segment")).collect())
    assert (modal_segments["champion"], modal_segments["hibernating"]) == (
        "Champions",
        "Hibernating",
    )


def test_expansion_does_not_depend_on_partitioning(spark, odd_dir):
    profiles = load_testing.assign_weighted_categories(spark, odd_dir)
    catalog = tables.read_table(spark, odd_dir, "product_catalog")
    repartitioned = expand_to_lines(profiles.repartition(5), catalog.repartition(3))
    assert_same_rows(repartitioned, expand_to_lines(profiles, catalog))


@pytest.mark.parametrize("tables_name", ["odd_dir", "medium_dir"])
def test_cleaning_removes_exactly_the_injected_defects(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    result = load_testing.inject_defects(spark, data_dir)
    with_defects = result.toArrow().sort_by("row_seq")
    originals = run_reference_query(data_dir, "clean_transactions").drop_columns(
        "line_total"
    )
    originals = originals.sort_by("row_seq")
    for row, expected in zip(
        with_defects.to_pylist(), originals.to_pylist(), strict=True
    ):
        if row.pop("made_cancelled"):
            expected["quantity"] *= -1
            expected["invoice"] = expected["invoice"] and "C" + expected["invoice"][3:]
        if row.pop("made_anonymous"):
            expected["customer_id"] = None
        assert row == expected
    assert_hit_rate_close(with_defects["made_cancelled"].to_pandas(), 0.02)
    assert_hit_rate_close(with_defects["made_anonymous"].to_pandas(), 0.01)
    unmodified = result.where("NOT (made_cancelled OR made_anonymous)")
    assert_same_rows(
        cleaning.clean_lines(result).select("row_seq"), unmodified.select("row_seq")
    )
