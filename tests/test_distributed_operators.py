"""Test the distributed window, percentile and join operators against reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    session_settings,
)
from tillsight.functions.frames import create_small_df
from tillsight.operators import baskets, cleaning, joins
from tillsight.operators.components import connected_components
from tillsight.operators.quantiles import exact_quantiles, quantiles_by_group
from tillsight.operators.ranking import running_totals
from tillsight.sources import tables


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small inputs keep multiple shuffle partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


EDGE_CASE_VALUES = st.one_of(
    st.none(),
    st.integers(0, 3).map(float),
    st.floats(-1e30, 1e30),
    st.floats(1000, 1000 + 1e-9),
)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_VALUES, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    actual = exact_quantiles(
        create_small_df(spark, zip(values), "x double"), ["x"], (0, 0.25, 0.9, 1)
    )
    non_null = [value for value in values if value is not None]
    assert actual["x"].count == len(non_null)
    for probability, quantile in actual["x"].at.items():
        expected = (
            pytest.approx(np.quantile(non_null, probability), rel=1e-14)
            if non_null
            else None
        )
        assert quantile == expected


def test_exact_quantiles_of_closely_spaced_values_requiring_multiple_passes(spark):
    df = spark.range(10_001).selectExpr(
        "1e6 + IF(id = 0, 1000, id * 1e-8) AS x", "id % 3 AS y"
    )
    actual = exact_quantiles(df, ["x", "y"])
    expected = df.toPandas().quantile([0.25, 0.5, 0.75]).to_dict()
    assert {column: quantiles.at for column, quantiles in actual.items()} == expected


def test_grouped_quantiles_with_skewed_and_null_keys(spark, many_tasks):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 > 0, 0, nullif(id % 41, 7)) AS g", "pmod(hash(id), 997) / 8 AS x"
    )
    actual = collect_sorted_rows(
        quantiles_by_group(df, ["g"], {"median": ("x", 0.5), "top": ("x", 0.75)})
    )
    groups = df.toPandas().fillna(-1).groupby("g")["x"]
    expected = zip(groups.size(), groups.quantile(0.5), groups.quantile(0.75))
    assert [row[1:] for row in actual] == list(expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_sum_and_distribute_skewed_group(
    spark, many_tasks, descending
):
    df = spark.range(4000).selectExpr(
        "id", "IF(id % 10 = 0, NULL, 'big') AS g", "id % 7 AS x"
    )
    totals_df = running_totals(df, desc("id") if descending else "id", ["g"], x="x")
    order = "id DESC" if descending else "id"
    expected_df = df.selectExpr(
        "*",
        f"sum(x) OVER (PARTITION BY g ORDER BY {order}) AS running_x",
        "sum(x) OVER (PARTITION BY g) AS total_x",
    )
    assert_same_rows(totals_df, expected_df)
    assert largest_task_share(totals_df.where("running_x >= 0")) < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, no_broadcasts, how):
    fact_df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, 5, nullif(id % 301, 1)) AS key", "id"
    )
    dim_df = spark.range(250).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup(fact_df, dim_df, ["key"], how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("hot_key", ["5", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(
    spark, no_broadcasts, many_tasks, hot_key
):
    fact_df = spark.range(60_000).selectExpr(
        f"IF(id % 5 > 0, {hot_key}, id) AS key", "id"
    )
    dim_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    assert largest_task_share(fact_df.join(dim_df, "key", "left")) > 0.8
    assert largest_task_share(joins.lookup(fact_df, dim_df, ["key"], "left")) < 0.3


def test_lookup_distributes_duplicate_rows_across_partitions(
    spark, no_broadcasts, many_tasks
):
    fact_df = spark.range(60_000, numPartitions=64).selectExpr(
        "IF(id % 5 > 0, 5, id) AS key"
    )
    dim_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    assert largest_task_share(joins.lookup(fact_df, dim_df, ["key"])) < 0.3


def test_broadcast_size_estimate_includes_string_length(spark):
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "10000"}):
        assert joins.fits_broadcast(spark.range(10).selectExpr("id", "'short' AS text"))
        assert not joins.fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 4000) AS text")
        )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(path_nodes),
        *((450, leaf) for leaf in range(300, 500)),
        *((rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    actual_df = connected_components(
        create_small_df(spark, edges, "node int, other int")
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (n, min(c)) for n, c in components.items() if n != min(c)
    )


@pytest.mark.parametrize("block_size", [1, 3, 4])
def test_basket_pairs_do_not_depend_on_the_block_size(spark, odd_dir, block_size):
    sales_df = cleaning.sales(tables.invoice_lines(spark, odd_dir))
    assert_same_rows(
        baskets.basket_pairs(sales_df, block_size),
        run_reference_query(odd_dir, "basket_pairs"),
    )


def test_basket_pairs_with_overlapping_large_baskets(spark):
    rng = random.Random(5)
    sizes = [70, 50, 30, *[3] * 200]
    basket_codes = [
        sorted(rng.sample([f"P{n}" for n in range(120)], size)) for size in sizes
    ]
    rows = [
        (1, str(invoice), code)
        for invoice, codes in enumerate(basket_codes)
        for code in codes
    ]
    sales_df = create_small_df(
        spark, rows, "customer_id bigint, invoice string, stock_code string"
    )
    counts = Counter(
        pair for codes in basket_codes for pair in itertools.combinations(codes, 2)
    )
    actual = collect_sorted_rows(
        baskets.basket_pairs(sales_df, block_size=8), "code_a", "code_b", "baskets"
    )
    assert actual == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 2
    )


def test_oversized_basket_is_counted_without_generating_all_pairs(spark):
    """Enumerating every pair in a basket of 200,000 stock codes would produce 20 billion rows."""
    codes_df = spark.range(200_000).selectExpr(
        "1L AS customer_id", "string(id) AS stock_code", "id"
    )
    sales_df = codes_df.selectExpr(
        "*", "explode(array('everything', string(id DIV 2))) AS invoice"
    )
    assert collect_sorted_rows(
        baskets.basket_pairs(sales_df).groupBy("baskets").count()
    ) == [(2, 100_000)]
