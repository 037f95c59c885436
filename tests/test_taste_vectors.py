"""Aggregating and scoring whole purchase histories matches the row-level join implementation."""

import numpy as np

from tests.support import assert_same_rows, collect_sorted_rows, session_settings
from tillsight.functions.frames import create_small_df
from tillsight.operators import joins, recommendations
from tillsight.operators.recommendations import (
    Purchases,
    RecommenderSettings,
    recommend,
)


def test_small_catalogue_avoids_joining_item_vectors_to_purchases(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [
        (customer_id, f"P{n}")
        for customer_id in range(300)
        for n in rng.permutation(600)[: 1 + customer_id % 30]
    ]
    purchases = Purchases.of(
        create_small_df(spark, rows, "customer_id bigint, stock_code string")
    )
    settings = RecommenderSettings(
        factors=4, passes=2, taste_groups=4, product_directions=4
    )
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "0"}):
        expected = recommend(purchases, settings).toArrow()

    lookup_columns = []

    def spy_lookup(facts, dimension, *args, **kwargs):
        lookup_columns.append(dimension.columns)
        return joins.lookup(facts, dimension, *args, **kwargs)

    monkeypatch.setattr(recommendations, "lookup", spy_lookup)
    actual = recommend(purchases, settings)
    assert lookup_columns == [["stock_code", "item"]]
    assert collect_sorted_rows(actual.groupBy("place").count()) == [
        (rank, 300) for rank in range(1, 6)
    ]
    assert_same_rows(actual, expected)
