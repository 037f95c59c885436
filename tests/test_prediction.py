"""Tests that the ML jobs beat simple baselines on a holdout period without data leakage."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.datasets import START, line, make_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    session_settings,
)
from tillsight.functions.frames import create_small_df
from tillsight.operators import recommendations
from tillsight.operators.recommendations import (
    Purchases,
    RecommenderSettings,
    recommend,
)
from tillsight.plans import prediction


def split_history(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split the cleaned lines into a training set and a holdout set of the last 90 days."""
    lines = run_reference_query(data_dir, "clean_transactions").to_pandas()
    cutoff = lines.invoice_ts.max() - pd.Timedelta(days=89)
    return lines[lines.invoice_ts < cutoff], lines[lines.invoice_ts >= cutoff]


def products_by_customer(lines: pd.DataFrame) -> dict[int, set[str]]:
    return (
        lines.dropna(subset="stock_code")
        .groupby("customer_id")
        .stock_code.agg(set)
        .to_dict()
    )


def assert_valid_recommendations(
    recs: pd.DataFrame, purchased: dict[int, set[str]]
) -> None:
    catalog = set().union(*purchased.values())
    recs_by_customer = dict(list(recs.sort_values("place").groupby("customer_id")))
    assert set(recs_by_customer) == {
        customer for customer, codes in purchased.items() if codes != catalog
    }
    for customer, customer_recs in recs_by_customer.items():
        candidates = catalog - purchased[customer]
        assert customer_recs.place.tolist() == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert (
            customer_recs.stock_code.is_unique
            and set(customer_recs.stock_code) <= candidates
        )
        assert (
            customer_recs.score.is_monotonic_decreasing
            and np.isfinite(customer_recs.score).all()
        )


def test_churn_model_beats_recency_and_constant_baselines(spark, medium_dir, store):
    train, holdout = split_history(medium_dir)
    scored = prediction.churn_risk(spark, medium_dir, store.folder.path).toPandas()
    scored = scored.set_index("customer_id").sort_index()
    last_purchase = train.groupby("customer_id").invoice_ts.max()
    assert scored.index.equals(last_purchase.index)
    assert (scored.churned != scored.index.isin(holdout.customer_id)).all()

    auc = brute_force.area_under_roc(scored.churn_probability, scored.churned)
    recency_auc = brute_force.area_under_roc(
        -last_purchase.astype("int64"), scored.churned
    )
    brier_score = ((scored.churn_probability - scored.churned) ** 2).mean()
    assert auc > recency_auc and brier_score < 0.8 * np.var(scored.churned)
    metrics = store.reopened().read("churn_quality").first()
    assert tuple(metrics) == pytest.approx(
        (
            len(scored),
            scored.churned.mean(),
            auc,
            recency_auc,
            brier_score,
            np.var(scored.churned),
        )
    )


def test_spend_model_beats_constant_baseline(spark, medium_dir, store):
    train, holdout = split_history(medium_dir)
    scored = prediction.spend_forecast(spark, medium_dir, store.folder.path).toPandas()
    assert sorted(scored.customer_id) == sorted(set(train.customer_id))
    holdout_spend = holdout.groupby("customer_id").line_total.sum().astype(float)
    assert np.allclose(
        scored.actual_spend, scored.customer_id.map(holdout_spend).fillna(0)
    )

    log_spend = np.log1p(scored[["predicted_spend", "actual_spend"]])
    rmsle = np.sqrt(((log_spend.predicted_spend - log_spend.actual_spend) ** 2).mean())
    assert rmsle < 0.9 * np.std(log_spend.actual_spend)
    metrics = store.reopened().read("spend_quality").first()
    assert tuple(metrics) == pytest.approx(
        (len(scored), rmsle, np.std(log_spend.actual_spend))
    )


def test_recommendations_beat_popularity_baseline(spark, medium_dir, store):
    train, holdout = split_history(medium_dir)
    train_items = products_by_customer(train)
    holdout_items = products_by_customer(holdout)
    recs = prediction.product_recommendations(
        spark, medium_dir, store.folder.path
    ).toPandas()
    assert_valid_recommendations(recs, train_items)

    buyer_counts = train.groupby("stock_code").customer_id.nunique()
    popular = (
        buyer_counts.sort_index()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    hits = sum(
        code in holdout_items.get(customer, ())
        for customer, code in zip(recs.customer_id, recs.stock_code)
    )
    popular_hits = sum(
        len(
            holdout_items[customer].intersection(
                [code for code in popular if code not in train_items[customer]][:5]
            )
        )
        for customer in train_items.keys() & holdout_items.keys()
    )
    assert hits > 1.5 * popular_hits
    metrics = store.reopened().read("recommendation_hits").first()
    assert tuple(metrics) == (len(recs), hits, popular_hits)


@pytest.mark.parametrize("shortlist", [64, 2])
def test_recommends_remaining_products_when_few_are_unpurchased(spark, shortlist):
    purchased = {
        customer: {f"P{n:02}" for n in range(customer)} for customer in range(1, 13)
    } | {99: {"P11"}}
    rows = [(customer, code) for customer, codes in purchased.items() for code in codes]
    purchases = Purchases.of(
        create_small_df(spark, rows, "customer_id bigint, stock_code string")
    )
    recs = recommend(purchases, RecommenderSettings(shortlist=shortlist))
    assert_valid_recommendations(recs.toPandas(), purchased)


@pytest.mark.parametrize(
    ("search", "broadcast_limit"),
    [({"shortlist": 8}, "10m"), ({"shortlist": 64, "product_directions": 3}, "-1")],
)
def test_recommendations_match_brute_force_scoring(
    spark, monkeypatch, search, broadcast_limit
):
    rng = np.random.default_rng(2)
    user_factors = rng.normal(size=(60, 6))
    item_factors = rng.normal(size=(400, 6)) * rng.lognormal(0, 0.5, (400, 1))
    user_factors[1], item_factors[7], item_factors[300:] = 0, 0, item_factors[200:300]
    scores = (user_factors @ item_factors.T).round(9)
    # Customers with higher IDs bought more of their top-scoring products. Customer 0 bought all.
    purchased = (-scores).argsort().argsort() <= np.arange(60)[:, None] ** 2 // 16
    purchased[0] = True
    rows = [(customer, f"P{n}") for customer, n in np.argwhere(purchased).tolist()]
    purchases = Purchases.of(
        create_small_df(spark, rows, "customer_id bigint, stock_code string")
    )
    product_indices = [
        int(code[1:])
        for _, code in collect_sorted_rows(purchases.products, "item", "stock_code")
    ]
    factors = (
        create_small_df(
            spark,
            enumerate(user_factors.tolist()),
            "customer_id long, taste array<double>",
        ),
        create_small_df(
            spark,
            enumerate(item_factors[product_indices].tolist()),
            "item long, appeal array<double>",
        ),
    )
    monkeypatch.setattr(recommendations, "_fit_factors", lambda *_: factors)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        recs = recommend(
            purchases, RecommenderSettings(factors=6, taste_groups=4, **search)
        )

    candidate_scores = np.where(purchased, 0, scores)[:, product_indices]
    assert collect_sorted_rows(
        recs.where("score > 0"), "customer_id", "place", "stock_code"
    ) == [
        (customer, rank, f"P{product_indices[item]}")
        for customer, customer_scores in enumerate(candidate_scores)
        for rank, item in enumerate((-customer_scores).argsort(kind="stable")[:5], 1)
        if customer_scores[item] > 0
    ]


def test_recommends_niche_products_to_long_tail_customers(spark):
    rng = np.random.default_rng(0)
    rows = [
        (customer, f"popular {n}")
        for customer in range(600)
        for n in rng.permutation(40)[:8]
    ]
    for customer in range(1000, 1060):
        rows += [
            (customer, f"niche {customer % 4} {n}") for n in rng.permutation(12)[:6]
        ]
    purchases = Purchases.of(
        create_small_df(spark, rows, "customer_id bigint, stock_code string")
    )
    recs = recommend(purchases).where("customer_id >= 1000 AND place <= 3").collect()
    in_niche = [
        rec.stock_code.startswith(f"niche {rec.customer_id % 4}") for rec in recs
    ]
    assert (
        len(recs) == 180
        and np.mean(in_niche) > 0.95
        and min(rec.score for rec in recs) > 0
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (prediction.churn_risk, "churned"),
        (prediction.spend_forecast, "actual_spend"),
        (prediction.product_recommendations, "nothing"),
    ],
)
def test_holdout_data_does_not_leak_into_model(spark, tmp_path, job, outcome):
    dated_rows = [
        row for row in make_edge_case_tables()["invoice_lines"] if row["invoice_ts"]
    ]
    train_rows = [row for row in dated_rows if (row["invoice_ts"] - START).days < 250]
    results = []
    for name, rows in (("all", dated_rows), ("early", train_rows)):
        # The appended line pins the holdout cutoff at day 250.
        lines = [*rows, line(day=339, row_seq=-1)]
        results.append(
            job(spark, write_tables(tmp_path / name, invoice_lines=lines)).drop(outcome)
        )
    assert not results[0].isEmpty()
    assert_same_rows(*results)


@pytest.mark.parametrize(
    "days",
    [
        [[0], [10, 120]],
        [[0], [5], [300]],
        [[0, 130], [0], [300]],
        [[0, 130], [9], [20], [300]],
    ],
    ids=[
        "no training period",
        "one outcome",
        "equal features",
        "fewer rows than features",
    ],
)
def test_predictions_are_valid_with_minimal_history(spark, tmp_path, days):
    rows = [
        line(customer_id=customer, day=day)
        for customer, order_days in enumerate(days)
        for day in order_days
    ]
    data_dir = write_tables(tmp_path, invoice_lines=rows)
    churn = prediction.churn_risk(spark, data_dir).toPandas().churn_probability
    spend = prediction.spend_forecast(spark, data_dir).toPandas().predicted_spend
    assert len(churn) == len(spend) >= 2
    assert churn.between(0, 1).all() and spend.between(0, 1e300).all()
