"""Tests for the incentive A/B test and the inactive customer purge."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.datasets import make_feed_row, line, write_tables
from tests.support import run_reference_query, collect_sorted_rows, stopping_after
from tillsight.plans import campaigns


def test_arms_are_balanced_and_randomized_with_correct_metrics(
    spark, medium_dir, store
):
    results = campaigns.incentive_ab_test(
        spark, medium_dir, store.folder.path
    ).toPandas()
    customers = run_reference_query(medium_dir, "customer_segments").to_pandas()
    results = results.merge(customers[customers.segment == "Needs Attention"], "outer")
    assert (
        np.ptp(results.arm.value_counts(dropna=False)) <= 1
        and results.segment.notna().all()
    )
    for column in ("customer_id", "monetary"):
        lower_half = results[results[column] <= results[column].median()]
        assert (
            abs((lower_half.arm == "discount").sum() - len(lower_half) / 2)
            <= 1.5 * len(lower_half) ** 0.5
        )

    feed = run_reference_query(medium_dir, "stream_clean_lines").to_pandas()
    start_ts = (
        run_reference_query(medium_dir, "clean_transactions")
        .to_pandas()
        .invoice_ts.max()
    )
    expected_spend = (
        feed[feed.invoice_ts > start_ts]
        .groupby("customer_id")
        .line_total.sum()
        .astype(float)
    )
    assert (
        np.allclose(results.spend, results.customer_id.map(expected_spend).fillna(0))
        and results.spend.any()
    )
    spend_by_arm = results.groupby("arm").spend
    assert np.allclose(
        results.difference,
        spend_by_arm.mean().discount - spend_by_arm.mean().free_shipping,
    )
    assert np.allclose(
        results.standard_error, (spend_by_arm.var() / spend_by_arm.size()).sum() ** 0.5
    )
    arm_results = collect_sorted_rows(
        store.reopened().read("arm_results"), "arm", "customers", "buyers"
    )
    assert arm_results == [
        (arm, len(spend), (spend > 0).sum()) for arm, spend in spend_by_arm
    ]


def test_single_customer_arm_produces_null_estimate(spark, tmp_path):
    lines = [line(customer_id=n, invoice_ts=None) for n in (1, 2, 3)]
    feed = [
        make_feed_row(1),
        make_feed_row(2),
        make_feed_row(1, customer_id=2, invoice_ts=None),
    ]
    data_dir = write_tables(tmp_path, invoice_lines=lines, invoice_feed=feed)
    assert collect_sorted_rows(
        campaigns.incentive_ab_test(spark, data_dir).drop("arm")
    ) == [(n, spend, None, None) for n, spend in enumerate((10, 0, 0), 1)]


@pytest.fixture
def one_idle(tmp_path) -> str:
    """Write input where customer 1 is inactive for 366 days, 2 for 365, and 4 has no timestamp."""
    lines = [
        line(customer_id=customer_id, day=day)
        for customer_id, day in ((1, 0), (2, 1), (3, -9), (3, 365))
    ]
    lines += [line(customer_id=customer_id, invoice_ts=None) for customer_id in (1, 4)]
    return write_tables(tmp_path / "input", invoice_lines=lines)


def test_purge_deletes_all_copies_and_is_idempotent(spark, one_idle, store, tmp_path):
    for _ in range(2):
        retained = campaigns.purge_inactive_customers(
            spark, one_idle, store.folder.path
        )
        assert collect_sorted_rows(retained, "customer_id", "stored_lines") == [
            (2, 1),
            (3, 2),
            (4, 1),
        ]
    assert store.reopened().version == 2
    files = (tmp_path / "store").glob("*/*/*.parquet")
    files_with_purged_id = [
        file for file in files if 1 in pq.read_table(file)["customer_id"].to_pylist()
    ]
    assert [file.parts[-3] for file in files_with_purged_id] == [campaigns.SUPPRESSED]


def test_resumed_purge_logs_stale_paths_from_interrupted_run(
    spark, one_idle, store, caplog
):
    with stopping_after("append", campaigns.SUPPRESSED):
        campaigns.purge_inactive_customers(spark, one_idle, store.folder.path)
    (stale_path,) = store.reopened().paths(campaigns.LINES)
    retained = campaigns.purge_inactive_customers(spark, one_idle, store.folder.path)
    assert (
        collect_sorted_rows(retained, "customer_id") == [(2,), (3,), (4,)]
        and stale_path in caplog.text
    )
    assert collect_sorted_rows(store.reopened().read(campaigns.SUPPRESSED)) == [(1,)]
