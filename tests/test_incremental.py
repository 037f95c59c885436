"""Test that persisted results stay correct when runs are retried, rebatched or interrupted."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.datasets import make_feed_row, make_df, line, write_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    stopping_after,
)
from tillsight.operators import cleaning, incremental, revenue, segments
from tillsight.operators.saved_model import CustomerModel
from tillsight.plans import history, resumable
from tillsight.plans import incremental as jobs
from tillsight.schema import LOG_COLUMNS, MEASURES, PCA_COLUMNS, Z_COLUMNS
from tillsight.sources import tables


def test_splitting_feed_preserves_all_rows_in_batch_order(spark):
    feed_df = make_df(
        spark, [make_feed_row(batch) for batch in (-4, 1, 2, 2, 50)], "invoice_feed"
    )
    deliveries = [
        collect_sorted_rows(df, "batch_no")
        for df in tables.split_into_deliveries(feed_df).values()
    ]
    assert len(deliveries) == 3 and sum(deliveries, []) == collect_sorted_rows(
        feed_df, "batch_no"
    )


@pytest.mark.parametrize("name", ["merge_feed_lines", "upsert_customer_rfm"])
def test_feed_replay_is_idempotent(spark, odd_dir, store, name):
    incremental.initialize_customer_tables(store, tables.invoice_lines(spark, odd_dir))
    incremental.merge_customers(store, tables.invoice_feed(spark, odd_dir))
    replayed_df = getattr(jobs, name)(spark, odd_dir, store.folder.path)
    assert_same_rows(replayed_df, run_reference_query(odd_dir, name))


def test_incremental_jobs_cannot_share_store_directory(spark, empty_dir, store):
    jobs.merge_feed_lines(spark, empty_dir, store.folder.path)
    with pytest.raises(ValueError, match="kept by merge_feed_lines"):
        jobs.restate_monthly_revenue(spark, empty_dir, store.folder.path)


def test_upsert_recovers_from_failure_between_table_writes(spark, odd_dir, store):
    with stopping_after("upsert", incremental.CUSTOMER_TOTALS_TABLE):
        jobs.upsert_customer_rfm(spark, odd_dir, store.folder.path)
    resumed_df = jobs.upsert_customer_rfm(spark, odd_dir, store.folder.path)
    assert_same_rows(resumed_df, run_reference_query(odd_dir, "upsert_customer_rfm"))


def test_only_months_with_new_lines_are_rewritten(spark, store):
    lines_df = incremental.initialize_line_table(
        store, make_df(spark, [line(day=0), line(day=40)])
    )
    store.replace(incremental.MONTHLY_REVENUE_TABLE, revenue.monthly_totals(lines_df))
    feed_df = make_df(
        spark, [make_feed_row(1, day=day) for day in (0, 41, 70)], "invoice_feed"
    )
    incremental.merge_months(store, feed_df)
    written_df = spark.read.parquet(store.paths(incremental.MONTHLY_REVENUE_TABLE)[-1])
    assert collect_sorted_rows(written_df) == [("2024-02", 2, 20), ("2024-03", 1, 10)]
    incremental.merge_months(store, feed_df)
    assert collect_sorted_rows(store.read(incremental.MONTHLY_REVENUE_TABLE)) == [
        ("2024-01", 1, 10),
        *collect_sorted_rows(written_df),
    ]


def test_merge_prunes_unaffected_month_partitions(spark, store, tmp_path):
    lines = [*(line(day=day) for day in (0, 40, 70, 100)), line(invoice_ts=None)]
    incremental.initialize_line_table(store, make_df(spark, lines))
    # Corrupt the partitions that should be pruned so that reading any of them fails.
    for file in tmp_path.glob("store/lines/*/*/*.parquet"):
        if file.parent.name not in ("sales_month=202402", "sales_month=202404"):
            file.write_bytes(b"unreadable")
    feed_df = make_df(
        spark, [make_feed_row(1, day=day) for day in (40, 41, 100)], "invoice_feed"
    )
    assert collect_sorted_rows(incremental.merge_lines(store, feed_df), "row_seq") == [
        (2,)
    ]


def test_small_month_partition_is_written_as_one_file(spark, store):
    lines_df = make_df(spark, [line(day=day) for day in range(70)]).repartition(8)
    stored_df = store.replace(
        "lines",
        incremental.cluster_by_day(lines_df),
        incremental.MONTH_PARTITION_COLUMNS,
    )
    assert (
        len(stored_df.inputFiles())
        == stored_df.select("sales_month").distinct().count()
        == 3
    )


def test_only_new_or_changed_batches_are_merged(spark, store):
    initial_rows = [make_feed_row(1), make_feed_row(3)]
    merged_batches = []
    for rows in (
        initial_rows,
        initial_rows,
        [*initial_rows, make_feed_row(2), make_feed_row(3)],
    ):
        feed_df = make_df(spark, rows, "invoice_feed")
        incremental.merge_pending_batches(
            store,
            feed_df,
            lambda _, pending_df: merged_batches.append(
                collect_sorted_rows(pending_df, "batch_no")
            ),
        )
    assert merged_batches == [[(1,), (3,)], [(2,), (3,), (3,)]]


def test_restate_monthly_revenue_is_idempotent(spark, odd_dir, store):
    for _ in range(2):
        report_df = jobs.restate_monthly_revenue(spark, odd_dir, store.folder.path)
    assert_same_rows(report_df, run_reference_query(odd_dir, "restate_monthly_revenue"))


def test_retry_preserves_stored_segments_and_change_log(spark, odd_dir, store):
    for _ in range(2):
        changes_df = jobs.refresh_segments(spark, odd_dir, store.folder.path)
    rfm_df = spark.createDataFrame(run_reference_query(odd_dir, "upsert_customer_rfm"))
    expected_df = segments.assign_segments(rfm_df).select("customer_id", "segment")
    assert_same_rows(store.reopened().read("segments"), expected_df)
    for actual_df in (changes_df, store.reopened().read("segment_changes")):
        assert_same_rows(actual_df, run_reference_query(odd_dir, "refresh_segments"))


def test_single_history_partition_can_be_overwritten(spark, odd_dir, store):
    expected_df = spark.createDataFrame(run_reference_query(odd_dir, "segment_history"))
    store.replace(
        history.HISTORY_TABLE,
        expected_df.where("month <> '2024-03' OR customer_id < 9"),
        ["month"],
    )
    lines_df = cleaning.clean_lines(tables.invoice_lines(spark, odd_dir))
    history.replace_history_month(store, lines_df, date(2024, 3, 1))
    assert_same_rows(store.reopened().read(history.HISTORY_TABLE), expected_df)


def test_monthly_merge_into_segment_spells_is_idempotent(spark, odd_dir, store):
    history_df = spark.createDataFrame(run_reference_query(odd_dir, "segment_history"))
    latest_months = [
        month for (month,) in collect_sorted_rows(history_df.select("month").distinct())
    ][-3:]
    history.backfill_spells(store, history_df, before=latest_months[0])
    for month in [*latest_months, latest_months[-1], latest_months[0]]:
        history.merge_month_into_spells(store.reopened(), history_df, month)
    assert_same_rows(
        store.reopened().read(history.SPELLS_TABLE),
        run_reference_query(odd_dir, "segment_spells"),
    )


def test_resumed_analysis_reuses_completed_stages(spark, odd_dir, store):
    with stopping_after("replace", "segments"):
        resumable.staged_analysis(spark, odd_dir, store.folder.path)
    assert "segments" in store.folder and "segments" not in store.reopened()

    report_df = resumable.staged_analysis(spark, odd_dir, store.folder.path)
    expected_reuse = {"clean": True, "rfm": True, "segments": False, "summary": False}
    assert dict(collect_sorted_rows(report_df, "stage", "reused")) == expected_reuse
    assert_same_rows(
        store.reopened().read("segments"),
        run_reference_query(odd_dir, "customer_segments"),
    )
    assert_same_rows(
        store.reopened().read("summary"),
        run_reference_query(odd_dir, "segment_summary"),
    )


def test_stages_are_recomputed_when_input_changes(spark, tmp_path: Path, store):
    for price in (1.0, 20.5):
        data_dir = write_tables(tmp_path / "input", invoice_lines=[line(price=price)])
        report_df = resumable.staged_analysis(spark, data_dir, store.folder.path)
        assert (
            collect_sorted_rows(report_df, "reused", "row_count", "amount")
            == [(False, 1, price)] * 4
        )


def test_saved_model_scores_updated_customers_without_refitting(spark, odd_dir, store):
    scored_pdf = jobs.score_with_saved_model(
        spark, odd_dir, store.folder.path
    ).toPandas()
    scored_pdf = scored_pdf.set_index("customer_id").sort_index()
    updated_rfm = run_reference_query(odd_dir, "upsert_customer_rfm").sort_by(
        "customer_id"
    )
    training_pdf = run_reference_query(odd_dir, "scaled_features").to_pandas()
    log_features, training_points = (
        training_pdf[list(columns)].to_numpy() for columns in (LOG_COLUMNS, Z_COLUMNS)
    )
    model = CustomerModel.load(store.reopened())
    centres = np.array(model.centres)

    points = (
        np.log1p(updated_rfm.to_pandas()[list(MEASURES)].to_numpy())
        - log_features.mean(0)
    ) / log_features.std(0)
    has_recency = ~np.isnan(points[:, 0])
    axes = brute_force.principal_axes(training_points)[1]
    assert np.allclose(
        scored_pdf[list(Z_COLUMNS)][has_recency], points[has_recency], rtol=0, atol=1e-9
    )
    assert np.allclose(
        scored_pdf[list(PCA_COLUMNS)][has_recency],
        points[has_recency] @ axes.T,
        rtol=0,
        atol=1e-9,
    )
    assert (
        scored_pdf.cluster[has_recency]
        == brute_force.assign_nearest_centres(points[has_recency], centres)
    ).all()
    assert (
        np.abs(
            brute_force.compute_cluster_means(training_points, centres) - centres
        ).max()
        <= 0.01
    )
    assert not has_recency.all() and scored_pdf[~has_recency].drop(
        columns="segment"
    ).isna().all(axis=None)

    q = run_reference_query(odd_dir, "rfm_quartiles").to_pandas().set_index("measure")
    training_thresholds = segments.Thresholds(
        q.q50.recency, q.q50.frequency, q.q75.frequency, q.q50.monetary, q.q75.monetary
    )
    expected_df = segments.assign_segments(
        spark.createDataFrame(updated_rfm), training_thresholds
    )
    assert list(scored_pdf.segment.items()) == collect_sorted_rows(
        expected_df, "customer_id", "segment"
    )
