"""Streams process each row exactly once, regardless of arrival order, failures and restarts."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.datasets import HEADER, SMALL_CSV, START, make_feed_row, make_df, make_table
from tests.support import assert_same_rows, run_reference_query, collect_sorted_rows
from tillsight.functions.frames import create_small_df
from tillsight.schema import LOG_COLUMNS, MEASURES, Z_COLUMNS
from tillsight.sources import csv_ingest, tables
from tillsight.storage.files import Folder
from tillsight.streaming.cancellations import CancelledSales
from tillsight.streaming.cleaning import CleaningAudit, CleanLines
from tillsight.streaming.customers import (
    ClusterTracking,
    CustomerFeatures,
    Reactivations,
)
from tillsight.streaming.job import read_feed, replay_feed
from tillsight.streaming.revenue import DailyRevenue, watch_csv_folder


def make_feed_df(spark, *rows):
    return make_df(spark, rows, "invoice_feed")


@pytest.mark.parametrize(
    ("job", "definition", "committed"),
    [
        (CleanLines, "stream_clean_lines", False),
        (CleanLines, "stream_clean_lines", True),
        (CleaningAudit, "stream_cleaning_audit", True),
        (CustomerFeatures, "stream_customer_rfm", False),
    ],
)
def test_recovers_from_failure_in_second_trigger(
    spark, odd_dir, store, job, definition, committed
):
    """Inject a failure just before or after the store commit, ahead of the checkpoint commit."""
    create_text = Folder.create_text

    def fail_on_second_manifest(folder, name, text):
        is_second = name.endswith("000002.json")
        if committed or not is_second:
            create_text(folder, name, text)
        if is_second:
            raise TimeoutError("stopped by the test")

    feed = tables.invoice_feed(spark, odd_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", fail_on_second_manifest)
        replay_feed(feed, job(store))
    assert_same_rows(
        replay_feed(feed, job(store.reopened())),
        run_reference_query(odd_dir, definition),
    )


def test_replaying_longer_feed_adds_only_new_batches(spark, odd_dir, store):
    feed = tables.invoice_feed(spark, odd_dir)
    for feed_snapshot in (feed.where("batch_no < 3"), feed, feed):
        audit = replay_feed(feed_snapshot, CleaningAudit(store.reopened()), runs=1)
    assert_same_rows(audit, run_reference_query(odd_dir, "stream_cleaning_audit"))


def test_rerun_ingests_late_and_extended_batches(spark, store):
    invalid_row = make_feed_row(3, row_seq=3, quantity=0)
    initial_rows = [
        make_feed_row(1, row_seq=1, day=1),
        make_feed_row(3, row_seq=2, day=2),
        invalid_row,
    ]
    extended_rows = [
        *initial_rows,
        invalid_row,
        make_feed_row(2, row_seq=4, day=4),
        make_feed_row(3, row_seq=5, day=5),
    ]
    for rows in (initial_rows, extended_rows):
        lines = replay_feed(
            make_feed_df(spark, *rows), CleanLines(store.reopened()), runs=1
        )
    assert [ts.day for (ts,) in collect_sorted_rows(lines, "invoice_ts")] == [
        2,
        3,
        5,
        6,
    ]
    assert store.reopened().read("quarantine").count() == 2


@pytest.mark.parametrize(
    "job", [CleanLines, CleaningAudit, CustomerFeatures, DailyRevenue]
)
def test_state_schema_excludes_description(spark, store, tmp_path, job):
    replay_feed(make_feed_df(spark, make_feed_row(1)), job(store))
    schema = (tmp_path / "store/_checkpoint/state/0/0/_metadata/schema").read_bytes()
    assert b"digest" in schema and b"description" not in schema


def test_result_is_independent_of_feed_order_and_batching(spark, odd_dir, store):
    feed = tables.invoice_feed(spark, odd_dir)
    reversed_feed = feed.withColumn("batch_no", -feed.row_seq)
    result = replay_feed(reversed_feed, CustomerFeatures(store), runs=5)
    assert_same_rows(result, run_reference_query(odd_dir, "stream_customer_rfm"))


def test_running_stream_appends_new_lines_and_quarantines_bad_rows(
    spark, tmp_path: Path, store
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = CleanLines(store)
    query = job.start(read_feed(spark, str(input_dir)), interval="100 milliseconds")
    try:
        for batch in (1, 2):
            rows = [
                make_feed_row(batch),
                make_feed_row(batch, day=batch),
                make_feed_row(batch, quantity=0),
            ]
            pq.write_table(make_table("invoice_feed", rows), tmp_path / "draft")
            (tmp_path / "draft").rename(input_dir / f"{batch}.parquet")
            query.processAllAvailable()
            assert store.reopened().read("clean_lines").count() == 1 + batch
    finally:
        query.stop()
    assert collect_sorted_rows(
        store.read("quarantine"), "batch_no", "quantity", "reason"
    ) == [
        (1, 0, "bad_quantity_or_price"),
        (2, 0, "bad_quantity_or_price"),
    ]
    assert (
        "rocksdb"
        in str(query.recentProgress[0].stateOperators[0].customMetrics).lower()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_on_time_duplicate_reclassifies_late_line(spark, store):
    on_time_ts = START + timedelta(days=7)
    late_ts = START + timedelta(days=7, microseconds=1)
    job = DailyRevenue(store)
    feed = make_feed_df(
        spark,
        make_feed_row(1, arrived_at=late_ts),
        make_feed_row(1, arrived_at=late_ts, quantity=3),
        make_feed_row(2, arrived_at=on_time_ts),
        make_feed_row(3, arrived_at=late_ts),
    )
    assert collect_sorted_rows(replay_feed(feed, job)) == [
        (START.date(), "Norway", 1, 10.0, 1, 30.0)
    ]
    assert collect_sorted_rows(job.late_lines(), "quantity") == [(3,)]


def test_late_arriving_earlier_purchase_corrects_alert(spark, store):
    schema = "customer_id bigint, segment string, last_ts timestamp_ntz"
    lapsed = create_small_df(spark, [(1, "At-Risk", START)], schema)
    batch_days = [(1, 90), (2, 70), (3, 80), (3, 50)]
    feed = make_feed_df(
        spark, *(make_feed_row(batch, day=day) for batch, day in batch_days)
    )
    alerts = replay_feed(feed, Reactivations(store, lapsed, START + timedelta(days=50)))
    assert collect_sorted_rows(alerts) == [
        (1, "At-Risk", START + timedelta(days=70), 70)
    ]


def test_matches_cancellation_arriving_before_sale(spark, store):
    feed = make_feed_df(
        spark,
        make_feed_row(1, invoice="C1", day=30, price=None),
        make_feed_row(1, invoice="C1", day=30.001),
        make_feed_row(2),
        make_feed_row(3, quantity=2),
        make_feed_row(3, invoice="C1", day=0),
        make_feed_row(3, invoice="C1", day=-0.001),
    )
    assert collect_sorted_rows(
        replay_feed(feed, CancelledSales(store)), "hours_after"
    ) == [(0,), (720,)]


def test_csv_files_are_ingested_incrementally(spark, tmp_path: Path, store):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    duplicate_line = SMALL_CSV.splitlines()[2]
    new_line = "B1,P1,Kettle,1,,4,9,Peru"
    reordered = [
        ",".join(text.split(",")[::-1]) for text in (HEADER, duplicate_line, new_line)
    ]
    files = {
        "first.csv": SMALL_CSV,
        "reordered.csv": "\n".join([*reordered, "cut,off"]),
        "misnamed.csv": "\n".join([HEADER.lower(), new_line]),
    }
    for name, text in files.items():
        (input_dir / name).write_text(text)
        report = watch_csv_folder(spark, str(input_dir), store.folder.path)
    assert collect_sorted_rows(report) == [
        (None, 1, 4.0),
        ("2024-01", 3, 30.25),
        ("2024-03", 3, 57.0),
    ]
    quarantine = store.reopened().read(csv_ingest.QUARANTINE_TABLE)
    assert collect_sorted_rows(quarantine, "line_no", "reason") == [
        (2, "bad_header"),
        (4, "bad_shape"),
    ]


def test_corrected_csv_file_replaces_previous_lines(spark, tmp_path: Path, store):
    malformed_csv = f"{HEADER}\nB1,P1,Kettle,1,,4,9,Peru\ncut,off\n"
    for text in (malformed_csv, SMALL_CSV):
        (tmp_path / "my sales.csv").write_text(text)
        report = watch_csv_folder(spark, str(tmp_path), store.folder.path)
    assert collect_sorted_rows(report) == [("2024-01", 3, 30.25), ("2024-03", 3, 57.0)]
    corrected_store = store.reopened()
    assert corrected_store.read(csv_ingest.QUARANTINE_TABLE).isEmpty()
    watch_csv_folder(spark, str(tmp_path), store.folder.path)
    assert store.reopened().version == corrected_store.version


def test_centroids_take_one_kmeans_step_on_updated_customers(spark, odd_dir, store):
    job = ClusterTracking.from_history(
        store,
        tables.invoice_lines(spark, odd_dir),
        tables.read_table(spark, odd_dir, "cluster_centres"),
    )
    centroids = replay_feed(tables.invoice_feed(spark, odd_dir), job, runs=1).toPandas()

    log_rfm = (
        run_reference_query(odd_dir, "scaled_features")
        .to_pandas()[list(LOG_COLUMNS)]
        .to_numpy()
    )
    updated_rfm = (
        run_reference_query(odd_dir, "upsert_customer_rfm")
        .to_pandas()[list(MEASURES)]
        .dropna()
    )
    points = (np.log1p(updated_rfm.to_numpy()) - log_rfm.mean(axis=0)) / log_rfm.std(
        axis=0
    )
    for name, initial_centroids in brute_force.load_stored_models(odd_dir).items():
        actual = centroids[centroids.model_name == name].sort_values("cluster")
        expected = brute_force.compute_cluster_means(
            points, np.stack(initial_centroids)
        )
        assert np.allclose(actual[list(Z_COLUMNS)], expected)
        assert np.allclose(
            actual.drift, np.linalg.norm(expected - np.stack(initial_centroids), axis=1)
        )
        assert actual.customers.sum() == len(points)
