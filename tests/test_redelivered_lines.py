"""Tests that deduplication task sizes stay bounded however often lines are redelivered."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.datasets import line, write_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    session_settings,
)
from tests.test_definitions import JOBS, SQL_STATEMENT_NAMES
from tests.test_task_sizes import largest_task
from tillsight.operators import cleaning, repeats
from tillsight.session import TASK_ROWS_SETTING
from tillsight.storage.scratch import materialize

TASK_ROWS = 250
LINES = [
    line(
        customer_id=n % 60,
        invoice=f"INV{n % 210}",
        day=n % 97,
        quantity=n + 1,
        country=country,
    )
    for n, country in enumerate(["Norway", "Peru", None] * 100)
]
CLEANING_JOBS = [
    "assign_clusters",
    "best_k",
    "champion_gap",
    "cluster_davies_bouldin",
    "cluster_inertia",
    "cluster_profiles",
    "cluster_segment_overlap",
    "country_segments",
]


@pytest.fixture(scope="module")
def redelivered_dir(tmp_path_factory) -> str:
    centres = [("pair", 0, -1.0, 1.0, 1.0), ("pair", 1, 1.0, -1.0, -0.5)]
    data_dir = tmp_path_factory.mktemp("redelivered")
    return write_tables(data_dir, invoice_lines=LINES * 10, cluster_centres=centres)


def run_with_task_size_check(spark, run_job):
    """Collect the result of ``run_job``, asserting that no deduplication task exceeds ``TASK_ROWS``."""
    task_sizes = []

    def materialize_and_record(df):
        materialized = materialize(df)
        if "raw_price" not in materialized.columns:
            task_sizes.append(largest_task(materialized))
        return materialized

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cleaning, "materialize", materialize_and_record)
        with session_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
            rows = run_job().toArrow()
    assert max(task_sizes) <= TASK_ROWS
    return rows


@pytest.mark.parametrize("name", CLEANING_JOBS)
def test_task_size_is_bounded_for_redelivered_history(spark, redelivered_dir, name):
    def run_job():
        return JOBS[name](spark, redelivered_dir)

    expected = (
        run_reference_query(redelivered_dir, name)
        if name in SQL_STATEMENT_NAMES
        else run_job().toArrow()
    )
    assert_same_rows(run_with_task_size_check(spark, run_job), expected)


@pytest.mark.parametrize("name", ["clean_transactions", "rejected_lines"])
def test_task_size_is_bounded_with_skewed_duplicates(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, invoice_lines=LINES * 2 + LINES[2:3] * 900 + [line()]
    )
    rows = run_with_task_size_check(spark, lambda: JOBS[name](spark, data_dir))
    assert_same_rows(rows, run_reference_query(data_dir, name))


def test_hot_key_duplicates_are_spread_across_partitions(spark):
    df = spark.range(0, 4000, 1, 8).selectExpr("IF(id % 2 = 0, NULL, id % 1000) AS key")
    with session_settings(spark, {TASK_ROWS_SETTING: "500"}):
        _, candidates = repeats.split_off_singles(df, ["key"])
    assert max(
        collect_sorted_rows(candidates.groupBy(spark_partition_id()).count(), "count")
    ) <= (500,)
    key_counts = repeats.group_copies(
        candidates, lambda duplicates: duplicates.groupBy("key").count()
    )
    assert_same_rows(key_counts, df.groupBy("key").count())
