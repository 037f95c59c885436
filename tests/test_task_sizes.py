"""Customer aggregations scale their partition count with the input to bound rows per task."""

import pytest
from pyspark.sql.functions import input_file_name

from tests.datasets import line, write_tables
from tests.support import assert_same_rows, run_reference_query, session_settings
from tests.test_definitions import JOBS, SQL_STATEMENT_NAMES
from tillsight.operators import cleaning, incremental, rfm
from tillsight.plans import analysis
from tillsight.session import SHUFFLE_PARTITIONS, TASK_ROWS_SETTING
from tillsight.sources import tables
from tillsight.storage.scratch import materialize

TASK_ROWS = 30
AGGREGATION_JOBS = [
    "approx_rfm_quartiles",
    "assign_clusters",
    "champion_gap",
    "cluster_davies_bouldin",
    "cluster_inertia",
    "cluster_profiles",
    "cluster_segment_overlap",
    "country_segments",
]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    lines = [
        line(
            customer_id=n % 300,
            invoice=f"INV{n}",
            day=n % 97,
            quantity=n + 1,
            country=country,
        )
        for n, country in enumerate(["Norway", "Peru", None] * 150)
    ]
    centroids = [("pair", 0, -1.0, 1.0, 1.0), ("pair", 1, 1.0, -1.0, -0.5)]
    data_dir = tmp_path_factory.mktemp("shop")
    return write_tables(
        data_dir, invoice_lines=lines + lines[:10], cluster_centres=centroids
    )


def small_tasks(spark):
    return session_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)})


def largest_task(stored) -> int:
    """Return the maximum number of rows a single task wrote to a materialized table."""
    return max(
        row["count"] for row in stored.groupBy(input_file_name()).count().collect()
    )


@pytest.mark.parametrize("name", AGGREGATION_JOBS)
def test_aggregation_jobs_respect_task_row_limit(spark, shop_dir, monkeypatch, name):
    job, materialized_dfs = JOBS[name], []
    expected = (
        run_reference_query(shop_dir, name)
        if name in SQL_STATEMENT_NAMES
        else job(spark, shop_dir).toArrow()
    )

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(analysis, "materialize", spy_materialize)
    with small_tasks(spark):
        assert_same_rows(job(spark, shop_dir), expected)
    assert max(map(largest_task, materialized_dfs)) <= TASK_ROWS


def test_monthly_stored_and_standalone_totals_respect_task_row_limit(
    spark, shop_dir, store
):
    raw_df = tables.invoice_lines(spark, shop_dir)
    lines = cleaning.clean_lines(raw_df)
    with small_tasks(spark):
        assert largest_task(rfm.customer_rfm(lines)) <= TASK_ROWS
        assert (
            largest_task(analysis.CustomerAnalysis(raw_df, all_reports=True).activity)
            <= TASK_ROWS
        )
        assert (
            largest_task(incremental.initialize_customer_tables(store, raw_df))
            <= TASK_ROWS
        )


def test_session_config_is_restored_when_aggregation_fails(
    spark, shop_dir, monkeypatch
):
    def failing_materialize(df):
        raise OSError(f"{spark.conf.get(SHUFFLE_PARTITIONS)} tasks failed")

    lines = cleaning.clean_lines(tables.invoice_lines(spark, shop_dir))
    monkeypatch.setattr(rfm, "materialize", failing_materialize)
    with session_settings(spark, {TASK_ROWS_SETTING: "1"}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError, match="451 tasks"):
            rfm.customer_rfm(lines)
        assert spark.conf.getAll == original_conf
