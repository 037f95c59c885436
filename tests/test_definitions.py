"""Test that every job with an exact result matches its reference SQL query."""

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

import tillsight
from tests.support import assert_same_rows, run_reference_query, physical_plan
from tillsight.cli import get_jobs

JOBS = get_jobs()
SQL_STATEMENT_NAMES = {
    path.stem for path in Path(tillsight.__file__).parent.glob("*/sql/*.sql")
}
JOBS_WITH_SQL = sorted(SQL_STATEMENT_NAMES & set(JOBS))
JOBS_WITHOUT_SQL = sorted(set(JOBS) - SQL_STATEMENT_NAMES)

# Jobs whose query plan changes when a table is too large to broadcast.
JOIN_JOBS = [
    "basket_pairs",
    "cancellation_matches",
    "catalog_price_check",
    "country_segments",
    "customer_actions",
    "invoice_totals",
    "lines_with_segment",
    "order_book_segment_summary",
    "rejected_lines",
    "revenue_cube",
    "spend_concentration",
    "upsert_customer_rfm",
    "validate_invoice_csv",
]

# Jobs whose arithmetic on timestamps, amounts or counts could overflow.
ARITHMETIC_JOBS = [
    "assign_clusters",
    "cancellation_matches",
    "cohort_retention",
    "invoice_totals",
    "net_customer_spend",
    "segment_history",
    "segment_summary",
    "stream_cancelled_sales",
    "stream_daily_revenue",
    "upsert_customer_rfm",
]


@pytest.fixture(scope="module")
def result_of(spark) -> Iterator[Callable[[str, Sequence[str], str], pa.Table]]:
    """Yield a function that returns one job's result from a cached, concurrent run of a job list.

    Each list runs on its first request for a data directory. Query planning dominates on small
    tables, so running the jobs concurrently takes a third of the time.
    """
    futures_cache: dict[tuple, dict[str, Future]] = {}

    def run_job(name: str, data_dir: str) -> tuple[DataFrame, pa.Table]:
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.toArrow()

    def submit_job(name: str, data_dir: str) -> Future:
        return pool.submit(inheritable_thread_target(spark)(run_job), name, data_dir)

    def get_result(name: str, job_names: Sequence[str], data_dir: str) -> pa.Table:
        cache_key = (data_dir, *job_names)
        if cache_key not in futures_cache:
            futures_cache[cache_key] = {
                job: submit_job(job, data_dir) for job in job_names
            }
            wait(futures_cache[cache_key].values())
        result_df, arrow_table = futures_cache[cache_key][name].result()
        assert not re.search(
            "Cartesian|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
        )
        return arrow_table

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield get_result


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_query(request, result_of, tables, name):
    data_dir = request.getfixturevalue(tables)
    expected = run_reference_query(data_dir, name)
    assert expected.num_rows or tables == "empty_dir"
    assert_same_rows(result_of(name, JOBS_WITH_SQL, data_dir), expected)


@pytest.mark.parametrize("name", JOIN_JOBS)
def test_job_matches_reference_without_broadcast_joins(
    result_of, odd_dir, no_broadcasts, name
):
    assert_same_rows(
        result_of(name, JOIN_JOBS, odd_dir), run_reference_query(odd_dir, name)
    )


@pytest.mark.parametrize("name", ARITHMETIC_JOBS)
def test_extreme_values_do_not_overflow(result_of, extreme_dir, name):
    assert_same_rows(
        result_of(name, ARITHMETIC_JOBS, extreme_dir),
        run_reference_query(extreme_dir, name),
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_reference_query_accept_empty_tables(result_of, empty_dir, name):
    expected_counts = {
        "approx_rfm_quartiles": 9,
        "dashboard_overview": 1,
        "publish_results": 12,
        "staged_analysis": 4,
    }
    assert result_of(name, JOBS_WITHOUT_SQL, empty_dir).num_rows == expected_counts.get(
        name, 0
    )
