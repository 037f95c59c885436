"""Tests that deduplication task sizes stay bounded when broadcast joins are disabled."""

import pytest

from tests.datasets import line, write_tables
from tests.support import assert_same_rows, run_reference_query, session_settings
from tests.test_definitions import JOBS, SQL_STATEMENT_NAMES
from tests.test_redelivered_lines import LINES
from tests.test_task_sizes import largest_task
from tillsight.operators import cleaning
from tillsight.operators.repeats import group_copies
from tillsight.session import TASK_ROWS_SETTING
from tillsight.storage.scratch import materialize

TASK_ROWS = 250
CLEANING_JOBS = [
    "best_k",
    "champion_gap",
    "cluster_davies_bouldin",
    "cluster_inertia",
    "cluster_profiles",
    "cluster_segment_overlap",
    "country_segments",
]


def run_with_task_size_check(spark, compute):
    """Collect ``compute()``, asserting no task compares more than ``TASK_ROWS`` distinct lines."""
    max_task_sizes = []

    def group_copies_spy(df, aggregate):
        grouped = group_copies(df, aggregate)
        max_task_sizes.append(largest_task(materialize(grouped)))
        return grouped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cleaning, "group_copies", group_copies_spy)
        with session_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
            result = compute().toArrow()
    assert max(max_task_sizes) <= TASK_ROWS
    return result


@pytest.mark.parametrize("name", CLEANING_JOBS)
def test_deduplication_task_size_is_bounded_without_prefilter(
    spark, tmp_path, no_broadcasts, name
):
    centres = [("pair", 0, -1.0, 1.0, 1.0), ("pair", 1, 1.0, -1.0, -0.5)]
    data_dir = write_tables(
        tmp_path, invoice_lines=LINES + LINES[:10], cluster_centres=centres
    )

    def run_job():
        return JOBS[name](spark, data_dir)

    expected = (
        run_reference_query(data_dir, name)
        if name in SQL_STATEMENT_NAMES
        else run_job().toArrow()
    )
    assert_same_rows(run_with_task_size_check(spark, run_job), expected)


@pytest.mark.parametrize("name", ["clean_transactions", "rejected_lines"])
def test_deduplication_task_size_is_bounded_with_hot_key(
    spark, tmp_path, no_broadcasts, name
):
    data_dir = write_tables(
        tmp_path, invoice_lines=LINES * 2 + LINES[2:3] * 900 + [line()]
    )
    actual = run_with_task_size_check(spark, lambda: JOBS[name](spark, data_dir))
    assert_same_rows(actual, run_reference_query(data_dir, name))
