"""Test that the large-input code path returns the same rows and groups only likely duplicates."""

import pytest

from tests.support import assert_same_rows, run_reference_query, session_settings
from tests.test_definitions import JOBS, SQL_STATEMENT_NAMES
from tillsight.operators import cleaning
from tillsight.operators.joins import BROADCAST_LIMIT_SETTING
from tillsight.operators.repeats import split_off_singles
from tillsight.session import TASK_ROWS_SETTING

CLEANING_JOBS = [
    "rejected_lines",
    "stream_cluster_updates",
    "upsert_customer_rfm",
    "approx_active_customers",
    "lines_with_segment",
    "merge_feed_lines",
    "approx_customer_segments",
    "approx_rfm_quartiles",
    "assign_clusters",
    "best_k",
    "champion_gap",
    "cluster_davies_bouldin",
    "cluster_inertia",
    "cluster_profiles",
    "cluster_segment_overlap",
    "cluster_silhouette",
    "cluster_stability",
    "country_segments",
]


@pytest.mark.parametrize("name", CLEANING_JOBS)
def test_deduplication_groups_only_candidate_duplicates(
    spark, small_dir, monkeypatch, name
):
    job, candidate_ratios = JOBS[name], []
    expected = (
        run_reference_query(small_dir, name)
        if name in SQL_STATEMENT_NAMES
        else job(spark, small_dir).toArrow()
    )

    def split_spy(lines_df, keys):
        unique_df, candidates_df = split_off_singles(lines_df, keys)
        candidate_ratios.append(candidates_df.count() / lines_df.count())
        return unique_df, candidates_df

    monkeypatch.setattr(cleaning, "split_off_singles", split_spy)
    with session_settings(
        spark, {TASK_ROWS_SETTING: "1000", BROADCAST_LIMIT_SETTING: "4000"}
    ):
        assert_same_rows(job(spark, small_dir), expected)
    assert candidate_ratios[0] < 0.1
