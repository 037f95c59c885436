"""Tests that cell aggregation scales its task count with input size without changing results."""

import re

import numpy as np
import pytest

from tests.support import assert_same_rows, physical_plan, session_settings
from tests.test_clustering import make_points_df, make_blobs
from tillsight.operators import (
    cells,
    cluster_quality,
    kmeans,
    labelling,
    model_selection,
)
from tillsight.session import TASK_ROWS_SETTING

TASK_ROWS = 20
SINGLE_START_SETTINGS = kmeans.KMeansSettings(starts=1)


@pytest.fixture
def points(spark):
    return make_points_df(
        spark, make_blobs([200, 120, 80], [(0, 0, 0), (8, 0, 0), (4, 8, 0)], [1, 1, 1])
    )


def run_with_task_size_check(spark, compute):
    """Return ``compute()``, asserting each summary averages at most ``TASK_ROWS`` rows per task."""
    rows_per_task = []
    original_summarize = cells.summarize

    def summarize_spy(points, *args):
        summary = original_summarize(points, *args)
        partition_counts = re.findall(
            r"hashpartitioning\(group\S+ slice\S+ (\d+)\)", physical_plan(summary)
        )
        rows_per_task.append(points.count() / max(map(int, partition_counts)))
        return summary

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cells, "summarize", summarize_spy)
        with session_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
            result = compute()
    assert max(rows_per_task) <= TASK_ROWS
    return result


def test_fit_task_count_scales_with_customers(spark, points):
    def fit_centres():
        return kmeans.fit_kmeans(points, [3], SINGLE_START_SETTINGS)[0].centres

    np.testing.assert_allclose(
        run_with_task_size_check(spark, fit_centres), fit_centres(), rtol=1e-11
    )


def test_silhouette_task_count_scales_with_customers_times_models(spark, points):
    centres = [(0, 0, 0), (8, 0, 0), (4, 8, 0)]
    models = [labelling.ClusterModel.numbered(k, centres[:k]) for k in (2, 3)]

    def compute_silhouettes():
        return cluster_quality.mean_silhouette(
            labelling.assign_clusters(points, models)
        )

    assert_same_rows(
        run_with_task_size_check(spark, compute_silhouettes), compute_silhouettes()
    )


def test_refit_task_count_scales_with_customers_times_resamples(spark, points):
    def compute_stability():
        return model_selection.cluster_stability(
            points, [3], resamples=2, settings=SINGLE_START_SETTINGS
        )

    assert_same_rows(
        run_with_task_size_check(spark, compute_stability), compute_stability()
    )
