"""Test scaling, PCA, k-means and cluster metrics against NumPy reference implementations."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.datasets import make_df, line, write_tables
from tests.support import run_reference_query, collect_sorted_rows
from tillsight.functions.frames import create_small_df
from tillsight.operators import (
    cells,
    cluster_models,
    cluster_quality,
    features,
    kmeans,
    model_selection,
)
from tillsight.operators.labelling import ClusterModel, assign_clusters
from tillsight.plans import clustering
from tillsight.plans.analysis import CustomerAnalysis
from tillsight.plans.incremental import score_with_saved_model
from tillsight.schema import PCA_COLUMNS, Z_COLUMNS
from tillsight.session import run_concurrently


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_points_df(spark, coordinates):
    points_pdf = pd.DataFrame(np.array(coordinates, dtype=float), columns=Z_COLUMNS)
    schema = (
        "customer_id bigint, z_recency double, z_frequency double, z_monetary double"
    )
    return create_small_df(spark, points_pdf.itertuples(), schema)


def make_blobs(sizes, centres, stddevs) -> np.ndarray:
    rng = np.random.default_rng(11)
    blob_specs = zip(sizes, centres, stddevs)
    return np.vstack(
        [rng.normal(centre, stddev, (size, 3)) for size, centre, stddev in blob_specs]
    )


def assert_good_fit(points: np.ndarray, centres: np.ndarray) -> None:
    assert len(set(brute_force.assign_nearest_centres(points, centres))) == len(centres)
    assert (
        np.linalg.norm(
            brute_force.compute_cluster_means(points, centres) - centres, axis=1
        ).max()
        <= 0.01
    )
    reference_centres = brute_force.fit_kmeans_with_restarts(points, len(centres))
    assert brute_force.inertia(points, centres) <= 1.05 * brute_force.inertia(
        points, reference_centres
    )


def test_k_sweep_on_four_collinear_points(spark):
    points_df = make_points_df(spark, [(x, 0, 0) for x in (0, 2, 10, 12)])
    sweep = model_selection.sweep_k(points_df)
    assert [candidate.k for candidate in sweep] == [2, 3]
    best = model_selection.select_best_candidate(sweep)
    assert best.centres == [[1, 0, 0], [11, 0, 0]]
    assert (best.inertia, best.davies_bouldin, best.silhouette) == pytest.approx(
        (4, 0.2, 79 / 99)
    )


def test_k_is_capped_at_distinct_point_count(spark):
    points_df = make_points_df(spark, [(0.1, 0, 0), (0.7, 0, 0), (0.3, 1, 0)] * 2000)
    assert [candidate.k for candidate in model_selection.sweep_k(points_df)] == [2, 3]


def test_kmeans_fits_low_variance_data(spark):
    coordinates = make_blobs([5000], [(1.0, 1.0, 1.0)], [1e-4])
    (fit,) = kmeans.fit_kmeans(make_points_df(spark, coordinates), [4])
    assert_good_fit(coordinates, fit.centres)


def write_tables_with_outliers(output_dir, prices: np.ndarray, **extra_tables) -> str:
    """Write tables with one invoice line per customer, replacing 40 prices with outliers."""
    prices = [*[1.0] * 20, *[5100.0] * 20, *prices[40:].round(2).tolist()]
    lines = [line(customer_id=n, price=price) for n, price in enumerate(prices)]
    return write_tables(output_dir, invoice_lines=lines, **extra_tables)


@pytest.mark.parametrize("customers", [4000, 4001, 25_000])
def test_kmeans_splits_dense_cluster_with_outliers_across_input_sizes(
    spark, tmp_path, customers
):
    data_dir = write_tables_with_outliers(
        tmp_path, np.random.default_rng(1).normal(100, 0.3, customers)
    )
    points = brute_force.z_scores(data_dir).to_numpy()
    labelling_jobs = (
        clustering.fit_kmeans,
        clustering.kmeans_by_country,
        score_with_saved_model,
    )
    sweep_df, *labelled_dfs = run_concurrently(
        spark,
        *(
            partial(job, spark, data_dir)
            for job in (clustering.k_sweep, *labelling_jobs)
        ),
    )
    for labelled_df in labelled_dfs:
        assert_good_fit(
            points,
            np.vstack(collect_sorted_rows(labelled_df.select("centre").distinct())),
        )
    for row in sweep_df.collect():
        assert_good_fit(points, np.array(row.centres))
        if customers < 5000:
            labels = brute_force.assign_nearest_centres(points, np.array(row.centres))
            assert (
                abs(
                    row.silhouette
                    - brute_force.silhouette_scores(points, labels).mean()
                )
                < 1e-6
            )


def test_cells_are_merged_over_several_levels_and_refined_as_needed(spark, monkeypatch):
    monkeypatch.setattr(cells, "FIRST_BUDGET", 16)
    points = np.random.default_rng(3).standard_t(3, (5000, 3))
    (fit,) = kmeans.fit_kmeans(make_points_df(spark, points), [5])
    assert_good_fit(points, fit.centres)
    assert_close_silhouettes(spark, points, fit.centres)


def test_kmeans_initializes_from_coarse_cells_without_increasing_budget(
    spark, monkeypatch
):
    budgets, original_summarize = [], cells.summarize

    def summarize_spy(points, budget, largest_group):
        budgets.append(budget)
        return original_summarize(points, budget, largest_group)

    monkeypatch.setattr(cells, "FIRST_BUDGET", 16)
    monkeypatch.setattr(cells, "summarize", summarize_spy)
    points = make_blobs([100, 60, 40], [(0, 0, 0), (4, 0, 0), (2, 4, 0)], [1, 1, 1])
    for fit in kmeans.fit_kmeans(make_points_df(spark, points), [2, 3]):
        assert_good_fit(points, fit.centres)
    assert budgets == [16]


def test_silhouette_tie_selects_lowest_k():
    sweep = [model_selection.Candidate(k, 9, 1.0, 0.5, 1.0, []) for k in (4, 3, 5)]
    assert model_selection.select_best_candidate(sweep).k == 3


def test_constant_features_have_zero_z_scores(spark):
    raw_df = make_df(
        spark, [line(customer_id=n, price=0.7, quantity=1 + n % 2) for n in range(30)]
    )
    analysis = CustomerAnalysis(raw_df)
    z_scores = np.array(
        collect_sorted_rows(analysis.points.select(*Z_COLUMNS).distinct())
    )
    assert z_scores[:, :2].tolist() == [[0, 0], [0, 0]]
    assert z_scores[:, 2] == pytest.approx([-1, 1])
    assert collect_sorted_rows(
        analysis.components.to_frame(spark), "explained_pct"
    ) == [(0,), (0,), (100,)]
    assert (
        CustomerAnalysis(raw_df.where("quantity = 1"))
        .components.to_frame(spark)
        .isEmpty()
    )


def test_first_of_equal_magnitude_loadings_is_positive():
    scaling = features.Scaling(9, [0, 0, 0], [[1, -0.5, 0], [-0.5, 1, 0], [0, 0, 1]])
    pc1_loadings = features.principal_components(scaling).loadings[0]
    assert pc1_loadings == pytest.approx([0.5**0.5, -(0.5**0.5), 0])


def test_scaled_features_persists_scaling_parameters(spark, odd_dir, store):
    features_pdf = clustering.scaled_features(
        spark, odd_dir, store.folder.path
    ).toPandas()
    for measure, *moments in store.reopened().read("scaling").collect():
        log_values = features_pdf[f"log_{measure}"]
        assert moments == pytest.approx([log_values.mean(), np.std(log_values)])


def test_principal_components(spark, data_dir):
    z = brute_force.z_scores(data_dir)
    variance_ratios, axes = brute_force.principal_axes(z.to_numpy())
    scores = collect_sorted_rows(clustering.pca_scores(spark, data_dir))
    assert [row[0] for row in scores] == z.index.tolist()
    assert np.allclose(
        [row[1:] for row in scores], z.to_numpy() @ axes.T, rtol=0, atol=1e-9
    )
    expected = np.column_stack(
        [[1, 2, 3], variance_ratios, np.round(100 * variance_ratios, 1), axes]
    )
    assert np.allclose(
        collect_sorted_rows(clustering.pca_explained_variance(spark, data_dir)),
        expected,
        0,
        1e-9,
    )


def test_density_grid(spark, data_dir):
    z = brute_force.z_scores(data_dir)
    scores = z @ pd.DataFrame(
        brute_force.principal_axes(z.to_numpy())[1].T, Z_COLUMNS, PCA_COLUMNS
    )
    customers = (
        run_reference_query(data_dir, "customer_segments")
        .to_pandas()
        .set_index("customer_id")
    )
    monetary_by_cell = (
        np.floor(scores / 0.25)
        .join(customers)
        .groupby(["segment", "pca1", "pca2"])
        .monetary
    )
    grid = collect_sorted_rows(clustering.pca_density_grid(spark, data_dir))
    assert {row[:3]: row[3] for row in grid} == monetary_by_cell.size().to_dict()
    assert [row[4] for row in grid] == pytest.approx(monetary_by_cell.sum().tolist())


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_kmeans_converges_to_good_fit_and_persists_centres(
    spark, request, store, tables
):
    data_dir = request.getfixturevalue(tables)
    z = brute_force.z_scores(data_dir)
    labelled_pdf = clustering.fit_kmeans(spark, data_dir, store.folder.path).toPandas()
    labelled_pdf = labelled_pdf.set_index("customer_id").sort_index()
    centres_pdf = (
        store.reopened().read("cluster_centres").toPandas().sort_values("cluster_no")
    )
    points = z.to_numpy()
    centres = centres_pdf[list(Z_COLUMNS)].to_numpy()

    assert_good_fit(points, centres)
    assert labelled_pdf.index.equals(z.index)
    assert (
        labelled_pdf.cluster == brute_force.assign_nearest_centres(points, centres)
    ).all()
    assert np.array_equal(np.stack(labelled_pdf.centre), centres[labelled_pdf.cluster])
    assert np.allclose(
        labelled_pdf.distance,
        brute_force.pairwise_distances(points, centres).min(axis=1),
    )
    assert np.allclose(centres_pdf.inertia, brute_force.inertia(points, centres))


def test_fit_does_not_depend_on_partitioning(spark):
    points_df = make_points_df(spark, make_blobs([6000], [(0, 0, 0)], [1]))
    first, second = (
        kmeans.fit_kmeans(points_df.repartition(n), [5])[0] for n in (1, 7)
    )
    assert np.allclose(first.centres, second.centres, rtol=0, atol=1e-9)


def test_k_sweep_metrics_and_best_k(spark, data_dir):
    points = brute_force.z_scores(data_dir).to_numpy()
    sweep = clustering.k_sweep(spark, data_dir).collect()
    assert [(row.k, row.customers) for row in sweep] == [
        (k, len(points)) for k in range(2, 9)
    ]
    for row in sweep:
        centres = np.array(row.centres)
        labels = brute_force.assign_nearest_centres(points, centres)
        assert_good_fit(points, centres)
        assert row.inertia == pytest.approx(brute_force.inertia(points, centres), 1e-9)
        assert row.davies_bouldin == pytest.approx(
            brute_force.davies_bouldin(points, labels), 1e-9
        )
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(points, labels).mean(), 1e-9
        )
    (best,) = clustering.best_k(spark, data_dir).collect()
    assert best.k == max(sweep, key=lambda row: row.silhouette).k


def test_stored_model_silhouettes_are_exact_for_small_inputs(spark, data_dir):
    points = brute_force.z_scores(data_dir).to_numpy()
    summary_rows = clustering.cluster_silhouette(spark, data_dir).collect()
    summaries = {row.model_name: row for row in summary_rows}
    scores_pdf = (
        clustering.customer_silhouettes(spark, data_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    models = brute_force.load_stored_models(data_dir)
    assert set(summaries) == set(scores_pdf.model_name) == set(models)
    for name, centres in models.items():
        labels = centres.index.to_numpy()[
            brute_force.assign_nearest_centres(points, np.stack(centres))
        ]
        model_scores_pdf = scores_pdf[scores_pdf.model_name == name]
        assert (summaries[name].used_clusters, summaries[name].customers) == (
            len(set(labels)),
            len(points),
        )
        assert np.array_equal(model_scores_pdf.cluster, labels)
        if len(set(labels)) == 1:
            assert (
                summaries[name].silhouette is None
                and model_scores_pdf.silhouette.isna().all()
            )
        else:
            expected = brute_force.silhouette_scores(points, labels)
            assert summaries[name].silhouette == pytest.approx(
                expected.mean(), abs=1e-9
            )
            assert np.allclose(model_scores_pdf.silhouette, expected, rtol=0, atol=1e-9)


def assert_close_silhouettes(spark, points: np.ndarray, centres: np.ndarray) -> None:
    model = ClusterModel.numbered("model", centres)
    labelled_df = assign_clusters(make_points_df(spark, points), [model])
    expected = brute_force.silhouette_scores(
        points, brute_force.assign_nearest_centres(points, centres)
    )
    scores_pdf = (
        cluster_quality.customer_silhouettes(labelled_df)
        .toPandas()
        .sort_values("customer_id")
    )
    assert np.abs(scores_pdf.silhouette.to_numpy() - expected).max() < 0.02
    assert (
        abs(
            cluster_quality.mean_silhouette(labelled_df).first().silhouette
            - expected.mean()
        )
        < 0.005
    )


def test_silhouettes_within_tolerance_for_large_inputs(spark, large_dir):
    centres = max(brute_force.load_stored_models(large_dir).values(), key=len)
    assert_close_silhouettes(
        spark, brute_force.z_scores(large_dir).to_numpy(), np.stack(centres)
    )


def test_silhouettes_within_tolerance_for_dense_clusters_with_outliers(spark):
    centres = np.array([(0, 0, 0), (0.004, 0, 0), (3, 3, 3), (-20, 0, 0)])
    points = make_blobs(
        [2500, 2500, 1500, 1, 10], [*centres, (0, 0, 0)], [0.001, 0.001, 1, 0, 0.5]
    )
    assert_close_silhouettes(spark, points, centres)


@pytest.mark.parametrize("jitter", [0, 1e-4])
def test_silhouettes_within_tolerance_for_multimodal_data_with_outliers(
    spark, tmp_path, jitter
):
    rng = np.random.default_rng(1)
    prices = rng.choice([97, 99.5, 100.5, 103], 6000, p=[0.05, 0.45, 0.45, 0.05])
    points = brute_force.z_scores(
        write_tables_with_outliers(tmp_path, prices)
    ).to_numpy()
    points = points + rng.normal(0, jitter, points.shape)
    assert_close_silhouettes(spark, points, np.array([(0, 0, -1), (0, 0, 1)]))


def test_selected_k_has_near_optimal_silhouette_for_heavy_tailed_data(spark):
    points = np.random.default_rng(5).standard_cauchy((4500, 3))
    sweep = model_selection.sweep_k(make_points_df(spark, points), ks=[2, 4, 8])
    exact_scores = {}
    for candidate in sweep:
        labels = brute_force.assign_nearest_centres(points, np.array(candidate.centres))
        exact_scores[candidate.k] = brute_force.silhouette_scores(points, labels).mean()
        assert candidate.silhouette == pytest.approx(
            exact_scores[candidate.k], abs=0.005
        )
    assert (
        exact_scores[model_selection.select_best_candidate(sweep).k]
        >= max(exact_scores.values()) - 0.005
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_refine_centres_matches_lloyds_algorithm(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = brute_force.z_scores(data_dir).to_numpy()
    refined_pdf = (
        clustering.refine_centres(spark, data_dir).toPandas().sort_values("cluster")
    )
    models = brute_force.load_stored_models(data_dir)
    assert set(refined_pdf.model_name) == set(models)
    for name, initial_centres in models.items():
        actual_pdf = refined_pdf[refined_pdf.model_name == name]
        centres, iterations = brute_force.run_lloyd(points, np.stack(initial_centres))
        sizes = np.bincount(
            brute_force.assign_nearest_centres(points, centres), minlength=len(centres)
        )
        assert actual_pdf.cluster.tolist() == initial_centres.index.tolist()
        assert np.allclose(actual_pdf[list(Z_COLUMNS)], centres, rtol=0, atol=1e-9)
        assert actual_pdf.customers.tolist() == sizes.tolist()
        assert set(actual_pdf.rounds) == {iterations}


def test_stored_models_are_evaluated_in_batches(spark, small_dir, monkeypatch):
    monkeypatch.setattr(cluster_models, "MODELS_PER_PASS", 3)
    actual = dict(
        collect_sorted_rows(
            clustering.cluster_inertia(spark, small_dir), "model_name", "inertia"
        )
    )
    expected = (
        run_reference_query(small_dir, "cluster_inertia")
        .to_pandas()
        .set_index("model_name")
        .inertia
    )
    assert actual == pytest.approx(expected.to_dict())


@pytest.mark.parametrize(("tables", "per_pass"), [("odd_dir", 1000), ("large_dir", 20)])
def test_fits_model_per_country_with_enough_customers(
    spark, request, monkeypatch, store, tables, per_pass
):
    monkeypatch.setattr(cluster_models, "COUNTRIES_PER_PASS", per_pass)
    data_dir = request.getfixturevalue(tables)
    z = brute_force.z_scores(data_dir)
    labelled_pdf = clustering.kmeans_by_country(
        spark, data_dir, store.folder.path
    ).toPandas()
    centres_by_country = dict(
        collect_sorted_rows(
            store.reopened().read("country_centres"), "country", "centres.centre"
        )
    )
    assert sorted(labelled_pdf.customer_id) == z.index.tolist()
    assert set(centres_by_country) == {
        name for name, n in labelled_pdf.country.value_counts().items() if n >= 30
    }
    assert labelled_pdf.modelled.equals(labelled_pdf.country.isin(centres_by_country))
    assert (
        labelled_pdf[~labelled_pdf.modelled][["cluster", "centre"]]
        .isna()
        .all(axis=None)
    )
    for country, country_pdf in labelled_pdf[labelled_pdf.modelled].groupby("country"):
        points = z.loc[country_pdf.customer_id].to_numpy()
        centres = np.array(centres_by_country[country])
        assert_good_fit(points, centres)
        assert (
            country_pdf.cluster == brute_force.assign_nearest_centres(points, centres)
        ).all()


def test_only_the_true_number_of_clusters_is_stable(spark):
    centres = [(2, 0, 0), (0, 2, 0), (0, 0, 2)]
    points_df = make_points_df(spark, make_blobs([300] * 3, centres, [0.2] * 3))
    true_k_row, high_k_row = sorted(
        model_selection.cluster_stability(points_df, [3, 7], resamples=5).collect()
    )
    assert true_k_row.stable and true_k_row.resamples == 5
    assert (true_k_row.min_adjusted_rand, true_k_row.weakest_jaccard) == pytest.approx(
        (1, 1)
    )
    assert not high_k_row.stable and high_k_row.mean_adjusted_rand < 0.9


def test_adjusted_rand_and_jaccard_match_reference(spark):
    coordinates = make_blobs([500], [(0, 0, 0)], [1])
    original, *refits = (coordinates[start : start + 3] for start in (0, 3, 6))
    models = [ClusterModel.numbered(*entry) for entry in enumerate([original, *refits])]
    pairs = [(models[0], refit) for refit in models[1:]]
    actual = model_selection.compute_cluster_stability(
        make_points_df(spark, coordinates), pairs
    ).first()

    labels, *refit_labels = (
        brute_force.assign_nearest_centres(coordinates, c) for c in [original, *refits]
    )
    ari_scores = [brute_force.adjusted_rand(labels, other) for other in refit_labels]
    jaccard_scores = [
        brute_force.best_jaccard_scores(labels, other) for other in refit_labels
    ]
    assert actual.mean_adjusted_rand == pytest.approx(np.mean(ari_scores))
    assert actual.min_adjusted_rand == pytest.approx(min(ari_scores))
    assert actual.weakest_jaccard == pytest.approx(
        np.mean(jaccard_scores, axis=0).min()
    )


def test_stability_is_computed_for_every_k(spark, odd_dir):
    stability_rows = clustering.cluster_stability(spark, odd_dir).collect()
    assert sorted(row.k for row in stability_rows) == list(range(2, 9))
    assert all(
        0 < row.min_adjusted_rand <= row.mean_adjusted_rand + 1e-12
        for row in stability_rows
    )
