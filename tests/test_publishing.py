"""Tests for the end-to-end analysis, the published datasets and the CLI."""

import json
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.datasets import HEADER, EDGE_CASE_TEXTS, SMALL_CSV, line, write_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tillsight import cli
from tillsight.definitions import resolve_dependencies
from tillsight.operators import model_selection
from tillsight.plans import ingestion, publishing
from tillsight.schema import PCA_COLUMNS, RFM_COLUMNS
from tillsight.storage.store import Store

SEGMENTED_COLUMNS = [*RFM_COLUMNS, "segment"]

# Maps each stored report to its reference SQL definition.
REPORTS = {
    "audit": "cleaning_audit",
    "seg_summary": "segment_summary",
    "top_products": "top_products_by_segment",
    "country_rev": "top_countries",
    "monthly_rev": "monthly_revenue",
}


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory) -> Store:
    return publishing.publish(spark, odd_dir, str(tmp_path_factory.mktemp("published")))


def run_reference_query_on_csv(data_dir: str, name: str):
    statement = (
        f"-- uses: report = {name}(invoice_lines = ingest_invoice_csv)\nFROM report\n"
    )
    return run_sql(data_dir, resolve_dependencies(statement))


def test_full_analysis_stores_consistent_results(spark, odd_dir, store):
    customers = publishing.full_customer_analysis(spark, odd_dir, store.folder.path)
    stored = store.reopened()
    assert_same_rows(
        customers.select(SEGMENTED_COLUMNS),
        run_reference_query(odd_dir, "customer_segments"),
    )
    for dataset, name in REPORTS.items():
        assert_same_rows(stored.read(dataset), run_reference_query(odd_dir, name))

    features = brute_force.z_scores(odd_dir).to_numpy()
    variance_ratios, components = brute_force.principal_axes(features)
    clustered = customers.where("recency IS NOT NULL").orderBy("customer_id").toPandas()
    best = stored.read("best_k").first()
    assert (
        best.k
        == max(stored.read("k_analysis").collect(), key=lambda row: row.silhouette).k
    )
    assert (
        clustered.cluster
        == brute_force.assign_nearest_centres(features, np.array(best.centres))
    ).all()
    assert np.allclose(clustered[list(PCA_COLUMNS)], features @ components.T)
    assert np.allclose(
        np.array(collect_sorted_rows(stored.read("explained_var")))[:, 1],
        variance_ratios,
    )
    null_recency = (
        customers.where("recency IS NULL").select("cluster", *PCA_COLUMNS).distinct()
    )
    assert collect_sorted_rows(null_recency) == [(None,) * 4]


def test_clustering_is_skipped_with_two_customers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, invoice_lines=[line(), line(customer_id=2, day=5)]
    )
    customers = publishing.full_customer_analysis(spark, data_dir)
    assert collect_sorted_rows(customers, "cluster", "segment") == [
        (None, "At-Risk"),
        (None, "Champions"),
    ]


def test_published_datasets_match_reference_queries(spark, odd_dir, published):
    assert len(list(published)) == 12
    for dataset, name in (REPORTS | {"seg_stats": "radar_scores"}).items():
        assert_same_rows(
            published.read(dataset), run_reference_query_on_csv(odd_dir, name)
        )
    all_customers = published.read("rfm_full")
    assert_same_rows(
        all_customers.select(SEGMENTED_COLUMNS),
        run_reference_query_on_csv(odd_dir, "customer_segments"),
    )
    assert_same_rows(published.read("rfm_sample"), all_customers)
    assert_same_rows(
        published.read("seg_meta"), run_sql(odd_dir, "FROM segment_playbook")
    )


def test_publish_quarantines_malformed_records(spark, odd_dir, published):
    file_stats = run_reference_query(odd_dir, "validate_invoice_csv").to_pandas()
    quarantine = Store(spark, published.folder / "_rejected").read("rejected_records")
    assert quarantine.count() == (file_stats.records - file_stats.accepted).sum() > 0


def test_republish_overwrites_results_only_on_success(
    spark, tmp_path, store, monkeypatch
):
    (tmp_path / "sales.csv").write_text(SMALL_CSV)
    for _ in range(2):
        report = publishing.publish_results(spark, str(tmp_path), store.folder.path)
    assert {dataset: tuple(metrics) for dataset, *metrics in report.collect()} == {
        "audit": (1, 87.25),
        "rfm_full": (3, 87.25),
        "rfm_sample": (3, None),
        "k_analysis": (1, None),
        "best_k": (1, None),
        "explained_var": (3, None),
        "seg_summary": (2, 87.25),
        "seg_stats": (2, None),
        "top_products": (4, 75.25),
        "country_rev": (3, 67.25),
        "monthly_rev": (2, 87.25),
        "seg_meta": (6, None),
    }

    def raise_timeout(*_):
        raise TimeoutError

    (tmp_path / "more.csv").write_text(SMALL_CSV.replace("Kettle", "Teapot"))
    monkeypatch.setattr(model_selection, "sweep_k", raise_timeout)
    with pytest.raises(TimeoutError):
        publishing.publish(spark, str(tmp_path), store.folder.path)
    assert store.reopened().read("audit").first().raw_rows == 12


def test_publishes_full_csv_export_and_cleans_up_scratch_tables(
    spark, odd_dir, tmp_path, store
):
    exported_count = ingestion.export_invoice_csv(
        spark, odd_dir, str(tmp_path / "out")
    ).count()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    publishing.publish_csv_export(
        spark, f"{tmp_path}/out/invoice_export", store.folder.path
    )
    assert store.reopened().read("audit").first().raw_rows == exported_count
    assert (
        len(list(store.reopened())) == 12
        and set(checkpoint_dir.glob("*/*")) == paths_before
    )


def test_overview_includes_all_reports_without_scanning_rfm_full(published):
    overview = publishing.read_overview(published)
    assert "rfm_full" not in physical_plan(overview)
    reports = overview.first().asDict()
    assert set(reports) == set(published) - {"rfm_full"}
    for name, records in reports.items():
        assert (
            records
            == published.read(name).orderBy(publishing.REPORT_ORDER[name]).collect()
        )


@pytest.mark.parametrize(
    "rows",
    [
        [
            line(customer_id=2**63 - 1 - n, country=text, day=n)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        [line(invoice=None, invoice_ts=None, country=None)],
    ],
    ids=["odd texts and ids", "whole columns null"],
)
def test_json_round_trip_preserves_customers(spark, tmp_path, odd_dir, store, rows):
    data_dir = write_tables(tmp_path / "input", invoice_lines=rows)
    for input_dir in (odd_dir, data_dir):
        reloaded = publishing.reload_published_customers(
            spark, input_dir, store.folder.path
        )
        assert_same_rows(reloaded, run_reference_query(input_dir, "customer_segments"))


@pytest.fixture
def command_line(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run


def test_cli_lists_and_runs_jobs(command_line, odd_dir, store):
    assert len(command_line("list").splitlines()) == len(cli.get_jobs())
    assert "Norway" in command_line(
        "run", "top_countries", odd_dir, "--output", store.folder.path
    )
    assert_same_rows(
        store.reopened().read("top_countries"),
        run_reference_query(odd_dir, "top_countries"),
    )


def test_cli_publishes_custom_csv_and_preserves_results_on_bad_input(
    command_line, tmp_path, store
):
    def publish(csv_text: str, *options: str) -> None:
        (tmp_path / "sales.csv").write_text(csv_text)
        options += ("--output", store.folder.path)
        command_line("run", "publish_csv_export", str(tmp_path), *options)

    custom_csv = (
        HEADER.replace("Price", "UnitPrice") + "\nA1,P1,Mug,2,12/1/2010 8:26,4,7,Peru\n"
    )
    publish(custom_csv, "--header", "price=UnitPrice", "--date-format", "M/d/yyyy H:mm")
    publish(HEADER)
    with pytest.raises(ValueError, match="Missing column"):
        publish(custom_csv)
    with pytest.raises(Exception, match="12/1/2010"):
        publish(custom_csv, "--header", "price=UnitPrice")
    assert collect_sorted_rows(store.reopened().read("monthly_rev")) == [("2010-12", 8)]


def test_cli_prints_dashboard_payloads(command_line, published):
    detail = json.loads(command_line("segment", published.folder.path, "Champions"))
    assert len(detail["customers"]) == detail["stats"]["customer_count"]
    assert detail["meta"]["actions"] == ["call", None, "call"]
    assert (
        json.loads(command_line("overview", published.folder.path))["best_k"][0]["k"]
        >= 2
    )
