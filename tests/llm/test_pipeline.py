"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import make_edge_case_rows, texts, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillsight import cli
from tillsight.functions.frames import union_by_name
from tillsight.llm import jobs
from tillsight.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    documents, benchmark, labels = (
        jobs.read_table(spark, medium_dir, name)
        for name in ("documents", "benchmark", "labels")
    )
    high_quality_text = (
        documents.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .first()
        .text
    )
    reversed_text = " ".join(reversed(high_quality_text.split()))
    injected_rows = {
        # Intentionally corrupted so that the quality model rejects it.
        "quality": (9001, reversed_text.upper().replace(" ", "!! ")),
        "near_duplicates": (9002, f"{high_quality_text} and a little more"),
        "decontamination": (9003, f"{reversed_text} {benchmark.first().text}"),
    }
    extra_docs = texts(spark, [*make_edge_case_rows(), *injected_rows.values()])
    docs = with_conflicting_columns(
        union_by_name(documents, extra_docs), "score", "kept", "contaminated", "rate"
    )
    *filter_stages, (_, write_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered = materialize(stage(spark, docs, medium_dir))
        before, after = (
            Counter(collect_sorted_rows(df.drop("tags"))) for df in (docs, filtered)
        )
        assert filtered.dtypes == docs.dtypes and after < before
        if name in injected_rows:
            assert injected_rows[name] in {row[:2] for row in before - after}
            assert after.total() > 0.8 * before.total()
        docs = filtered

    english_shares = [
        sum(row[2] == "en" for row in rows) / len(rows) for rows in (before, after)
    ]
    assert english_shares[1] < english_shares[0] - 0.1
    assert collect_sorted_rows(
        write_stage(spark, docs, medium_dir), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "one text"), (3, "one text")]])
def test_pipeline_runs_without_labels_or_benchmark(spark, tmp_path, rows):
    tables = {
        "documents": texts(spark, rows).selectExpr("*", "string(NULL) AS lang"),
        "benchmark": texts(spark, [], "item_id"),
        "labels": texts(spark, []).selectExpr("doc_id", "1 AS quality"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    )
    assert actual == ([(1, 0, 1), (2, 1, 3)] if rows else [])


def test_corpus_jobs_run_from_cli(spark, small_dir, store, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    available_jobs = cli.discover_jobs(jobs)
    cli.main(
        ["run", "embedding_duplicates", small_dir, "--output", store.folder.path],
        available_jobs,
    )
    stored = store.reopened().read("embedding_duplicates")
    assert len(available_jobs) == 10 and stored.columns == [
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ]
    assert stored.count() == jobs.read_table(spark, small_dir, "embeddings").count()
