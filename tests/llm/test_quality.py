"""Tests for the byte-level CNN and the document quality scores built on it."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.support import physical_plan
from tillsight.functions.frames import create_small_df
from tillsight.llm import convnet, jobs
from tillsight.llm.quality import fit_quality_model, with_quality


def junk(seed: int, words: int = 60) -> str:
    """Generate deliberately corrupted prose as a low-quality example."""
    return prose(seed, words).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    documents = texts(
        spark, [*((n, (junk, prose)[n % 2](n)) for n in range(40)), (40, None)]
    )
    labels = [
        *((n, n % 2) for n in range(41)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(documents, "label"),
        make_labels_df(spark, labels),
        steps=60,
    )


def test_predicts_held_out_labels(spark, medium_dir):
    scores = jobs.quality_scores(spark, medium_dir).toPandas()
    assert len(scores) == jobs.read_table(spark, medium_dir, "documents").count()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        jobs.read_table(spark, medium_dir, "labels").toPandas()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(30) if zlib.crc32(b"%d" % n) % 3 == 1]
    texts(spark, [(n, prose(n)) for n in range(30)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_labels_df(spark, [(n, n % 2) for n in held_out_ids]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {
        row.score for row in jobs.quality_scores(spark, str(tmp_path)).collect()
    } == {0.5}


@pytest.mark.parametrize("length", [1, 127, 128, 129, 240, 241, 1000])
def test_chunks_cover_every_byte(length):
    for offset in range(length):
        assert (
            convnet.chunk_text("a" * offset + "b" + "a" * (length - offset - 1))
            == ord("b")
        ).any()


def test_gradient_matches_finite_differences(model):
    network = convnet.ByteNetwork(*(param.astype(float) / 2 for param in model))
    chunks = convnet.chunk_text(prose(1, 200))[:4]
    labels = np.array([0, 1])

    def compute_loss() -> float:
        logits = (
            network.hidden_layer(network.responses(chunks).max(axis=0)) @ network.output
        )
        logits = logits.reshape(2, 2).mean(axis=1) + network.output_bias
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for param, gradient in zip(
        network, convnet.loss_gradient(network, chunks, labels, np.ones(2))
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        )


def test_end_of_long_text_affects_score(model):
    prefix = prose(1, 2000)
    assert model.probability(prefix) > 0.5 > model.probability(prefix + junk(2, 8000))


def test_scores_all_edge_case_rows(spark, model):
    scored = with_quality(
        with_conflicting_columns(
            texts(spark, make_edge_case_rows()), "Score", "predicted"
        ),
        model,
    )
    rows = scored.collect()
    assert all(
        row.score == pytest.approx(model.probability(row.text or "")) for row in rows
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.predicted == (row.score >= 0.5) for row in rows
    )
    assert_conflicting_columns_preserved(scored)
    assert with_quality(texts(spark, []), model).isEmpty()


def test_filtering_scores_each_text_once_without_a_shuffle(spark, model):
    plan = physical_plan(
        with_quality(texts(spark, make_edge_case_rows()), model).where("predicted = 1")
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_single_class_model_predicts_smoothed_prior(spark):
    documents = texts(spark, [(1, "a"), (2, "b")])
    model = fit_quality_model(documents, make_labels_df(spark, [(1, 1), (2, 1)]))
    assert model.probability(junk(1)) == pytest.approx(3 / 4)
