"""Test the domain classifier and the sampling rates that set each domain's token share."""

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    texts,
    with_conflicting_columns,
)
from tillsight.functions.frames import create_small_df
from tillsight.llm import jobs
from tillsight.llm.domains import fit_domain_model, with_domains
from tillsight.llm.mixing import MixtureSettings, resample_domains, with_sampling_rates

DOMAINS = ("code", "news", "web")


@pytest.fixture(scope="module")
def blurred(spark):
    """Documents whose posterior probability is spread across several domains."""
    rng = np.random.default_rng(4)
    token_counts = rng.integers(0, 500, 3000)
    posteriors = rng.dirichlet([0.2, 0.4, 1.2], 3000)
    rows = zip(range(3000), token_counts.tolist(), posteriors.tolist())
    return create_small_df(
        spark, rows, "doc_id long, n_tokens long, posterior array<double>"
    )


def totals(pdf, weight_column: str = "rate") -> np.ndarray:
    return (pdf[weight_column] * pdf.n_tokens).to_numpy() @ np.stack(pdf.posterior)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    documents = jobs.read_table(spark, medium_dir, "documents")
    labels = documents.where("doc_id % 2 = 0").selectExpr("doc_id", "lang AS domain")
    model = fit_domain_model(documents, labels)
    held_out = documents.where("doc_id % 2 = 1").collect()
    is_correct = [
        model.domains[model.posterior(row.text).argmax()] == row.lang
        for row in held_out
    ]
    assert np.mean(is_correct) > 0.95


def test_expected_token_totals_match_targets(spark, blurred):
    settings = MixtureSettings(
        {"code": 3, "news": 3, "web": 4}, budget=400_000, max_rate=2
    )
    rates_pdf = with_sampling_rates(blurred, DOMAINS, settings).toPandas()
    assert totals(rates_pdf) == pytest.approx([120_000, 120_000, 160_000], rel=1e-3)
    assert (rates_pdf.rate.min(), rates_pdf.rate.max()) == (0, 2)
    assert (rates_pdf.copies - rates_pdf.rate).abs().max() < 1
    assert totals(rates_pdf, "copies") == pytest.approx(totals(rates_pdf), rel=0.05)


def test_mixture_moves_toward_infeasible_targets(spark, blurred):
    settings = MixtureSettings({"code": 1}, budget=10**6, max_rate=1, max_steps=5)
    rates_pdf = (
        with_sampling_rates(blurred, DOMAINS, settings).toPandas().assign(once=1)
    )
    assert rates_pdf.rate.between(0, 1).all()
    before = totals(rates_pdf, "once")
    after = totals(rates_pdf)
    assert after[0] / after.sum() > 2 * before[0] / before.sum()


@pytest.mark.parametrize(("max_rate", "doubt"), [(1, 0.0), (4, 0.0), (1, 1e-4)])
def test_rare_domain_does_not_shrink_other_domains(spark, max_rate, doubt):
    posteriors = [
        [1.0, 0.0, 0.0],
        *[[doubt, 1 - doubt, 0.0]] * 300,
        *[[doubt, 0.0, 1 - doubt]] * 700,
    ]
    rows = [(n, 100 if n else 10, posterior) for n, posterior in enumerate(posteriors)]
    classified = create_small_df(
        spark, rows, "doc_id long, n_tokens long, posterior array<double>"
    )
    rates_pdf = (
        with_sampling_rates(classified, DOMAINS, MixtureSettings(max_rate=max_rate))
        .toPandas()
        .set_index("doc_id")
    )
    code, news, web = totals(rates_pdf)
    assert rates_pdf.rate[0] == pytest.approx(max_rate, rel=1e-2)
    assert web / news == pytest.approx((7 / 3) ** 0.5, rel=1e-3)
    assert code + news + web == pytest.approx(
        {1: 72_045, 4: 100_010}[max_rate], rel=1e-3
    )


def test_respects_explicit_weights_for_rare_domain():
    settings = MixtureSettings({"code": 1, "web": 1}, max_rate=1)
    assert settings.targets(DOMAINS, np.array([100, 1e4, 1e4])) == pytest.approx(
        [95, 0, 95]
    )


def test_rejects_unknown_domains():
    with pytest.raises(ValueError, match="domains"):
        MixtureSettings({"poetry": 1}).targets(DOMAINS, np.ones(3))


def test_default_mixture_upweights_low_resource_languages(spark, small_dir):
    rates_pdf = jobs.domain_mixture(spark, small_dir).toPandas().assign(once=1)
    weights = np.sqrt(totals(rates_pdf, "once"))
    assert totals(rates_pdf) == pytest.approx(
        weights / weights.sum() * rates_pdf.n_tokens.sum(), rel=1e-3
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None), (2, "")], []])
def test_keeps_all_rows_when_labels_are_missing(spark, encoder, plain_ids, rows):
    documents = with_conflicting_columns(
        texts(spark, rows), "rate", "copies", "posterior", "n_tokens"
    )
    model = fit_domain_model(
        documents, documents.selectExpr("doc_id", "NULL AS domain")
    )
    resampled = resample_domains(with_domains(documents, model, encoder), model.domains)
    actual = [(row.doc_id, row.n_tokens) for row in resampled.collect()]
    assert sorted(actual, key=repr) == sorted(
        ((n, len(plain_ids(t))) for n, t in rows), key=repr
    )
    if rows:
        assert_conflicting_columns_preserved(resampled)
