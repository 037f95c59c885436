"""Resample a corpus so that each domain supplies a target share of the tokens.

Domain assignments are soft, so a single sampling rate per domain cannot meet the targets. Instead,
each document gets its own rate between 0 and a maximum. Projected gradient descent fits the rates
to minimize the squared error between each domain's sum of rate * tokens * posterior and its
target.

A document's gradient is its posterior times a small vector shared by all documents. The rates are
therefore never stored: each step appends one such vector to a list from which every row computes
its own rate, and one aggregation over two columns gives the totals for the next step.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.functions.expressions import double, comma_separated
from tillsight.storage.scratch import materialize

# Fraction of the limiting domain's tokens that a default budget leaves unused, as slack for the fit.
_HEADROOM = 0.05
# A domain is rare if it has less than this fraction of the largest domain's tokens.
_RARE_THRESHOLD = 0.1


@dataclass(frozen=True)
class MixtureSettings:
    """Configuration of the target domain mixture.

    ``weights`` are relative token shares by domain; unlisted domains get 0. If omitted, shares are
    proportional to each domain's token count raised to ``smoothing``, which upweights small
    domains. Without a token ``budget``, the mixture is as large as the corpus, or as large as
    ``max_rate`` allows. If both are omitted, rare domains do not limit its size: those that cannot
    fill their share are sampled at ``max_rate``, and the others keep their proportions.
    Fitting stops once every total's error, or its change between steps, is within ``tolerance``
    relative to the budget.
    """

    weights: Mapping[str, float] | None = None
    smoothing: float = 0.5
    budget: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = DEFAULT_SEED

    def targets(self, domains: Sequence[str], available: np.ndarray) -> np.ndarray:
        """Return the target token count per domain, given the corpus's expected token counts."""
        if self.weights is None:
            shares = available**self.smoothing
        else:
            shares = np.array(
                [self.weights.get(domain, 0) for domain in domains], float
            )
            if set(self.weights) - set(domains) or shares.min() < 0 or not shares.any():
                raise ValueError(
                    f"Weights must be non-negative shares of the domains {domains}"
                )
        shares = shares / shares.sum()
        if self.budget is not None:
            return shares * self.budget
        is_rare = self.rare(available)
        is_limiting = (shares > 0) & ~is_rare
        max_budget = (
            self.max_rate * (available[is_limiting] / shares[is_limiting]).min()
        )
        caps = np.where(is_rare, self.max_rate * available, np.inf)
        if np.minimum(shares * max_budget, caps).sum() < available.sum() * (
            1 - self.tolerance
        ):
            return np.minimum(shares * (max_budget * (1 - _HEADROOM)), caps)
        targets = shares * available.sum()
        while (targets > caps).any():
            is_capped = targets >= caps
            remaining_budget = available.sum() - caps[is_capped].sum()
            targets = np.where(
                is_capped, caps, shares * remaining_budget / shares[~is_capped].sum()
            )
        return targets

    def rare(self, available: np.ndarray) -> np.ndarray:
        """Return a mask of the domains that may miss their share rather than shrink the mixture."""
        is_default = self.weights is None and self.budget is None
        return is_default & (available < _RARE_THRESHOLD * available.max())


def with_sampling_rates(
    documents: DataFrame,
    domains: Sequence[str],
    settings: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Add each row's sampling ``rate`` and sampled ``copies`` to the output of ``with_domains``.

    ``copies`` is the rate after seeded stochastic rounding. Every row counts towards the totals,
    and duplicate rows get the same result. Infeasible targets are approximated as closely as
    possible. A corpus with no tokens is not reweighted, and empty input returns an empty DataFrame.
    """
    df = materialize(documents)
    overlap = _weighted_sums(
        df, [f"posterior[{i}]" for i in range(len(domains))], len(domains)
    )
    available = overlap.sum(axis=1)
    rate_expr = double(min(1, settings.max_rate))
    if available.any():
        targets = settings.targets(domains, available)
        # Some of a rare domain's posterior mass lies in other domains' documents and is sampled at
        # their rates. Trying to upsample that mass would distort their shares.
        domain_rates = np.divide(
            targets, available, out=np.zeros_like(targets), where=available > 0
        )
        is_saturated = settings.rare(available) & (
            targets >= settings.max_rate * available
        )
        rate_expr = _fit_sampling_rate(
            df,
            overlap,
            np.where(is_saturated, overlap @ domain_rates, targets),
            settings,
        )
    random_expr = KeyedRandom(("doc_id", "n_tokens"), settings.seed).uniform("copies")
    return df.withColumn("rate", expr(rate_expr)).withColumn(
        "copies", expr(f"int(rate + {random_expr})")
    )


def resample_domains(
    documents: DataFrame,
    domains: Sequence[str],
    settings: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Return the output of ``with_sampling_rates`` with each row repeated ``copies`` times."""
    with_copies = with_sampling_rates(documents, domains, settings)
    return with_copies.withColumn(
        "copies", expr("explode(array_repeat(copies, copies))")
    )


def _fit_sampling_rate(
    df: DataFrame, overlap: np.ndarray, targets: np.ndarray, settings: MixtureSettings
) -> str:
    """Run projected gradient descent and return the SQL expression for a row's sampling rate.

    Residuals are weighted by the inverse of the domain ``overlap`` matrix, and rates by their token
    counts. A unit step then always descends, and is exact unless a rate hits a bound.
    """
    initial_rate = min(targets.sum() / overlap.sum(), settings.max_rate)
    preconditioner = np.linalg.pinv(overlap, rcond=1e-10, hermitian=True)
    abs_tolerance = settings.tolerance * targets.sum()
    rate_expr = double(initial_rate)
    totals = initial_rate * overlap.sum(axis=1)
    steps = []
    update_expr = " + ".join(f"posterior[{i}] * step[{i}]" for i in range(len(targets)))
    projected_expr = (
        f"least(greatest(so_far + {update_expr}, 0), {double(settings.max_rate)})"
    )
    while (
        len(steps) < settings.max_steps
        and np.abs(targets - totals).max() > abs_tolerance
    ):
        steps.append(
            f"array({comma_separated(map(double, preconditioner @ (targets - totals)))})"
        )
        rate_expr = f"aggregate(array({comma_separated(steps)}), {double(initial_rate)}, (so_far, step) -> {projected_expr})"
        previous_totals = totals
        totals = _weighted_sums(df, [rate_expr], len(targets))[:, 0]
        if np.abs(totals - previous_totals).max() <= abs_tolerance / 10:
            break
    return rate_expr


def _weighted_sums(
    df: DataFrame, factors: Sequence[str], domain_count: int
) -> np.ndarray:
    """Return the sum of tokens * posterior * factor as a domain-by-factor matrix."""
    posteriors = df.selectExpr(
        "n_tokens", "posterior", f"array({comma_separated(factors)}) AS factors"
    )
    posteriors = posteriors.selectExpr(
        "n_tokens", "factors", "posexplode(posterior) AS (domain, chance)"
    )
    sum_exprs = comma_separated(
        f"sum(n_tokens * chance * factors[{i}])" for i in range(len(factors))
    )
    result = np.zeros((domain_count, len(factors)))
    for domain, values in (
        posteriors.groupBy("domain").agg(expr(f"array({sum_exprs})")).collect()
    ):
        result[domain] = values
    return result
