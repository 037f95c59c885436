"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct document lengths. A single pass over the
texts therefore produces a small table from which any context limit can be evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.llm.tokens import Encoder
from tillsight.operators.ranking import running_totals
from tillsight.storage.scratch import materialize


def length_profile(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with ``n_docs`` and cumulative totals.

    ``docs_longer`` and ``tokens_in_longer`` are totals over longer documents, ``quantile`` is the
    fraction of documents of at most this length, and ``truncated_tokens`` is what remains of
    ``total_tokens`` after truncating every document to it. Every row is counted in full, including
    duplicates. Null and empty texts have length 0, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    lengths = documents.select(encoder.token_count().alias("n_tokens"))
    histogram = materialize(
        lengths.groupBy("n_tokens").agg(*aliased_exprs(n_docs="count(*)"))
    )
    cumulative = running_totals(
        histogram, desc("n_tokens"), docs="n_docs", tokens="n_docs * n_tokens"
    )
    return cumulative.selectExpr(
        "n_tokens",
        "n_docs",
        "running_docs - n_docs AS docs_longer",
        "running_tokens - n_docs * n_tokens AS tokens_in_longer",
        "(total_docs - running_docs + n_docs) / total_docs AS quantile",
        "total_tokens - running_tokens + running_docs * n_tokens AS truncated_tokens",
        "total_docs",
        "total_tokens",
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest length that covers that fraction of the documents."""
    literals = comma_separated(f"double({float(p)!r})" for p in probabilities)
    exploded = profile.selectExpr("*", f"explode(array({literals})) AS share")
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(*aliased_exprs(n_tokens="min(n_tokens)"))
    )


def truncation_report(profile: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and retained tokens for each ``context_limit``."""
    literals = comma_separated(f"{int(limit)}L" for limit in context_limits)
    exploded = profile.selectExpr("*", f"explode(array({literals})) AS context_limit")
    over_limit_totals = exploded.groupBy("context_limit", "total_tokens").agg(
        *aliased_exprs(
            docs_cut="max(IF(n_tokens > context_limit, docs_longer + n_docs, 0))",
            theirs="max(IF(n_tokens > context_limit, tokens_in_longer + n_docs * n_tokens, 0))",
        )
    )
    return over_limit_totals.selectExpr(
        "context_limit",
        "docs_cut",
        "total_tokens - theirs + docs_cut * context_limit AS truncated_tokens",
        "total_tokens",
    )
