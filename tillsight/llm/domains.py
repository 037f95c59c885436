"""Predict a text's domain probabilities with a classifier trained on labelled documents.

The model is a softmax regression on the hashed byte trigrams of the full text.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.samples import collect_labelled_sample
from tillsight.llm.tasks import apply_text_udf
from tillsight.llm.tokens import Encoder

_BUCKET_BITS = 10
_BLOCK_BYTES = 2**18
_WEIGHT_DECAY = 1e-5


class DomainModel(NamedTuple):
    """Domain names and a weight matrix with one column per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posterior(self, text: str) -> np.ndarray:
        """Return the probability of each domain for ``text``."""
        return _softmax(_extract_features(text) @ self.weights)


def fit_domain_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 4096, steps: int = 200
) -> DomainModel:
    """Train on up to ``max_examples`` documents that have a ``domain`` in ``labels``.

    Null domains are ignored. If there are no labels, the model has a single domain, ``unlabelled``.
    """
    sample = collect_labelled_sample(
        documents,
        labels.selectExpr("doc_id", "string(domain) AS label"),
        apply_text_udf(lambda text: _extract_features(text).tobytes(), pa.binary()),
        max_examples,
    )
    counts = Counter(row.label for row in sample)
    domains = tuple(sorted(counts)) or ("unlabelled",)
    weights = np.zeros((2**_BUCKET_BITS + 1, len(domains)), np.float32)
    if sample:
        features = np.array([np.frombuffer(row.features, np.float32) for row in sample])
        one_hot_labels = np.array(
            [[row.label == domain for domain in domains] for row in sample]
        )
        # Reweight the sample to match the class distribution of all labelled rows.
        row_weights = np.array(
            [[row.label_rows / counts[row.label]] for row in sample], np.float32
        )
        row_weights /= row_weights.sum()
        velocity = np.zeros_like(weights)
        for _ in range(steps):
            errors = row_weights * (_softmax(features @ weights) - one_hot_labels)
            velocity = 0.97 * velocity - 4 * (
                (errors.T @ features).T + _WEIGHT_DECAY * weights
            )
            weights += velocity
    return DomainModel(domains, weights.astype(float))


def with_domains(
    documents: DataFrame, model: DomainModel, encoder: Encoder
) -> DataFrame:
    """Add ``n_tokens`` and ``posterior`` (in ``model.domains`` order) for each full text.

    A null text is treated as empty and has no tokens.
    """
    posterior = apply_text_udf(
        lambda text: model.posterior(text).tolist(), pa.list_(pa.float64())
    )
    return documents.withColumns(
        {"n_tokens": encoder.token_count(), "posterior": posterior}
    )


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the hashed trigram frequencies, plus a constant bias feature."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(2**_BUCKET_BITS)
    for start in range(0, len(data) - 2, _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + 2].astype(np.uint32)
        trigrams = block[:-2] << 16 | block[1:-1] << 8 | block[2:]
        counts += np.bincount(
            trigrams * 0x9E3779B1 >> 32 - _BUCKET_BITS, minlength=len(counts)
        )
    return np.append(np.sqrt(counts / max(len(data) - 2, 1)), 0.5).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
