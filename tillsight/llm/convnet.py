"""A small convolutional network over the UTF-8 bytes of a text.

The full text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, max pooling and a hidden layer to produce a logit. The text's probability is the
sigmoid of the mean logit. Pooling per chunk rather than per text lets the network detect features
that are missing from a passage, such as the lack of variety when one word is repeated.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
_CHUNK_OVERLAP = 16
_PADDING_ID = 256
_EMBEDDING_SIZE = 8
_FILTER_WIDTH = 4
_FILTERS = 48
_HIDDEN_UNITS = 16
# Number of chunks scored per batch, sized so that the activations fit in the CPU cache.
_BLOCK_CHUNKS = 16

_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 2
_LEARNING_RATE = 0.01


def chunk_text(text: str, max_chunks: int | None = None) -> np.ndarray:
    """Split text into one row of bytes per chunk, evenly downsampled to ``max_chunks`` if set."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.int16)
    if len(data) < CHUNK_BYTES:
        return np.pad(data, (0, CHUNK_BYTES - len(data)), constant_values=_PADDING_ID)[
            None
        ]
    starts = np.arange(0, len(data) - _CHUNK_OVERLAP, CHUNK_BYTES - _CHUNK_OVERLAP)
    if max_chunks and len(starts) > max_chunks:
        starts = starts[np.linspace(0, len(starts) - 1, max_chunks).astype(int)]
    return sliding_window_view(data, CHUNK_BYTES)[
        np.minimum(starts, len(data) - CHUNK_BYTES)
    ]


class ByteNetwork(NamedTuple):
    """The network's parameters. Also used to hold their gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: str) -> float:
        """Return the probability that the full text has label 1."""
        chunks = chunk_text(text)
        logit_sum = 0.0
        for start in range(0, len(chunks), _BLOCK_CHUNKS):
            pooled = self.responses(chunks[start : start + _BLOCK_CHUNKS]).max(axis=0)
            logit_sum += float((self.hidden_layer(pooled) @ self.output).sum())
        return float(_sigmoid(logit_sum / len(chunks) + float(self.output_bias[0])))

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape ``(positions, chunks, filters)``."""
        positions = np.arange(CHUNK_BYTES - _FILTER_WIDTH + 1)[:, None] + np.arange(
            _FILTER_WIDTH
        )
        windows = self.embedding.take(chunks[:, positions].transpose(1, 0, 2), axis=0)
        conv_output = windows.reshape(-1, len(self.filters)) @ self.filters
        return conv_output.reshape(len(positions), len(chunks), _FILTERS)

    def hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        """Compute each chunk's hidden activations from its max-pooled convolution output."""
        return np.tanh((pooled + self.filter_bias) @ self.hidden + self.hidden_bias)


def train(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    positive_share: float,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train the network on chunks of labelled texts using Adam (Kingma and Ba, 2015).

    Both classes are sampled equally often and reweighted to ``positive_share``. If either class is
    missing, training is skipped and the network predicts ``positive_share`` for every text.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng, positive_share)
    if len(set(labels.tolist())) < 2:
        return network
    middle_chunks = np.array([chunks[len(chunks) // 2] for chunks in examples[:256]])
    network.filter_bias[:] = -network.responses(middle_chunks).max(axis=0).mean(axis=0)

    sampling_probs = 0.5 / np.bincount(labels)[labels]
    weights = np.where(labels, positive_share, 1 - positive_share)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.choice(len(examples), _TEXTS_PER_STEP, p=sampling_probs)
        chunks = np.concatenate(
            [
                examples[i][rng.integers(len(examples[i]), size=_CHUNKS_PER_TEXT)]
                for i in batch
            ]
        )
        grads = loss_gradient(network, chunks, labels[batch], weights[batch])
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-6)
    return network


def loss_gradient(
    network: ByteNetwork, chunks: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the weighted log loss.

    ``chunks`` must hold the same number of consecutive chunks for each text.
    """
    conv_output = network.responses(chunks)
    pooled = conv_output.max(axis=0)
    hidden = network.hidden_layer(pooled)
    logits = (hidden @ network.output).reshape(len(labels), -1)
    errors = weights * (_sigmoid(logits.mean(axis=1) + network.output_bias) - labels)

    grad_logits = np.repeat(errors / logits.size, logits.shape[1]).astype(pooled.dtype)
    grad_hidden = grad_logits[:, None] * network.output * (1 - hidden**2)
    grad_pooled = grad_hidden @ network.hidden.T
    # Max pooling backpropagates only through the window with each filter's maximum activation.
    max_positions = conv_output.argmax(axis=0)[..., None] + np.arange(_FILTER_WIDTH)
    byte_ids = chunks[np.arange(len(chunks))[:, None, None], max_positions]
    windows = network.embedding[byte_ids].reshape(len(chunks), _FILTERS, -1)
    grad_embedded = (grad_pooled[..., None] * network.filters.T).reshape(
        -1, _EMBEDDING_SIZE
    )
    return ByteNetwork(
        embedding=np.column_stack(
            [
                np.bincount(byte_ids.ravel(), grad, _PADDING_ID + 1)
                for grad in grad_embedded.T
            ]
        ),
        filters=np.einsum("cfw,cf->wf", windows, grad_pooled),
        filter_bias=grad_pooled.sum(axis=0),
        hidden=(pooled + network.filter_bias).T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=hidden.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _init_network(rng: np.random.Generator, positive_share: float) -> ByteNetwork:
    def init_weights(n_rows: int, n_cols: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (n_rows, n_cols)).astype(np.float32)

    fan_in = _FILTER_WIDTH * _EMBEDDING_SIZE
    return ByteNetwork(
        embedding=init_weights(_PADDING_ID + 1, _EMBEDDING_SIZE, 0.5),
        filters=init_weights(fan_in, _FILTERS, fan_in**-0.5),
        filter_bias=np.zeros(_FILTERS, np.float32),
        hidden=init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5),
        hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        output=np.zeros(_HIDDEN_UNITS, np.float32),
        output_bias=np.log([positive_share / (1 - positive_share)]).astype(np.float32),
    )


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)
