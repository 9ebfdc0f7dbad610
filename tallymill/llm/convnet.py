"""A byte-level convolutional network in NumPy.

Each text is split into overlapping chunks, which pass through a byte embedding, a 1D convolution,
global max pooling and a hidden layer. The outputs are averaged over all chunks to produce one
probability per text.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    offsets_to_parent_indices,
)

CHUNK, WIDTH = 256, 8
# Chunks overlap by `WIDTH - 1` bytes, so every `WIDTH`-byte window fits entirely within a chunk.
STRIDE = CHUNK - WIDTH + 1
EMBEDDING, FILTERS, HIDDEN = 4, 32, 32
# Padding token for texts shorter than one chunk.
PAD_ID = 256
UNTRAINED_SCORE = 0.9
TEXTS_PER_STEP = 32
CHUNKS_PER_STEP = 4
LEARNING_RATE = 0.02

_CHUNKS_PER_BATCH = 32


def compute_chunk_offsets(sizes: np.ndarray) -> np.ndarray:
    """Compute each text's offsets into the chunk array from the texts' byte lengths."""
    return sizes_to_offsets(-(-np.maximum(sizes - CHUNK, 0) // STRIDE) + 1)


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of token ids per chunk, along with each text's row offsets.

    Every text has at least one chunk, and its last chunk is aligned to the end of the text.
    """
    data, text_offsets = flatten_bytes(texts)
    sizes = np.diff(text_offsets)
    last_start = np.maximum(sizes - CHUNK, 0)
    offsets = compute_chunk_offsets(sizes)
    text_idx = offsets_to_parent_indices(offsets)
    starts = np.minimum(
        (np.arange(offsets[-1]) - offsets[text_idx]) * STRIDE, last_start[text_idx]
    )
    token_ids = sliding_window_view(np.pad(data, (0, CHUNK)), CHUNK)[
        text_offsets[text_idx] + starts
    ]
    return (
        np.where(np.arange(CHUNK) < sizes[text_idx, None], token_ids, np.int16(PAD_ID)),
        offsets,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Network(NamedTuple):
    """Network weights, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Embed each chunk and unfold it into one column per filter position (im2col)."""
        embedded = np.ascontiguousarray(
            self.embedding.take(chunks, axis=0).transpose(0, 2, 1)
        )
        return sliding_window_view(embedded, STRIDE, axis=2).reshape(
            len(chunks), -1, STRIDE
        )

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict one probability per text, using all of its chunks."""
        chunks, offsets = chunk_texts(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = [
            (self.filters @ self._windows(batch)).max(axis=2) for batch in batches
        ]
        chunk_logits = (
            self._activations(np.concatenate(pooled).astype(float)) @ self.output
        )
        return _sigmoid(
            np.add.reduceat(chunk_logits, offsets[:-1]) / np.diff(offsets)
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute mean log loss gradients. Each label must have the same number of chunks."""
        chunks_per_text = len(chunks) // len(labels)
        windows = self._windows(chunks)
        feature_maps = self.filters @ windows
        chunk_idx = np.arange(len(chunks))[:, None]
        max_idx = feature_maps.argmax(axis=2)
        pooled = feature_maps[chunk_idx, np.arange(FILTERS), max_idx]
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(
            chunks
        )
        grad_hidden = grad_logits[:, None] * self.output * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_input = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, EMBEDDING, WIDTH
        )
        grad_input = grad_input.swapaxes(0, 1)
        token_ids = chunks[
            chunk_idx[:, :, None], max_idx[:, :, None] + np.arange(WIDTH)
        ].ravel()
        grad_embedding = [
            np.bincount(token_ids, grad.ravel(), PAD_ID + 1) for grad in grad_input
        ]
        return Network(
            embedding=np.stack(grad_embedding, axis=1),
            filters=np.einsum(
                "cf,cfi->fi", grad_pooled, windows[chunk_idx, :, max_idx]
            ),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )


def init_network(rng: np.random.Generator) -> Network:
    """Initialise random weights, with an output layer that always predicts `UNTRAINED_SCORE`."""
    weights = (
        rng.normal(0, 0.5, (PAD_ID + 1, EMBEDDING)),
        rng.normal(0, 0.1, (FILTERS, EMBEDDING * WIDTH)),
        rng.normal(0, 0.1, (FILTERS, HIDDEN)),
        np.zeros(HIDDEN),
        np.zeros(HIDDEN),
        np.log([UNTRAINED_SCORE / (1 - UNTRAINED_SCORE)]),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def train(
    fetch_chunks: Callable[[np.ndarray], np.ndarray],
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> Network:
    """Train a network with Adam on mini-batches of random chunks from randomly sampled texts.

    All mini-batches are sampled up front, and `fetch_chunks` is called once with their distinct
    chunk indices in ascending order.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    labels = labels.astype(np.float32)
    if not len(labels) or not steps:
        return network
    batches = []
    for _ in range(steps):
        text_idx = rng.integers(len(labels), size=TEXTS_PER_STEP)
        parent_idx = np.repeat(text_idx, CHUNKS_PER_STEP)
        batches.append(
            (text_idx, rng.integers(offsets[parent_idx], offsets[parent_idx + 1]))
        )
    unique_idx = np.unique([chunk_idx for _, chunk_idx in batches])
    chunks = fetch_chunks(unique_idx)

    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (text_idx, chunk_idx) in enumerate(batches, 1):
        gradients = network.gradients(
            chunks[np.searchsorted(unique_idx, chunk_idx)], labels[text_idx]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network
