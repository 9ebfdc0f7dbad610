"""Test the convolutional network's numerical correctness and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import convnet, quality, queries
from tallymill.llm.tables import read_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, rows


def test_chunks_cover_every_byte_window():
    rng = np.random.default_rng(1)
    texts = [rng.bytes(size) for size in (0, 1, 255, 256, 257, 505, 506, 3000)]
    chunks, offsets = convnet.chunk_texts(pa.array(texts))
    for text, text_chunks in zip(texts, np.split(chunks, offsets[1:-1]), strict=True):
        segments = [
            bytes(chunk[chunk != convnet.PAD_ID].tolist()) for chunk in text_chunks
        ]
        windows = (
            text[start : start + convnet.WIDTH] for start in range(len(text) + 1)
        )
        assert all(segment in text for segment in segments)
        assert all(any(window in segment for segment in segments) for window in windows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = convnet.Network(
        *(rng.normal(0, 0.2, w.shape) for w in convnet.init_network(rng))
    )
    texts = pa.array([rng.bytes(400) for _ in range(3)])
    labels = np.array([1, 0, 1])

    def loss(**overrides):
        probs = network._replace(**overrides).probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    gradients = network.gradients(convnet.chunk_texts(texts)[0], labels)
    for name, weights, gradient in zip(
        network._fields, network, gradients, strict=True
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_delta = loss(**{name: weights + perturbation}) - loss(
            **{name: weights - perturbation}
        )
        assert loss_delta == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    predictions = rows(
        scored_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert np.mean([predicted for label, predicted in predictions if label == 1]) > 0.99
    assert np.mean([predicted for label, predicted in predictions if label == 0]) < 0.1


def test_training_samples_every_chunk_of_long_text(corpus, frame, monkeypatch):
    texts = [" ".join(map(str, range(2000))), "short", None]
    seen = set()
    original_gradients = convnet.Network.gradients

    def spy_gradients(network, chunks, labels):
        seen.update(
            zip(map(bytes, chunks), labels.repeat(convnet.CHUNKS_PER_STEP), strict=True)
        )
        return original_gradients(network, chunks, labels)

    monkeypatch.setattr(convnet.Network, "gradients", spy_gradients)
    labels = frame("doc_id long, quality int", (0, 1), (1, 0), (2, 0))
    quality.fit(corpus(enumerate(texts)), labels, steps=30)
    chunks, offsets = convnet.chunk_texts(pa.array(texts))
    assert seen == set(
        zip(map(bytes, chunks), np.repeat([1, 0, 0], np.diff(offsets)), strict=True)
    )


def test_edge_case_rows(corpus, frame):
    good, junk = "A plain and sound sentence. ", "$$$ ### !!! "
    high_quality = [
        (1, good * 20),
        (1, good * 20),
        (None, good * 9),
        (3, junk * 30 + good * 40_000),
    ]
    low_quality = [(2, junk * 50), (4, good * 30 + junk * 40_000), (5, None), (6, "")]
    docs = with_conflicting_columns(corpus(high_quality + low_quality))
    labels = frame(
        "doc_id long, quality int", (1, 1), (1, 1), (2, 0), (5, 0), (None, 0), (3, None)
    )
    filtered_df = quality.drop_low_quality(docs, quality.fit(docs, labels, steps=60))
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), high_quality)


def test_empty_tables(corpus, frame):
    network = quality.fit(corpus([]), frame("doc_id long, quality int"))
    assert quality.drop_low_quality(corpus([]), network).isEmpty()
    assert network.probabilities(pa.array([None, "x"])) == pytest.approx([0.9, 0.9])
