"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Spark then scores every text in
full within its partition, without a shuffle; the weights are only a few kilobytes.

Labels have the columns `doc_id` and `quality` (1 for good, 0 for bad). Rows with a null ID or any
other label are ignored, and conflicting labels for an ID are averaged. Without training examples,
all texts score 0.9, so none are rejected. Null text is treated as empty. Scores depend only on the
text, so duplicate rows get the same score. Empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    map_texts,
    broadcast_with_code,
    limit_arrow_batch_bytes,
)
from tallymill.llm.convnet import (
    PAD_ID,
    CHUNK,
    Network,
    compute_chunk_offsets,
    chunk_texts,
    train,
)
from tallymill.llm.rows import bounded_sample, text_or_empty
from tallymill.plans.scratch import materialize

THRESHOLD = 0.7
MAX_EXAMPLES, STEPS = 8_000, 2_000


def _fetch_chunks(
    texts: DataFrame, digests: list[str], bounds: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Collect the chunks at the `wanted` indices, numbered across the texts with these digests."""
    offsets = np.searchsorted(wanted, bounds)
    chunks_by_digest = {
        digest: (first, wanted[first:end] - doc_offset)
        for digest, doc_offset, first, end in zip(
            digests, bounds, offsets, offsets[1:], strict=False
        )
    }
    broadcast_lookup = broadcast_with_code(texts.sparkSession, chunks_by_digest)

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_offsets, data = [], []
            for row, digest in enumerate(batch["digest"].to_pylist()):
                if digest in broadcast_lookup.value:
                    first, chunk_indices = broadcast_lookup.value[digest]
                    chunks = chunk_texts(batch["text"].slice(row, 1))[0][chunk_indices]
                    output_offsets.append(first)
                    data.append(chunks[chunks != PAD_ID].astype(np.uint8).tobytes())
            if output_offsets:
                yield pa.record_batch({"first": output_offsets, "data": data})

    with limit_arrow_batch_bytes(texts.sparkSession):
        samples = texts.select("digest", "text").mapInArrow(
            extract_chunks, "first long, data binary"
        )
        samples = samples.distinct().toArrow()
    broadcast_lookup.destroy()
    token_ids = np.full(len(wanted) * CHUNK, PAD_ID, np.int16)
    for start, sample in zip(
        samples["first"].to_numpy() * CHUNK, samples["data"], strict=True
    ):
        data = np.frombuffer(sample.as_py(), np.uint8)
        token_ids[start : start + len(data)] = data
    return token_ids.reshape(-1, CHUNK)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = STEPS,
) -> Network:
    """Train on at most `max_examples` labelled documents, sampling from all chunks of each.

    Only sampled chunks are collected to the driver, so memory depends on `steps`, not text size.
    Documents are sampled by a hash of the ID, so the same input always produces the same network.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.avg("quality").alias("label"))
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    digest = F.sha2(
        F.concat_ws("/", F.sha2("text", 256), F.col("doc_id").cast("string")), 256
    )
    texts = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(
            F.broadcast(bounded_sample(valid_labels, max_examples, "doc_id")), "doc_id"
        )
        .withColumn("digest", digest)
    )
    examples = (
        texts.select("doc_id", "label", "digest", F.octet_length("text").alias("size"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "digest")
        .limit(max_examples)
        .toArrow()
    )
    chunk_offsets = compute_chunk_offsets(examples["size"].to_numpy())
    fetch = partial(_fetch_chunks, texts, examples["digest"].to_pylist(), chunk_offsets)
    network = train(fetch, chunk_offsets, examples["label"].to_numpy(), steps)
    pa.default_memory_pool().release_unused()
    return network


def quality_score(network: Network, text: Column | str = "text") -> Column:
    """Return the probability, from 0 to 1, that the full text is high quality."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts))

    return map_texts(text, "double", lambda: score_batch)


def drop_low_quality(
    docs: DataFrame, network: Network, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns."""
    return docs.filter(quality_score(network) >= threshold)
