"""Vectorized word tokenization that lowercases A-Z and leaves all other bytes unchanged."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    offsets_to_parent_indices,
    concat_ranges,
    slice_texts_by_bytes,
)

_SPACE = ord(" ")


def _build_translation_table(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps non-word bytes to spaces."""
    lowercased = bytes(range(256)).lower()
    return bytes(
        byte if re.match(word_byte_pattern, bytes([byte])) else _SPACE
        for byte in lowercased
    )


# Words consist of ASCII letters, digits and any non-ASCII bytes.
ALPHANUMERIC = _build_translation_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# Words consist of any bytes except ASCII whitespace.
NON_SPACE = _build_translation_table(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """Flattened words of a batch of texts; text `i` spans `values[bounds[i] : bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes, max_bytes: int | None = None
) -> Words:
    """Split each text into words using `ALPHANUMERIC` or `NON_SPACE`. Null texts yield no words.

    Words longer than `max_bytes` are split into chunks.
    """
    data, text_offsets = flatten_bytes(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    is_boundary = np.ones(len(in_word) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word)
    if max_bytes and (ends - starts >= max_bytes).any():
        n_chunks = (ends - starts) // max_bytes + 1
        starts = (
            np.repeat(starts, n_chunks)
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_bytes
        )
        ends = np.minimum(np.repeat(ends, n_chunks), starts + max_bytes - 1)
    values = binary_array(
        normalized.translate(None, b" "), sizes_to_offsets(ends - starts + 1)
    )
    return Words(values, np.searchsorted(starts, text_offsets))


def _count_words(
    groups: pa.Array, texts: pa.Array, max_bytes: int | None
) -> pa.RecordBatch:
    words = split_words(texts, NON_SPACE, max_bytes)
    terms = words.values.dictionary_encode()
    groups = groups.dictionary_encode()
    group_codes = groups.indices.to_numpy().astype(np.int64)[
        offsets_to_parent_indices(words.bounds)
    ]
    pairs, counts = np.unique(
        group_codes << 32 | terms.indices.to_numpy(), return_counts=True
    )
    return pa.record_batch(
        {
            "group": groups.dictionary.take(pairs >> 32),
            "word": terms.dictionary.take(pairs % 2**32).cast(pa.binary()),
            "count": counts,
        }
    )


def word_counts(
    docs: DataFrame, group: Column, max_bytes: int | None = None
) -> DataFrame:
    """Count `NON_SPACE` words by `group` and `word`. The group must be a non-null string."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                yield _count_words(
                    batch["group"][chunk], batch["text"][chunk], max_bytes
                )

    texts = docs.select(
        group.alias("group"), F.col("text").cast("binary").alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "group string, word binary, count long"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("count").alias("count"))
