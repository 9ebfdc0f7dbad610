"""A positional inverted index of a corpus, partitioned by document.

The index is a table with one row per segment. A segment covers a few megabytes of whole documents
and stores their terms and posting lists. Frequent terms are therefore spread across all segments,
and neither indexing nor search shuffles postings. The table can be written once and searched often.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    slice_texts_by_bytes,
)
from tallymill.llm.rows import row_key
from tallymill.llm.words import ALPHANUMERIC, split_words

SEGMENT_BYTES = 8 * 2**20
# Number of anchors (positions of each phrase's rarest term) to process per batch.
ANCHORS_PER_BATCH = 2**18

_POSITION_BITS = 32


def _build_segment(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words = split_words(texts, ALPHANUMERIC)
    terms = words.values.dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        "<u4"
    )
    # Position deltas are small, so splitting them into byte planes produces long runs of zeros.
    gaps = (
        np.diff(positions, prepend=np.uint32(0))
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )
    list_columns = {
        "keys": keys,
        "lengths": pa.array(np.diff(words.bounds)),
        "terms": terms.dictionary.cast(pa.binary()),
        "counts": pa.array(np.bincount(term_ids), pa.int32()),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in list_columns.items()
    }
    return pa.record_batch(row | {"gaps": pa.array([gaps])})


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build index segments from the documents' `ALPHANUMERIC` words. A null text has no words.

    `keys` and `lengths` hold a segment's document keys and word counts. `terms`, `counts` and
    `gaps` hold the postings.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], segment_bytes):
                yield _build_segment(batch["key"][row_slice], batch["text"][row_slice])

    keyed_docs = docs.select(row_key(), F.col("text").cast("binary").alias("text"))
    return keyed_docs.mapInArrow(
        build_segments,
        f"keys array<{keyed_docs.schema['key'].dataType.simpleString()}>, lengths array<long>, "
        "terms array<binary>, counts array<int>, gaps binary",
    )


class Matches(NamedTuple):
    """Phrase matches: phrase index, document index, and start and exclusive end word positions."""

    phrase: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Segment:
    """One index row, decoded for searching. Positions are numbered across all its documents."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.keys = row["keys"].values
        self.document_bounds = sizes_to_offsets(row["lengths"].values.to_numpy())
        self._terms = row["terms"].values
        counts = row["counts"].values.to_numpy()
        byte_planes = np.frombuffer(row["gaps"].as_py(), np.uint8).reshape(4, -1)
        positions = np.cumsum(byte_planes.T.ravel().view("<u4"), dtype=np.uint32)
        postings = (
            np.repeat(np.arange(len(counts)) << _POSITION_BITS, counts) | positions
        )
        # Store all posting lists in one sorted array, with sentinels to keep searches in bounds.
        self._postings = np.concatenate(([-(2**62)], postings, [2**62]))
        self._firsts = sizes_to_offsets(counts) + 1
        self._counts = np.append(counts, 0)

    def term_numbers(self, terms: pa.Array) -> np.ndarray:
        """Look up segment-local term IDs. Unknown terms get the ID of an empty posting list."""
        term_ids = pc.index_in(terms.cast(self._terms.type), self._terms)
        return term_ids.fill_null(len(self._terms)).to_numpy().astype(np.int64)

    def search(self, phrases: np.ndarray, slop: int) -> Iterator[Matches]:
        """Yield in-order matches for each row of term IDs, with at most `slop` intervening words."""
        counts = self._counts[phrases]
        candidates = np.flatnonzero(counts.min(axis=1))
        for batch_slice in slice_by_size(
            counts[candidates].min(axis=1), ANCHORS_PER_BATCH
        ):
            batch = candidates[batch_slice]
            rarity_order = np.argsort(counts[batch], axis=1, kind="stable")
            row, start = self._intersect(phrases[batch], rarity_order, slop)
            phrase_idx, last = batch[row], start
            for offset in range(1, phrases.shape[1]):
                last = self._next(phrases[phrase_idx, offset], last + 1)
                within_slop = last - start <= offset + slop
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
                last = last[within_slop]
            doc_idx = np.searchsorted(self.document_bounds, start, "right") - 1
            in_doc = last < self.document_bounds[doc_idx + 1]
            yield Matches(
                phrase_idx[in_doc], doc_idx[in_doc], start[in_doc], last[in_doc] + 1
            )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a past-the-end value."""
        base = term_ids << _POSITION_BITS
        return self._postings[np.searchsorted(self._postings, base + positions)] - base

    def _intersect(
        self, phrases: np.ndarray, rarity_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices into `phrases` and their candidate start positions.

        Each posting list is shifted back by its term's offset in the phrase. The rarest term
        generates candidates, and the remaining terms, rarest first, filter them by proximity.
        """
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        row = np.repeat(np.arange(len(phrases)), self._counts[rarest_terms])
        anchors = self._postings[
            concat_ranges(self._firsts[rarest_terms], self._counts[rarest_terms])
        ]
        start = anchors % 2**_POSITION_BITS - rarity_order[row, 0]
        for offsets in rarity_order.T[1:]:
            expected = start + offsets[row]
            within_slop = (
                self._next(phrases[row, offsets[row]], expected - slop)
                <= expected + slop
            )
            row, start = row[within_slop], start[within_slop]

        # With intervening words, the phrase may start up to `slop` positions earlier.
        row = np.repeat(row, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        is_valid_start = self._next(phrases[row, 0], start) == start
        return row[is_valid_start], start[is_valid_start]
