"""Order MinHash, after Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

A text is represented as a sequence of k-mers (k-word shingles), each labelled with its number of
earlier occurrences. For each hash function, the labelled k-mers with the smallest hashes are
combined in text order to form a bucket ID. Texts collide in a bucket only if they share those
k-mers, with the same occurrence numbers and in the same order.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tallymill.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallymill.llm.words import ALPHANUMERIC, split_words

# 2**64 divided by the golden ratio, the standard odd multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Settings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares a bucket about 99.9% of the time, or
    99.7% in the worst case (24-word texts). Shorter similar texts always share a bucket.
    """

    threshold: float = 0.8
    k: int = 5
    functions: int = 32
    minima: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.k, self.functions, self.minima) < 1:
            raise ValueError(
                "threshold must lie above 0 and up to 1, and the counts be positive"
            )

    def allowed_edits(
        self, size: Column | np.ndarray | int
    ) -> Column | np.ndarray | float:
        """Return the maximum edit distance for a match, given the longer sequence's size."""
        return size * (1 - self.threshold) + _TOLERANCE


def _extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more element into each sequence hash."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


class Kmers(NamedTuple):
    """Hashed k-mers for a batch of texts; text `i` has `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sequences(self) -> list[np.ndarray]:
        """Return each text's k-mer hashes as non-negative integers."""
        return np.split((self.hashes >> np.uint64(1)).view(np.int64), self.bounds[1:-1])

    def labelled(self) -> np.ndarray:
        """Hash each k-mer together with its number of earlier occurrences in the same text."""
        keys = _extend_hashes(
            self.hashes, offsets_to_parent_indices(self.bounds).view(np.uint64)
        )
        order = np.argsort(keys)
        positions = np.arange(len(keys))
        sorted_keys = keys[order]
        is_run_start = np.ones(len(keys), bool)
        is_run_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
        run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
        occurrence = np.empty(len(keys), np.uint64)
        occurrence[np.sort(run_starts << 32 | order) % 2**32] = positions - run_starts
        return _extend_hashes(self.hashes, occurrence)


def hash_kmers(texts: pa.Array, k: int) -> Kmers:
    """Hash the k-mers of `ALPHANUMERIC` words. A text with 1 to k - 1 words yields one k-mer."""
    words = split_words(texts, ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    term_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Zero-pad every text so that short texts still fill a complete k-mer.
    lengths = np.diff(words.bounds)
    padded_offsets = sizes_to_offsets(lengths + k)
    word_hashes = np.zeros(padded_offsets[-1] + k, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], lengths)] = term_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(k):
        hashes = _extend_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    counts = np.maximum(lengths - k + 1, lengths > 0)
    return Kmers(
        hashes[concat_ranges(padded_offsets[:-1], counts)], sizes_to_offsets(counts)
    )


def compute_lsh_buckets(kmers: Kmers, n_hashes: int, n_minima: int) -> pa.ListArray:
    """Return one bucket ID per hash function for each text, or none for a text without k-mers."""
    has_kmers = np.diff(kmers.bounds) > 0
    starts = kmers.bounds[:-1][has_kmers]
    labelled = kmers.labelled()
    positions = np.arange(len(labelled), dtype=np.uint64)
    sort_keys = np.empty_like(labelled)
    bucket_ids = np.empty((len(starts), n_hashes), np.uint64)
    for hash_idx in range(n_hashes):
        # Store the position in the low 32 bits of each hash so the minimum also gives the argmin.
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", hash_idx) | 1)
        np.multiply(labelled, multiplier, out=sort_keys)
        sort_keys &= _HIGH_32_BITS_MASK
        sort_keys |= positions
        min_positions = np.empty((n_minima, len(starts)), np.int64)
        for argmins in min_positions:
            argmins[:] = np.minimum.reduceat(sort_keys, starts) & ~_HIGH_32_BITS_MASK
            sort_keys[argmins] |= _HIGH_32_BITS_MASK
        bucket_hash = np.full(len(starts), multiplier)
        for position in np.sort(min_positions, axis=0):
            bucket_hash = _extend_hashes(bucket_hash, kmers.hashes[position])
        bucket_ids[:, hash_idx] = bucket_hash
    offsets = pa.array(sizes_to_offsets(has_kmers * n_hashes), pa.int32())
    return pa.ListArray.from_arrays(offsets, bucket_ids.ravel().view(np.int64))


def compute_short_text_buckets(kmers: Kmers, settings: Settings) -> pa.ListArray:
    """Return extra buckets for texts so short that one edit changes most multi-k-mer samples.

    This is prefix filtering: a text that allows d < `minima` edits gets a bucket for each of its
    d + 1 smallest labelled k-mers. The smallest k-mer two similar texts share is in both prefixes.
    """
    sizes = np.diff(kmers.bounds)
    max_edits = settings.allowed_edits(sizes).astype(np.int64)
    sizes = sizes * (max_edits < settings.minima)
    short_kmers = Kmers(
        kmers.hashes[concat_ranges(kmers.bounds[:-1], sizes)], sizes_to_offsets(sizes)
    )
    labelled = short_kmers.labelled()
    counts = np.minimum(max_edits + 1, sizes)
    sorted_hashes = labelled[
        np.lexsort((labelled, offsets_to_parent_indices(short_kmers.bounds)))
    ]
    bucket_ids = sorted_hashes[concat_ranges(short_kmers.bounds[:-1], counts)]
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(counts), pa.int32()), bucket_ids.view(np.int64)
    )
