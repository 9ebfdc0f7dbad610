"""Distributed, level-by-level traversal of a suffix tree that need not fit on one machine.

Texts are stored in segments of a few megabytes. For each token, a segment stores the mark (encoded
node ID) of the run (n-gram) ending there: twice the n-gram ID, plus one if it is a context, or 0 if
it is not in the tree. To advance a level, each segment deduplicates its n-grams before requesting
them, so frequent n-grams do not create hot keys. Words and n-grams are hash-partitioned into
buckets and shuffled as packed lists. Responses preserve request order, so they can omit the keys.
During training, each bucket counts and responds in one pass, so keys are shuffled only once.
"""

from collections.abc import Callable, Iterator
from copy import copy
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import sizes_to_offsets, slice_texts_by_bytes
from tallymill.llm.packing import (
    PACKED_NUMBERS_TYPE,
    pack_numbers,
    pack_words,
    unpack_numbers,
    unpack_words,
)
from tallymill.llm.words import NON_SPACE, split_words
from tallymill.plans.scratch import LARGE_ROW_WRITE_OPTIONS, ScratchStore

# End-of-text token, which cannot collide with a word. As a context, it starts the next text.
END = b" "
TOKENS_PER_BUCKET = 2**20
# Also size buckets by bytes, since texts with little whitespace have few but long tokens.
WORD_BYTES_PER_BUCKET = 8 * 2**20
# Most level columns have too high a cardinality to benefit from Parquet dictionary encoding.
LEVEL_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# Odd hash multiplier that spreads n-grams with the same prefix or suffix across buckets.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_PROBE = 32


class MinCounts(NamedTuple):
    """Minimum counts for an n-gram to be included in the tree and to be used as a context."""

    successor: int
    context: int


class _Extensions(NamedTuple):
    """Candidate n-grams in bucket order; `places` holds `counts[i]` end positions for n-gram `i`."""

    pairs: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    def spread(self, values: np.ndarray, length: int) -> np.ndarray:
        """Scatter each n-gram's value to its end positions, leaving zeros elsewhere."""
        scattered = np.zeros(length, values.dtype)
        scattered[self.places] = np.repeat(values, self.counts)
        return scattered


def _row(
    runs: np.ndarray, **list_columns: pa.Array | np.ndarray
) -> dict[str, pa.Array]:
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in list_columns.items()
    }
    # Encode a bitmap with one bit per token flagging nonzero marks, followed by the byte planes
    # of those marks. All-zero high planes are omitted.
    nonzero = runs > 0
    byte_width = (int(runs.max()).bit_length() + 7) // 8
    marks = runs.compress(nonzero).astype("<i8", copy=False)
    planes = marks.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return row | {
        "runs": pa.array([np.concatenate([np.packbits(nonzero), *planes]).tobytes()])
    }


def _flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _unpack_segment(
    segment: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marks of a leading `END` and all tokens, plus the token offsets of each text."""
    offsets = sizes_to_offsets(_flatten_column(segment, "n_tokens"))
    data = np.frombuffer(segment["runs"][0].as_buffer(), np.uint8)
    bitmap, planes = np.split(data, [offsets[-1] // 8 + 1])
    positions = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    mark_bytes = np.zeros((len(positions), 8), np.uint8)
    runs = np.zeros(offsets[-1] + 1, np.int64)
    for byte_index, plane in enumerate(planes.reshape(-1, max(len(positions), 1))):
        mark_bytes[:, byte_index] = plane
    runs[positions] = mark_bytes.view("<i8").ravel()
    return runs, offsets


def _extendable_mask(runs: np.ndarray) -> np.ndarray:
    """Return, for every mark but the last, whether the next token can extend its n-gram.

    An n-gram can be frequent only if its prefix is a context and its suffix is also frequent.
    """
    return (runs[:-1].astype(np.uint8) & 1).view(bool) & (runs[1:] > 0)


def _update_segment(
    segment: pa.Table, runs: np.ndarray, **list_columns: np.ndarray
) -> pa.Table:
    """Return the segment with new list columns and marks, zeroing marks the next level cannot use."""
    extendable = np.pad(_extendable_mask(runs), 1)
    runs = runs * (extendable[:-1] | extendable[1:])
    return pa.table(
        {name: segment[name] for name in segment.column_names}
        | _row(runs, **list_columns)
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )


def _sort_positions_by_key(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Reorder ascending positions by the high bits of their unsigned keys.

    Each position is packed into the low bits of its key, which is much faster than an argsort.
    """
    low_mask = np.uint64(2 ** int(places.max(initial=0)).bit_length() - 1)
    packed = keys & ~low_mask
    packed |= places.view(np.uint64)
    packed.sort()
    packed &= low_mask
    return packed.view(np.int64)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield segments with tokens encoded as indices into each segment's hash-sorted `words`."""
    for batch in batches:
        for chunk in slice_texts_by_bytes(batch["text"]):
            words = split_words(batch["text"][chunk], NON_SPACE)
            encoded = words.values.dictionary_encode()
            terms = pa.concat_arrays(
                [pa.array([END]), encoded.dictionary.cast(pa.binary())]
            )
            order = _sort_positions_by_key(
                np.arange(len(terms)), (_hash_words(terms) << 32).view(np.uint64)
            )
            vocab_offsets = np.array([0, len(terms)])
            token_ids = _invert_permutation(order)[
                np.insert(encoded.indices.to_numpy() + 1, words.bounds, 0)
            ]
            row = _row(
                token_ids,
                doc_id=batch["doc_id"][chunk],
                n_tokens=np.diff(words.bounds) + 1,
            )
            vocabulary = {
                "words": pack_words(terms.take(order), vocab_offsets),
                "counts": pack_numbers(np.bincount(token_ids[1:]), vocab_offsets),
                "word_bytes": [terms.nbytes],
            }
            yield pa.record_batch(row | vocabulary)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return hashes * n_buckets >> 32


def _word_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Assign hash-sorted words to buckets, hashing only a sample except near bucket boundaries."""
    probes = _hash_to_bucket(_hash_words(words[::_WORDS_PER_PROBE]), n_buckets)
    buckets = np.repeat(probes, _WORDS_PER_PROBE)[: len(words)]
    near_boundary = np.repeat(np.diff(probes, append=n_buckets) > 0, _WORDS_PER_PROBE)[
        : len(words)
    ]
    buckets[near_boundary] = _hash_to_bucket(
        _hash_words(words.filter(near_boundary)), n_buckets
    )
    return buckets


def _run_keys(pairs: np.ndarray) -> np.ndarray:
    """Map each distinct pair to a unique key whose upper 32 bits serve as its hash."""
    return pairs.view(np.uint64) * _SCATTER


def _build_extensions(runs: np.ndarray, size: int) -> _Extensions:
    """Build the next level's candidate n-grams, encoding each pair as `prefix * size + suffix`.

    N-grams whose keys differ only in the low bits may appear more than once, each time with a
    subset of their positions.
    """
    starts = np.flatnonzero(_extendable_mask(runs))
    ngram_ids = runs >> 1
    pairs = ngram_ids[:-1] * size + ngram_ids[1:]
    starts = _sort_positions_by_key(starts, _run_keys(pairs[starts]))
    pairs = pairs[starts]
    is_boundary = np.ones(len(pairs) + 1, bool)
    np.not_equal(pairs[1:], pairs[:-1], out=is_boundary[1:-1])
    offsets = np.flatnonzero(is_boundary)
    return _Extensions(pairs[offsets[:-1]], np.diff(offsets), starts + 1)


def _route_requests(
    segment: pa.RecordBatch, bucket_sizes: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Return the routing columns (`asker`, `bucket`) and key offsets for non-empty buckets."""
    buckets = np.flatnonzero(bucket_sizes)
    segment_ids = np.full(len(buckets), segment["segment"][0].as_py())
    return {"asker": segment_ids, "bucket": buckets}, sizes_to_offsets(
        bucket_sizes[buckets]
    )


def _count_codes(
    requests: pa.Table,
    codes: np.ndarray,
    offsets: np.ndarray,
    least: MinCounts,
    n_buckets: int,
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the count and mark of each code in a bucket, plus the responses to its requests.

    Frequent keys get small IDs to save space. A retried task may assign different IDs to tied
    keys, so marks and responses must be materialized together.
    """
    counts = np.bincount(codes, unpack_numbers(requests["counts"])[0]).astype(np.int64)
    frequent = np.flatnonzero(counts >= least.successor)
    frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
    ngram_ids = (
        np.arange(1, len(frequent) + 1) * n_buckets + requests["bucket"][0].as_py()
    )
    marks = np.zeros_like(counts)
    marks[frequent] = ngram_ids * 2 + (counts[frequent] >= least.context)
    routing = requests.select(["asker", "bucket"])
    return (
        counts,
        marks,
        routing.append_column("marks", pack_numbers(marks[codes], offsets)),
    )


def _union_responses_and_level(
    responses: pa.Table, **level: pa.Array | np.ndarray
) -> pa.Table:
    """Union a bucket's responses with its level rows, filling missing columns with nulls."""
    return pa.concat_tables([responses, pa.table(level)], promote_options="default")


def _build_responses(
    requests: pa.Table, level: pa.Table, row_indices: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build responses from the level's values at `row_indices`, using zero for misses (-1)."""
    packed_columns = {
        name: pack_numbers(np.append(level[name].to_numpy(), 0)[row_indices], offsets)
        for name in level.column_names
        if name not in ("key", "home")
    }
    return pa.table(
        {"asker": requests["asker"], "bucket": requests["bucket"]} | packed_columns
    )


def _lookup_words(requests: pa.Table, level: pa.Table) -> pa.Table:
    words, offsets = unpack_words(requests["keys"])
    row_indices = (
        pc.index_in(words, level["key"].combine_chunks()).fill_null(-1).to_numpy()
    )
    return _build_responses(requests, level, row_indices, offsets)


def _lookup_runs(requests: pa.Table, level: pa.Table) -> pa.Table:
    pairs, offsets = unpack_numbers(requests["keys"])
    row_indices = pd.Index(level["key"].to_numpy()).get_indexer(
        _run_keys(pairs).view(np.int64)
    )
    return _build_responses(requests, level, row_indices, offsets)


class Walk:
    """State of a level-by-level suffix tree traversal over a set of texts.

    To build a tree, call `words`, then `frequent_extensions` once per level. To score texts, call
    `start`, then `descend` once per level; both take a level with the columns `key`, `count`,
    `mark` and `gain`. `size` must exceed every n-gram ID in the previous level. Each step replaces
    the traversal's table in `scratch_store`.
    """

    def __init__(
        self, docs: DataFrame, scratch_store: ScratchStore, min_buckets: int = 1
    ) -> None:
        self._drafts = scratch_store
        # Segments with the last counted level's marks, evaluated only if another level follows.
        self._marked: DataFrame | None = None
        doc_fields = f"doc_id array<{docs.schema['doc_id'].dataType.simpleString()}>, n_tokens array<long>"
        score_fields = (
            "n_known array<long>, log_counts array<double>, gain array<double>"
        )
        self._schema = f"{doc_fields}, runs binary, segment long"
        self._scored_schema = f"{self._schema}, {score_fields}"
        segments = docs.select(
            "doc_id", F.col("text").cast("binary").alias("text")
        ).mapInArrow(
            _segments,
            f"{doc_fields}, runs binary, words binary, counts {PACKED_NUMBERS_TYPE}, word_bytes long",
        )
        self._store(segments.withColumn("segment", F.monotonically_increasing_id()))
        token_count = F.aggregate(
            "n_tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        totals = self._segments.agg(F.sum(token_count), F.sum("word_bytes")).first()
        self.n_tokens, word_bytes = (total or 0 for total in totals)
        self.n_buckets = max(
            self.n_tokens // TOKENS_PER_BUCKET,
            word_bytes // WORD_BYTES_PER_BUCKET,
            docs.sparkSession.sparkContext.defaultParallelism,
            min_buckets,
        )

    def _store(self, segments: DataFrame) -> None:
        options = LARGE_ROW_WRITE_OPTIONS | {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
        }
        self._segments = self._drafts.store(segments, "token-streams", **options)

    def _answered(
        self, responses: DataFrame, update_fn: Callable, schema: str
    ) -> DataFrame:
        """Cogroup each segment with its responses and apply `update_fn`."""
        segments = self._segments.drop("words", "counts", "word_bytes").groupBy(
            "segment"
        )
        return segments.cogroup(responses.groupBy("asker")).applyInArrow(
            lambda segment, segment_responses: update_fn(
                segment, segment_responses.sort_by("bucket")
            ),
            schema,
        )

    def _count(
        self,
        requests: DataFrame,
        count_fn: Callable,
        update_fn: Callable,
        table_name: str,
        keys: str,
    ) -> DataFrame:
        """Aggregate requests into a level with `count_fn`; lazily apply responses with `update_fn`."""
        schema = f"asker long, bucket long, marks {PACKED_NUMBERS_TYPE}, {keys}, count long, mark long"
        results = requests.groupBy("bucket").applyInArrow(count_fn, schema)
        results = self._drafts.store(results, table_name, **LEVEL_WRITE_OPTIONS)
        response_columns = ("asker", "bucket", "marks")
        is_response = F.col("asker").isNotNull()
        responses = results.where(is_response).select(*response_columns)
        self._marked = self._answered(responses, update_fn, self._schema)
        return results.where(~is_response).drop(*response_columns)

    def _word_requests(self) -> DataFrame:
        n_buckets = self.n_buckets

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                words, _ = unpack_words(segment["words"])
                counts, _ = unpack_numbers(segment["counts"])
                routing, offsets = _route_requests(
                    segment, np.bincount(_word_buckets(words, n_buckets))
                )
                packed_columns = {
                    "keys": pack_words(words, offsets),
                    "counts": pack_numbers(counts, offsets),
                }
                yield pa.record_batch(routing | packed_columns)

        schema = f"asker long, bucket long, keys binary, counts {PACKED_NUMBERS_TYPE}"
        return self._segments.select("segment", "words", "counts").mapInArrow(
            build_requests, schema
        )

    def _run_requests(self, size: int) -> DataFrame:
        n_buckets = self.n_buckets

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                pairs, counts, _ = _build_extensions(_unpack_segment(segment)[0], size)
                hashes = (_run_keys(pairs) >> 32).view(np.int64)
                routing, offsets = _route_requests(
                    segment, np.bincount(_hash_to_bucket(hashes, n_buckets))
                )
                keys, counts = (
                    pack_numbers(values, offsets) for values in (pairs, counts)
                )
                yield pa.record_batch(routing | {"keys": keys, "counts": counts})

        schema = f"asker long, bucket long, keys {PACKED_NUMBERS_TYPE}, counts {PACKED_NUMBERS_TYPE}"
        return self._segments.select("segment", "n_tokens", "runs").mapInArrow(
            build_requests, schema
        )

    def split(self, n_shards: int) -> list["Walk"]:
        """Shard the texts across traversals, each of which uses its own table from its next step."""
        walks = [copy(self) for _ in range(n_shards)]
        shard = F.pmod(F.xxhash64("segment"), F.lit(n_shards))
        for shard_id, walk in enumerate(walks):
            walk._segments, walk._drafts = (
                self._segments.where(shard == shard_id),
                ScratchStore(),
            )
        return walks

    def words(self, least: MinCounts) -> DataFrame:
        """Build level 0: each distinct token as `key`, with its `count` and `mark`."""
        n_buckets = self.n_buckets

        def count_words(requests: pa.Table) -> pa.Table:
            words, offsets = unpack_words(requests["keys"])
            encoded = words.dictionary_encode()
            codes = encoded.indices.to_numpy()
            counts, marks, responses = _count_codes(
                requests, codes, offsets, least, n_buckets
            )
            return _union_responses_and_level(
                responses, key=encoded.dictionary, count=counts, mark=marks
            )

        def update_marks(segment: pa.Table, responses: pa.Table) -> pa.Table:
            return _update_segment(
                segment,
                unpack_numbers(responses["marks"])[0][_unpack_segment(segment)[0]],
            )

        return self._count(
            self._word_requests(), count_words, update_marks, "vocabulary", "key binary"
        )

    def frequent_extensions(self, size: int, least: MinCounts) -> DataFrame:
        """Build the next level: frequent n-grams one word longer, including `prefix` and `suffix`."""
        n_buckets = self.n_buckets

        def count_ngrams(requests: pa.Table) -> pa.Table:
            pairs, offsets = unpack_numbers(requests["keys"])
            codes, pairs = pd.factorize(pairs)
            counts, marks, responses = _count_codes(
                requests, codes, offsets, least, n_buckets
            )
            frequent = np.flatnonzero(marks)
            keys, (prefix, suffix) = _run_keys(pairs[frequent]), np.divmod(
                pairs[frequent], size
            )
            key_columns = {
                "key": keys.view(np.int64),
                "prefix": prefix,
                "suffix": suffix,
            }
            return _union_responses_and_level(
                responses, **key_columns, count=counts[frequent], mark=marks[frequent]
            )

        def update_marks(segment: pa.Table, responses: pa.Table) -> pa.Table:
            (runs, _), (marks, _) = _unpack_segment(segment), unpack_numbers(
                responses["marks"]
            )
            return _update_segment(
                segment, _build_extensions(runs, size).spread(marks, len(runs))
            )

        self._store(self._marked)
        key_fields = "key long, prefix long, suffix long"
        return self._count(
            self._run_requests(size), count_ngrams, update_marks, "runs", key_fields
        )

    def start(self, words: DataFrame) -> None:
        """Initialize scores by looking up every token in level 0."""

        def init_scores(segment: pa.Table, responses: pa.Table) -> pa.Table:
            token_ids, offsets = _unpack_segment(segment)
            counts, _ = unpack_numbers(responses["count"])

            def sum_per_text(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(values[token_ids[1:]], offsets[:-1])

            return _update_segment(
                segment,
                unpack_numbers(responses["mark"])[0][token_ids],
                n_known=sum_per_text(np.sign(counts)),
                log_counts=sum_per_text(np.log10(counts + 1)),
                gain=sum_per_text(unpack_numbers(responses["gain"], np.float64)[0]),
            )

        bucket = F.shiftright(F.crc32("key") * self.n_buckets, 32).alias("home")
        words = words.select("key", "count", "mark", "gain", bucket)
        requests = self._word_requests().drop("counts").groupBy("bucket")
        responses = requests.cogroup(words.groupBy("home")).applyInArrow(
            _lookup_words,
            f"asker long, bucket long, count {PACKED_NUMBERS_TYPE}, mark {PACKED_NUMBERS_TYPE}, gain {PACKED_NUMBERS_TYPE}",
        )
        self._store(self._answered(responses, init_scores, self._scored_schema))

    def descend(self, level: DataFrame, size: int) -> None:
        """Extend n-grams by one word, look them up in the next level and accumulate their gains."""

        def update_scores(segment: pa.Table, responses: pa.Table) -> pa.Table:
            runs, offsets = _unpack_segment(segment)
            extensions = _build_extensions(runs, size)
            next_marks = extensions.spread(
                unpack_numbers(responses["mark"])[0], len(runs)
            )
            gains = extensions.spread(
                unpack_numbers(responses["gain"], np.float64)[0], len(runs)
            )
            total_gain = _flatten_column(segment, "gain") + np.add.reduceat(
                gains[1:], offsets[:-1]
            )
            return _update_segment(segment, next_marks, gain=total_gain)

        bucket = F.shiftright(
            F.shiftrightunsigned("key", 32) * self.n_buckets, 32
        ).alias("home")
        level = level.select("key", "mark", "gain", bucket)
        requests = self._run_requests(size).drop("counts").groupBy("bucket")
        responses = requests.cogroup(level.groupBy("home")).applyInArrow(
            _lookup_runs,
            f"asker long, bucket long, mark {PACKED_NUMBERS_TYPE}, gain {PACKED_NUMBERS_TYPE}",
        )
        self._store(self._answered(responses, update_scores, self._scored_schema))

    def sums(self) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `log_counts` and cumulative `gain` per text."""
        columns = "doc_id", "n_tokens", "n_known", "log_counts", "gain"
        return self._segments.select(F.inline(F.arrays_zip(*columns)))
