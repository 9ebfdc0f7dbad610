"""Subword segmentation lattices, with sums over all paths computed by the forward algorithm."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tallymill.llm.batches import flatten_bytes, offsets_to_parent_indices


class Trie:
    """The prefixes of some pieces, which must include every single byte."""

    def __init__(self, vocabulary: Sequence[bytes]) -> None:
        prefixes = sorted(
            {token[:end] for token in vocabulary for end in range(1, len(token) + 1)}
        )
        states = {b"": -1} | {prefix: state for state, prefix in enumerate(prefixes)}
        token_ids = {token: token_id for token_id, token in enumerate(vocabulary)}
        self._steps = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._pieces = np.array([token_ids.get(prefix, -1) for prefix in prefixes])

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and token ID of every match with `end <= limits[start]`."""
        start = end = np.arange(len(data))
        state, matches = np.full(len(data), -1), []
        while len(start):
            state = self._steps.get_indexer(state * 256 + data[end])
            end = end + 1
            token_ids = np.where(state >= 0, self._pieces[state], -1)
            complete = np.flatnonzero(token_ids >= 0)
            matches.append((start[complete], end[complete], token_ids[complete]))
            active = np.flatnonzero((state >= 0) & (end < limits[start]))
            start = start[active]
            end = end[active]
            state = state[active]
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


class Lattice:
    """Segmentation lattice for one or more words, each prefixed with a space. It has a node at
    every byte boundary, including both ends, and an edge for every token match.

    `piece` and `word` hold each edge's token ID and word index. Weights are in log space.
    """

    def __init__(self, trie: Trie, words: pa.Array) -> None:
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        byte_to_word = offsets_to_parent_indices(offsets)
        start, end, self.piece = trie.occurrences(data, offsets[byte_to_word + 1])
        self.word = byte_to_word[start]
        self._source, self._target = start + self.word, end + self.word
        self._last_nodes = offsets[1:] + np.arange(len(words))
        self._from_start, self._from_end = (
            end - offsets[self.word],
            offsets[self.word + 1] - start,
        )

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        distance: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the total log weight of all paths to each node, vectorized across words."""
        totals = np.zeros((self._last_nodes[-1] + 1, *weights.shape[1:]))
        order = np.argsort(distance * len(totals) + target)
        source = source[order]
        target = target[order]
        weights = weights.take(order, axis=0)
        edge_offsets = np.append(
            np.flatnonzero(np.diff(target, prepend=-1)), len(target)
        )
        step_offsets = np.flatnonzero(
            np.diff(distance[order[edge_offsets[:-1]]], prepend=0, append=0)
        )
        for start, stop in zip(step_offsets, step_offsets[1:], strict=False):
            edge_starts = edge_offsets[start:stop]
            edges = slice(edge_offsets[start], edge_offsets[stop])
            path_weights = totals.take(source[edges], axis=0) + weights[edges]
            totals[target[edge_starts]] = np.logaddexp.reduceat(
                path_weights, edge_starts - edge_starts[0]
            )
        return totals

    def word_totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum over each word's segmentations in log space, given a weight or weight row per edge."""
        return self._sweep(self._source, self._target, self._from_start, weights)[
            self._last_nodes
        ]

    def edge_shares(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability within its word using forward-backward."""
        forward = self._sweep(self._source, self._target, self._from_start, weights)
        backward = self._sweep(self._target, self._source, self._from_end, weights)
        log_normalizer = forward[self._last_nodes[self.word]]
        return np.exp(
            forward[self._source] + weights + backward[self._target] - log_normalizer
        )
