"""Test helpers: synthetic text, conflicting columns and pure Python reference implementations."""

import random
import re
from collections.abc import Iterable

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.bpe import SPLIT_PATTERN
from tallymill.llm.vocabulary import read_pieces

# Names that the text operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row key salt block bits count size node slot bucket address kept score start".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns with conflicting or dotted names, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Sample words uniformly, with replacement, from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def reference_words(
    text: str | None, pattern: bytes = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list:
    """Lowercase ASCII letters and return the words matching `pattern` as byte strings."""
    return re.findall(pattern, (text or "").encode().lower())


def word_ngrams(words: list, n: int) -> list[tuple]:
    """Return all word n-grams. Non-empty input with fewer than `n` words yields a single tuple."""
    return list(
        zip(*(words[offset:] for offset in range(min(n, len(words)))), strict=False)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_encoding() -> tiktoken.Encoding:
    """Build a tiktoken encoder from the default vocabulary as an independent reference."""
    ranks = {piece: rank for rank, piece in enumerate(read_pieces())}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
