"""Language identification with unigram models that marginalize over all segmentations.

Each language has its own token probabilities over one fixed byte-level vocabulary. A text is split
into words, each prefixed with a space and with A-Z lowercased. Its likelihood under a language is
the sum over all segmentations, which factorizes over its words. A run of more than `MAX_WORD_BYTES`
without whitespace is split into several words to bound memory usage.

Training runs expectation-maximization (EM) on the word counts of all examples, which stay in Spark.
Only the model, with one parameter per language and token, is collected and broadcast.

Training ignores rows with a null `lang` and counts every duplicate row. A text that is null or has
no letters gets `und` with score 0, as does every text if there were no examples. Texts are never
truncated, ties are broken by language name, and empty input produces empty output.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    map_texts,
    offsets_to_parent_indices,
    broadcast_with_code,
    struct_array,
    slice_texts_by_bytes,
)
from tallymill.llm.lattice import Lattice, Trie
from tallymill.llm.words import NON_SPACE, split_words, word_counts
from tallymill.plans.scratch import materialize

UNDETERMINED = "und"
ITERATIONS, PSEUDO_COUNT = 3, 0.01
MAX_LANGUAGES, MAX_WORD_BYTES = 500, 4096

# Size limit for one lattice, measured as word bytes times the number of languages.
_LATTICE_CELLS = 2**19
# Equivalent limit for a slice of texts, within which each distinct word is scored only once.
_SLICE_CELLS = 2**25
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """Language priors and a token-by-language probability matrix, both as natural logarithms."""

    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray
    trie: Trie

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language log-likelihood matrix, scoring each distinct word once."""
        words = split_words(texts, NON_SPACE, MAX_WORD_BYTES)
        encoded = words.values.dictionary_encode()
        term_scores = np.empty((len(self.languages), len(encoded.dictionary)))
        for term_slice in slice_texts_by_bytes(
            encoded.dictionary, _LATTICE_CELLS // len(self.languages)
        ):
            lattice = Lattice(self.trie, encoded.dictionary[term_slice])
            weights = self.log_chances.take(lattice.piece, axis=0)
            term_scores[:, term_slice] = lattice.word_totals(weights).T
        text_idx = offsets_to_parent_indices(words.bounds)
        term_idx = encoded.indices.to_numpy()
        return np.stack(
            [np.bincount(text_idx, row[term_idx], len(texts)) for row in term_scores],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely `lang`, with its posterior probability as `score`."""
        log_joint = self.log_likelihoods(texts) + self.log_priors
        score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
        strings = ((text or b"").decode(errors="replace") for text in texts.to_pylist())
        has_letter = np.array([bool(_LETTER.search(text)) for text in strings])
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        lang = pc.if_else(has_letter, predictions, UNDETERMINED)
        return struct_array(lang=lang, score=score * has_letter)


def _expected_counts(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected token counts per language over all word segmentations (the E-step)."""
    broadcast_model = broadcast_with_code(counts.sparkSession, model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, _, log_probs, trie = broadcast_model.value
        totals = np.zeros(log_probs.size)
        for batch in batches:
            for sub_batch in (
                batch[row_slice]
                for row_slice in slice_texts_by_bytes(
                    batch["word"], _LATTICE_CELLS // 4
                )
            ):
                lattice = Lattice(trie, sub_batch["word"])
                lang_idx = pc.index_in(
                    sub_batch["group"], pa.array(languages)
                ).to_numpy()
                cells = lattice.piece * len(languages) + lang_idx[lattice.word]
                posteriors = lattice.edge_shares(log_probs.ravel()[cells])
                np.add.at(
                    totals,
                    cells,
                    posteriors * sub_batch["count"].to_numpy()[lattice.word],
                )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "uses": totals[nonzero_cells]})

    partial_counts = counts.mapInArrow(count_partition, "cell long, uses double")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_model.destroy()
    token_counts = np.zeros(model.log_chances.shape)
    token_counts.flat[total_counts["cell"].to_numpy()] = total_counts["uses"].to_numpy()
    return token_counts


def fit(
    docs: DataFrame, vocabulary: Sequence[bytes], iterations: int = ITERATIONS
) -> LanguageModel:
    """Train on the `text` and `lang` columns, starting from uniform token probabilities."""
    examples = docs.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = sorted(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    doc_counts = np.array([n_docs for _, n_docs in lang_counts], float)
    model = LanguageModel(
        languages=[lang for lang, _ in lang_counts],
        log_priors=np.log(doc_counts / doc_counts.sum()),
        log_chances=np.full(
            (len(vocabulary), len(lang_counts)), -np.log(len(vocabulary))
        ),
        trie=Trie(vocabulary),
    )
    counts = materialize(
        word_counts(examples, F.col("lang"), MAX_WORD_BYTES), "language-words"
    )
    for _ in range(iterations):
        token_counts = _expected_counts(counts, model) + PSEUDO_COUNT
        model = model._replace(
            log_chances=np.log(token_counts / token_counts.sum(axis=0))
        )
    return model


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with the full text's predicted `lang` and a `score` from 0 to 1."""
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    broadcast_model = broadcast_with_code(spark, model)
    max_bytes = _SLICE_CELLS // max(len(model.languages), 4)
    return map_texts(
        text,
        "lang string, score double",
        lambda: broadcast_model.value.predict,
        max_bytes,
    )
