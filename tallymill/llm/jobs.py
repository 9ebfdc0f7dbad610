"""Corpus processing jobs. Each takes input sources and parameters and returns named reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallymill.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    near_dedup,
    quality,
    secret_scan,
    sharding,
    url_filter,
)
from tallymill.llm.bloom import MAX_BLOCKS
from tallymill.llm.order_minhash import Settings
from tallymill.llm.url_filter import SiteRule
from tallymill.llm.vocabulary import read_pieces
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source


def rate_quality(
    spark: SparkSession,
    documents: Source,
    labels: Source,
    *,
    threshold: float = quality.THRESHOLD,
    max_examples: int = quality.MAX_EXAMPLES,
) -> Reports:
    """Train a quality classifier on the labels, score all documents and drop low-quality ones."""
    docs = read_source(spark, documents)
    network = quality.fit(docs, read_source(spark, labels), max_examples)
    return Reports(
        scores=lambda: docs.select(
            "doc_id", quality.quality_score(network).alias("score")
        ),
        kept=lambda: quality.drop_low_quality(docs, network, threshold),
    )


def remove_copies(
    spark: SparkSession, documents: Source, *, blocks: int = MAX_BLOCKS
) -> Reports:
    """Group exact duplicates and keep one document per group."""
    docs = read_source(spark, documents)
    return Reports(
        groups=lambda: exact_dedup.duplicate_groups(docs, blocks),
        kept=lambda: exact_dedup.drop_exact_duplicates(docs, blocks),
    )


def remove_near_copies(
    spark: SparkSession,
    documents: Source,
    *,
    threshold: float = Settings.threshold,
    k: int = Settings.k,
) -> Reports:
    """Cluster near-duplicates by edit similarity and keep one document per cluster."""
    docs = read_source(spark, documents)
    settings = Settings(threshold, k)
    return Reports(
        classes=lambda: near_dedup.near_duplicate_classes(docs, settings),
        kept=lambda: near_dedup.drop_near_duplicates(docs, settings),
    )


def decontaminate(
    spark: SparkSession,
    documents: Source,
    benchmark: Source,
    *,
    window: int = decontamination.WINDOW,
    slop: int = decontamination.SLOP,
) -> Reports:
    """Find benchmark passages in the corpus and drop documents with an exact match."""
    docs = read_source(spark, documents)
    index = decontamination.materialize_index(docs)
    matches = decontamination.find_matches(
        index, read_source(spark, benchmark), window, slop
    )
    return Reports(
        matches=lambda: matches.select(
            "key.doc_id", "item_id", "start", "end", "exact"
        ),
        coverage=lambda: decontamination.compute_coverage(index, matches),
        kept=lambda: decontamination.drop_matched(docs, matches.filter("exact")),
    )


def identify_languages(
    spark: SparkSession,
    documents: Source,
    examples: Source,
    *,
    vocabulary: str | None = None,
) -> Reports:
    """Train on examples with `text` and `lang`, then predict each document's language."""
    model = language_id.fit(read_source(spark, examples), read_pieces(vocabulary))
    prediction_col = language_id.predict_language(spark, model).alias("guess")
    predictions = read_source(spark, documents).select("doc_id", prediction_col)
    return Reports(languages=lambda: predictions.select("doc_id", "guess.*"))


def score_texts(
    spark: SparkSession,
    documents: Source,
    training: Source,
    *,
    max_depth: int = lm_scoring.Settings.max_depth,
) -> Reports:
    """Fit a language model on the training texts and score each document's likelihood."""
    model = lm_scoring.fit(read_source(spark, training), lm_scoring.Settings(max_depth))
    return Reports(
        scores=lambda: lm_scoring.score(read_source(spark, documents), model)
    )


def propose_secrets(
    spark: SparkSession, documents: Source, *, path: str = "source"
) -> Reports:
    """Extract candidate credentials so that a sample can be labelled."""
    docs = read_source(spark, documents)
    return Reports(candidates=lambda: secret_scan.find_candidates(docs, path))


def scan_secrets(
    spark: SparkSession,
    documents: Source,
    findings: Source,
    *,
    path: str = "source",
    threshold: float = secret_scan.THRESHOLD,
) -> Reports:
    """Train on candidates labelled with `is_secret`, then classify all candidates in the corpus."""
    forest = secret_scan.fit(read_source(spark, findings))
    docs = read_source(spark, documents)
    return Reports(findings=lambda: secret_scan.scan(docs, forest, path, threshold))


def filter_urls(
    spark: SparkSession,
    pages: Source,
    examples: Source,
    *,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    min_support: float = url_filter.MIN_SUPPORT,
    min_confidence: float = url_filter.MIN_CONFIDENCE,
) -> Reports:
    """Mine blocking rules from examples with `url` and `blocked`, then classify every page.

    `allow` and `block` override the mined rules, with entries such as `example.com` or
    `example.com/docs/`.
    """
    rules = url_filter.mine_rules(
        read_source(spark, examples), min_support, min_confidence
    )
    site_rules = [SiteRule.parse("block", site) for site in block]
    site_rules += [SiteRule.parse("allow", site) for site in allow]
    return Reports(
        rules=lambda: rules,
        verdicts=lambda: url_filter.classify_pages(
            read_source(spark, pages), rules, site_rules
        ),
    )


def tokenize(
    spark: SparkSession, documents: Source, *, vocabulary: str | None = None
) -> Reports:
    """Encode each text as token ids and verify that they decode to the original text."""
    tokenizer = bpe.Tokenizer(spark, read_pieces(vocabulary))
    return Reports(
        tokens=lambda: bpe.encode_with_roundtrip_check(
            read_source(spark, documents), tokenizer
        )
    )


def shard(
    spark: SparkSession,
    documents: Source,
    *,
    table: str,
    max_bytes: int = sharding.MAX_SHARD_BYTES,
) -> Reports:
    """Write the documents to a sharded table, limiting the text size of each shard."""
    sharded_docs = sharding.write_shards(
        read_source(spark, documents), table, max_bytes
    )
    return Reports(assignments=lambda: sharded_docs.select("doc_id", "shard"))


JOBS: dict[str, Callable[..., Reports]] = {
    "quality": rate_quality,
    "exact-dedup": remove_copies,
    "near-dedup": remove_near_copies,
    "decontaminate": decontaminate,
    "language": identify_languages,
    "lm-score": score_texts,
    "secret-candidates": propose_secrets,
    "secret-scan": scan_secrets,
    "url-filter": filter_urls,
    "tokenize": tokenize,
    "shard": shard,
}
