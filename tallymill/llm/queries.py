"""Standard queries that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    near_dedup,
    quality,
    sharding,
)
from tallymill.llm.rows import text_or_empty
from tallymill.llm.tables import held_out, train_quality_classifier, read_table
from tallymill.llm.vocabulary import read_pieces
from tallymill.plans.scratch import scratch_path


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams and the items it matches."""
    report = decontamination.contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, then read back each document's shard, size and digest."""
    sharded_docs = sharding.write_shards(
        read_table(spark, data_dir, "documents"), scratch_path(spark, "shards")
    )
    return sharded_docs.select(
        "doc_id",
        "shard",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(spark, read_pieces())
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size and retained id of its exact-duplicate group."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.filter(~held_out(4)), read_pieces())
    predictions = docs.select(
        "doc_id", language_id.predict_language(spark, model).alias("guess")
    )
    return predictions.select(
        "doc_id", held_out(4), F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and a thresholded 0/1 prediction."""
    score = quality.quality_score(train_quality_classifier(spark, data_dir)).alias(
        "score"
    )
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(4), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = lm_scoring.fit(docs.filter(~held_out(7)))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
