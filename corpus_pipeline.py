"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes a SparkSession, the output of the previous stage, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve the input columns,
including extra columns of any name.

In every stage, null text is treated as empty, text is never truncated, rows with a null id are
evaluated by their text like any other row, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from tallymill.llm.batches import set_default_arrow_batch_bytes
from tallymill.llm.tables import train_quality_classifier, read_table
from tallymill.llm.vocabulary import read_pieces
from tallymill.plans.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table.

    Identical texts get the same prediction. Null labels are ignored during training, and all rows
    are kept if there are no labels.
    """
    set_default_arrow_batch_bytes(spark)
    return quality.drop_low_quality(docs, train_quality_classifier(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (nulls sort lowest)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near duplicates.

    A text without words is a near duplicate only of identical texts.
    """
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Empty texts and items never match. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids and flag whether they decode to the original text.

    Returns one row per input row. An empty text has no token ids.
    """
    set_default_arrow_batch_bytes(spark)
    return bpe.encode_with_roundtrip_check(docs, bpe.Tokenizer(spark, read_pieces()))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing the output of each, and return the tokenized documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
