"""Helpers for reading corpus tables and splitting documents into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import quality
from tallymill.llm.convnet import Network
from tallymill.sources.files import feed_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(feed_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of `n_folds` that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == 2).alias("held_out")


def train_quality_classifier(spark: SparkSession, data_dir: str) -> Network:
    """Train the quality classifier on 3/4 of the labels in `data_dir`."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(4))
    return quality.fit(read_table(spark, data_dir, "documents"), labels)
