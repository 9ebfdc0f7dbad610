"""Materialize intermediate results on shared storage so that they survive executor loss."""

from functools import lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import TemporaryFolder, make_temporary_folder

# Parquet options for megabyte-sized rows. By default a writer buffers 100 rows before checking
# their size, and a reader decodes up to 4,096 rows of a row group at once.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else a local session's warehouse."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] == "local":
        return spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@lru_cache(maxsize=8)
def _run_folder(context: SparkContext, root: str) -> str:
    return make_temporary_folder(context, root)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage, valid for the lifetime of the Spark application."""
    return f"{_run_folder(spark.sparkContext, shared_root(spark))}/{name}-{uuid4().hex}"


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back.

    This truncates the lineage and snapshots the rows, so all consumers see the same values. Unlike
    a row-based checkpoint, the copy supports column pruning and gives the optimizer its true size.
    `options` are passed to the Parquet writer.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, name), options)


def _write_and_reload(df: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchStore:
    """A store for short-lived intermediate results, each in its own temporary folder."""

    def __init__(self) -> None:
        self._folders: dict[str, TemporaryFolder] = {}

    def store(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """Materialize `df`, then delete any previous result stored under `name`."""
        context = df.sparkSession.sparkContext
        folder = TemporaryFolder(
            context, _run_folder(context, shared_root(df.sparkSession))
        )
        materialized_df = _write_and_reload(df, f"{folder.location}/{name}", options)
        if previous_folder := self._folders.get(name):
            previous_folder.remove()
        self._folders[name] = folder
        return materialized_df

    def close(self) -> None:
        """Delete all stored results. Their DataFrames can no longer be read."""
        while self._folders:
            self._folders.popitem()[1].remove()
