"""Tests that results stay correct when shuffle output is lost mid-job, as on executor loss.

After a fetch failure Spark marks the executor as lost, and a local session has only one. The
failures are therefore simulated in a subprocess with its own SparkSession.
"""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from itertools import islice

import pytest
from pyspark.sql import functions as F

from tallymill.operators.joins import join
from tallymill.operators.ranking import number_rows
from tallymill.session import build_session

ROW_COUNT = 20_000


def _read_with_shuffle_loss(df, executor_disk):
    """Fetch half of the rows, delete the session's shuffle files, then fetch the rest."""
    row_iterator = df.toLocalIterator()
    first_half = list(islice(row_iterator, ROW_COUNT // 2))
    shuffle_files = list(executor_disk.rglob("shuffle_*"))
    assert shuffle_files
    for file in shuffle_files:
        file.unlink(missing_ok=True)
    return [row.asDict() for row in [*first_half, *row_iterator]]


def _run_with_shuffle_losses(executor_disk):
    os.environ["SPARK_LOCAL_DIRS"] = str(executor_disk)
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.cleaner.referenceTracking": "false",
    }
    with build_session("recovery", "local[*]", spark_conf) as spark:
        skewed_key = (
            F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 101).alias("key")
        )
        facts_df = spark.range(ROW_COUNT).repartition(16, "id").select(skewed_key, "id")
        joined_df = join(facts_df, spark.range(101).toDF("key"), "key")
        return {
            "joined": _read_with_shuffle_loss(joined_df, executor_disk),
            "numbered": _read_with_shuffle_loss(
                number_rows(facts_df, "key"), executor_disk
            ),
        }


@pytest.fixture(scope="module")
def results(tmp_path_factory):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(
            _run_with_shuffle_losses, tmp_path_factory.mktemp("executor-disk")
        ).result()


def test_salting_is_deterministic_after_shuffle_loss(results):
    assert sorted(row["id"] for row in results["joined"]) == list(range(ROW_COUNT))


def test_row_numbers_within_ties_are_stable_after_shuffle_loss(results):
    assert sorted(row["id"] for row in results["numbered"]) == list(range(ROW_COUNT))
    assert sorted(row["position"] for row in results["numbered"]) == list(
        range(1, ROW_COUNT + 1)
    )
