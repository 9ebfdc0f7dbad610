"""Size estimates for choosing between physical strategies. None of them triggers a Spark job."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import get_size_bytes

INPUT_BYTES_PER_PARTITION = 256 * 2**20
# Above this limit, the overhead of more shuffle blocks outweighs the cost of larger tasks.
MAX_PARTITIONS = 50_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, derived from its input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, locations: Iterable[str]) -> int:
    """Estimate the shuffle partitions needed to use every core and keep per-task input small."""
    context = spark.sparkContext
    input_bytes = sum(get_size_bytes(context, location) for location in locations)
    partitions_by_size = min(
        math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION), MAX_PARTITIONS
    )
    return max(partitions_by_size, context.defaultParallelism)
