"""Broadcast and partitioning heuristics based on the size of a DataFrame's input files."""

import math

from pyspark.sql import DataFrame, SparkSession

# Sizes refer to compressed Parquet; the data is many times larger in memory.
BYTES_PER_PARTITION = 8 * 1024**2
ONE_ROW_GROUP_BYTES = 128 * 1024**2
MIN_TASK_BYTES = 256 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's files are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _get_input_size_bytes(df, threshold) is not None


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count for cases where adaptive query execution can't.

    Aims to use every core and keep partitions small, capped at the session's shuffle partitions.
    """
    spark = df.sparkSession
    max_partitions = get_shuffle_partitions(spark)
    size_bytes = _get_input_size_bytes(df, max_partitions * BYTES_PER_PARTITION)
    if size_bytes is None:
        return max_partitions
    num_cores = spark.sparkContext.defaultParallelism
    return min(
        max_partitions, max(num_cores, math.ceil(size_bytes / BYTES_PER_PARTITION))
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across cores if the input is small enough to land in a single task.

    Use for work that costs far more than a shuffle. Larger inputs already have many splits and are
    returned unchanged.
    """
    size_bytes = (
        None if df.isStreaming else _get_input_size_bytes(df, ONE_ROW_GROUP_BYTES)
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, (size_bytes or 0) // MIN_TASK_BYTES)
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_input_size_bytes(df: DataFrame, max_bytes: int) -> int | None:
    """Return the input size from Spark's file listing; None if over `max_bytes` or not file-based."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    size_bytes = 0
    while leaves.hasNext():
        if (leaf := leaves.next()).nodeName() != "LogicalRelation":
            return None
        size_bytes += leaf.relation().sizeInBytes()
    return size_bytes if size_bytes <= max_bytes else None
