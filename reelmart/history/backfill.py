"""Backfill of the fact history table, partitioned by snapshot so each can be rebuilt separately."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, some, translate

from reelmart.functions.clock import in_utc, timestamp_literal
from reelmart.history.changes import SNAPSHOT_COLUMN
from reelmart.plans.inputs import FACT_INPUT_COLUMNS
from reelmart.plans.marts import compute_performance_measures
from reelmart.plans.staging import has_required_keys, deduplicate_movies
from reelmart.sources.warehouse import Warehouse

FACT_HISTORY_TABLE = "fact_movie_snapshots"
PARTITION_COLUMN = "load"


def backfill_fact(
    snapshots: DataFrame, warehouse: Warehouse, only: Sequence[datetime] | None = None
) -> DataFrame:
    """Build and write the fact partitions for the snapshot times in `only`, or for all snapshots.

    Other partitions are unchanged. A snapshot with no valid movies has its partition emptied, and
    a time missing from `snapshots` raises `FileNotFoundError`. Returns the full stored table.
    """
    if only is not None:
        only = set(map(in_utc, only))
        snapshots = snapshots.filter(
            col(SNAPSHOT_COLUMN).isin(
                [timestamp_literal(snapshot_at) for snapshot_at in only]
            )
        )
    has_movies_by_snapshot = dict(
        snapshots.groupBy(SNAPSHOT_COLUMN).agg(some(has_required_keys())).collect()
    )
    if missing_snapshots := (only or set()) - set(has_movies_by_snapshot):
        raise FileNotFoundError(
            f"The input holds no snapshot taken at {min(missing_snapshots)}"
        )

    fact = compute_performance_measures(
        deduplicate_movies(snapshots, *FACT_INPUT_COLUMNS, within=[SNAPSHOT_COLUMN]),
        SNAPSHOT_COLUMN,
    )
    # Rebalance to write a few well-sized files per snapshot and to split skewed partitions.
    output_df = fact.withColumn(
        PARTITION_COLUMN, translate(col(SNAPSHOT_COLUMN).cast("string"), " -:", "_")
    )
    writer = output_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
        PARTITION_COLUMN
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        warehouse.path(FACT_HISTORY_TABLE), mode="overwrite"
    )
    for snapshot_at in (
        snapshot_at
        for snapshot_at, has_movies in has_movies_by_snapshot.items()
        if not has_movies
    ):
        partition_path = (
            f"{FACT_HISTORY_TABLE}/{PARTITION_COLUMN}={_partition_name(snapshot_at)}"
        )
        warehouse.write_folder(partition_path, fact.limit(0))
    return warehouse.read_folder(FACT_HISTORY_TABLE, fact.schema).select(*fact.columns)


def _partition_name(snapshot_at: datetime) -> str:
    """Format the partition value to match Spark, which trims trailing fractional zeros."""
    return f"{snapshot_at.year:04d}{snapshot_at:%m%d_%H%M%S.%f}".rstrip("0").rstrip(".")
