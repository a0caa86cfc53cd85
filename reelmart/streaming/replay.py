"""Replay a stored table through a streaming job, for backfills or testing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, timestamp_diff

from reelmart.sources.sizes import choose_partition_count
from reelmart.streaming.base import StreamJob


def replay(
    job: StreamJob, df: DataFrame, arrival_order: Column, num_chunks: int = 3
) -> DataFrame:
    """Feed `df` to the job in roughly equal chunks and return the job's output table.

    `arrival_order` is a non-null integer column that orders the rows. The job stops after each
    chunk and resumes from its checkpoint for the next, as it would in scheduled runs.
    """
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
    )
    chunk_index = sum(
        ((arrival_order > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    source_dir = job.warehouse.path(f"inbox/{job.name}")
    state_partitions = choose_partition_count(df) if job.keeps_state else None
    for i in range(num_chunks):
        df.filter(chunk_index == i).write.mode("append").parquet(source_dir)
        job.drain(source_dir, state_partitions)
    return job.result()


def load_order_column() -> Column:
    """Return `loaded_at` as epoch seconds, for use as the `arrival_order` in `replay`."""
    return timestamp_diff(
        "second", lit("1970-01-01").cast("timestamp_ntz"), "loaded_at"
    )
