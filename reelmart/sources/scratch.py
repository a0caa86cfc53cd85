"""Materialize intermediate results in shared storage, where they survive executor loss.

Use `checkpoint` for DataFrames that are re-read in full. `spill` writes Parquet, which costs a
little more but enables column pruning and gives the result a known size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelmart.sources.filesystem import resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_scratch: ContextVar["Scratch | None"] = ContextVar("spill_owner", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/reelmart/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving partitioning and order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back.

    The files are deleted when the innermost `temporary_spills` block exits or, outside such a
    block, when the application ends.
    """
    if scratch := _active_scratch.get():
        return scratch.spill(df)
    path = new_scratch_path(df.sparkSession, "spill")
    materialized = _materialize_to_parquet(df, path)
    fs, hadoop_path = resolve_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized


@contextmanager
def temporary_spills(spark: SparkSession) -> Iterator[None]:
    """Clean up files that `spill` writes in this block, for steps that store results elsewhere.

    This bounds the disk usage of a long-lived session. Jobs started from the block through
    `run_concurrently` inherit the scope; other threads don't.
    """
    with Scratch(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for an iterative job's temporary tables, which are deleted on exit.

    Results that must outlive the block need the module-level `spill` or `checkpoint`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._paths)

    def spill(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back, truncating its lineage."""
        path = new_scratch_path(self._spark, "scratch")
        materialized = _materialize_to_parquet(df, path)
        self._paths[materialized] = path
        return materialized

    def spill_and_measure(
        self, df: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Spill the DataFrame and compute the named aggregates in the same pass."""
        observation = Observation()
        return self.spill(df.observe(observation, *metrics)), observation.get

    def spill_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Spill the DataFrame and count its rows in the same pass."""
        materialized, metrics = self.spill_and_measure(df, count("*").alias("rows"))
        return materialized, metrics["rows"]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables' files, ignoring tables that this instance didn't spill."""
        for table in tables:
            if path := self._paths.pop(table, None):
                fs, hadoop_path = resolve_path(self._spark, path)
                fs.delete(hadoop_path, True)
