"""Named Parquet tables under one root directory."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.sources.filesystem import glob_paths
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.tables import create_literal_df

# Marker file that Spark adds to the output directory as the last step of a write.
SUCCESS_MARKER = "_SUCCESS"


class Warehouse:
    """Stores versioned tables, resolving `name` to the latest committed `<root>/<name>/v<number>`.

    Replacing a table writes a new version directory, so a failed write leaves the table unchanged
    and in-flight reads can finish. Old versions are left to the storage retention policy. The root
    may be on any file system that Spark supports. Assumes a single writer per table at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("No warehouse folder is given")
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def within(self, folder: str) -> Self:
        """Return a warehouse rooted at the given subdirectory."""
        return type(self)(self.spark, self.path(folder))

    def version(self, name: str) -> int:
        """Return the table's latest committed version, or 0 if there is none."""
        marker_paths = glob_paths(
            self.spark, self.path(name), f"v[0-9]*/{SUCCESS_MARKER}"
        )
        return max((int(path.split("/")[-2][1:]) for path in marker_paths), default=0)

    def location(self, name: str) -> str:
        """Return the path of the table's latest committed version."""
        if not (version := self.version(name)):
            raise FileNotFoundError(
                f"{self.path(name)} is missing or was not completely written"
            )
        return self.path(_format_version_path(name, version))

    def next_folder(self, name: str) -> str:
        """Return the next version's relative path. Writing `SUCCESS_MARKER` there commits it."""
        return _format_version_path(name, self.version(name) + 1)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table, raising `FileNotFoundError` if it has no committed version."""
        return self._read(self.location(name), schema)

    def create_if_absent(self, name: str, schema: StructType) -> None:
        """Create an empty table unless it already exists."""
        if not self.version(name):
            self.replace(name, create_literal_df(self.spark, [], schema))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the table's new version and return it read back from storage."""
        return self.write_folder(self.next_folder(name), df)

    def read_folder(
        self, folder: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a directory directly, e.g. for a table that is written one partition at a time."""
        return self._read(self.path(folder), schema)

    def write_folder(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite a directory, such as a partition or an export, and add a success marker."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.path(folder), "overwrite", compression="zstd")
        return self.read_folder(folder, df.schema)

    def _read(self, path: str, schema: StructType | str | None) -> DataFrame:
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch storage, for callers that specify no location."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _format_version_path(name: str, version: int) -> str:
    return f"{name}/v{version:06d}"
