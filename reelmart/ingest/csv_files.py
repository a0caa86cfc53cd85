"""Read delivered CSV files as lines with file IDs and line numbers, and list file metadata."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import spill


def scan_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_id, block, place, line), where `place` is consecutive within a file block."""
    return spark.read.text(path).select(
        _file_id(),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_id, line_no, line) for every line in a file, directory or glob.

    Large files are split into blocks that are read by separate tasks. The line number is the
    line's position within its block plus the line count of the file's preceding blocks.
    """
    lines = spill(scan_csv_lines(spark, path))
    block_stats = lines.groupBy("file_id", "block").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = block_stats.select(
        "file_id", "block", (last_line_no - col("last_place")).alias("shift")
    )
    joined = lookup_join(lines, spill(offsets), ["file_id", "block"])
    return joined.select(
        "file_id", (col("place") + col("shift")).alias("line_no"), "line"
    )


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_id, object_key, source_bytes) for non-empty files without reading them."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        _file_id(), col("path").alias("object_key"), col("length").alias("source_bytes")
    )


def _file_id() -> Column:
    return xxhash64("_metadata.file_path").alias("file_id")
