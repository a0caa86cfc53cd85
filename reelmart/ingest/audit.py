"""Completeness and duplicate-file checks for deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_if,
    octet_length,
    sha2,
    substring,
    when,
)

from reelmart.ingest.loading import is_data_line
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import spill


def audit_delivery(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's landed size and line count, reconciled against the upload manifest."""
    landed_stats = lines.groupBy("file_id").agg(
        F.sum(octet_length("line") + 1).alias("landed_bytes"),
        count_if(is_data_line()).alias("data_lines"),
    )
    object_key = col("object_key")
    expected_bytes = col("source_bytes")
    landed_bytes = col("landed_bytes")
    status = (
        when(object_key.isNull(), "UNLISTED")
        .when(landed_bytes.isNull(), "MISSING")
        .when(expected_bytes.isNull(), "UNVERIFIED")
        .when(expected_bytes != landed_bytes, "MISMATCH")
        .otherwise("OK")
    )
    return (
        manifest.join(landed_stats, "file_id", "full")
        .filter(object_key.isNull() | ~object_key.endswith("/"))
        .select(
            "file_id",
            object_key,
            expected_bytes,
            landed_bytes,
            "data_lines",
            status.alias("status"),
        )
        .fillna(0, ["landed_bytes", "data_lines"])
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return (file_id, copy_of, data_lines) for files whose data lines duplicate an earlier file's.

    A file's fingerprint is the sum of 120 bits of each numbered line's SHA-256. Sums support
    partial aggregation, so a file's lines never have to be shuffled to a single task.
    """
    digest = sha2(concat_ws(",", "line_no", "line"), 256).alias("digest")
    digest_sums = (
        F.sum(conv(substring("digest", start, 15), 16, 10).cast("decimal(28,0)"))
        for start in (1, 16)
    )
    digests_by_file = (
        lines.filter(is_data_line()).select("file_id", digest).groupBy("file_id")
    )
    fingerprint = concat_ws(":", *digest_sums).alias("content")
    file_fingerprints = spill(
        digests_by_file.agg(fingerprint, count("*").alias("data_lines"))
    )
    originals = file_fingerprints.groupBy("content").agg(
        F.min("file_id").alias("copy_of"), count("*").alias("files")
    )
    matched_df = lookup_join(
        file_fingerprints, spill(originals.filter(col("files") > 1)), ["content"]
    )
    return matched_df.filter("file_id != copy_of").select(
        "file_id", "copy_of", "data_lines"
    )
