"""Upload a directory of delivered files to the landing zone and verify the copies.

Spark cannot copy files byte for byte, so tasks copy them in chunks using Arrow filesystems. The
source and target directories must be accessible to Arrow and to all executors.
"""

from collections.abc import Iterator
from datetime import datetime
from pathlib import Path, PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, when

from reelmart.functions.clock import in_utc, timestamp_literal
from reelmart.sources.releases import ReleaseManager
from reelmart.sources.sizes import get_shuffle_partitions
from reelmart.sources.warehouse import Warehouse

UPLOADS = "raw/uploads"
FILES = "files"
RECORD = "record"
OUTCOME = "upload_audit"
BUFFER_BYTES = 8 * 1024**2


def open_storage(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow filesystem and a path within it."""
    has_scheme = ":" in location.partition("/")[0]
    return fs.FileSystem.from_uri(location if has_scheme else Path(location).absolute())


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list (name, bytes) of all files, even empty ones; no rows if the path is missing."""
    filesystem, root = open_storage(directory)
    entries = filesystem.get_file_info(
        fs.FileSelector(root, allow_not_found=True, recursive=True)
    )
    files = [entry for entry in entries if entry.is_file]
    names = pa.array(
        [str(PurePosixPath(file.path).relative_to(root)) for file in files], "string"
    )
    sizes = pa.array([file.size for file in files], "int64")
    return spark.createDataFrame(pa.table({"name": names, "bytes": sizes}))


def upload_folder(
    source: str, warehouse: Warehouse, run_time: datetime | None = None
) -> Warehouse:
    """Copy all files in `source` to a new upload, publish it as the current one and return it."""
    if not source:
        raise ValueError("No source folder is given")
    source_fs, source_root = open_storage(source)
    if source_fs.get_file_info(source_root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"The source folder {source} does not exist")
    run_time = in_utc(run_time)
    release_manager = ReleaseManager(warehouse, UPLOADS)
    build = release_manager.new_build(f"{run_time:%Y%m%d_%H%M%S}")
    upload = release_manager.tables(build)
    target_fs, target_root = open_storage(upload.path(FILES))

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                target_fs.create_dir(str(PurePosixPath(target_root, name).parent))
                with (
                    source_fs.open_input_stream(
                        f"{source_root}/{name}", compression=None
                    ) as reader,
                    target_fs.open_output_stream(
                        f"{target_root}/{name}", compression=None
                    ) as writer,
                ):
                    while chunk := reader.read(BUFFER_BYTES):
                        writer.write(chunk)
            yield batch

    files = list_files(warehouse.spark, source)
    partitioned_files = files.repartition(
        get_shuffle_partitions(warehouse.spark), "name"
    )
    manifest = partitioned_files.mapInArrow(copy_files, files.schema).select(
        "name",
        concat(lit(f"{upload.path(FILES)}/"), "name").alias("location"),
        col("bytes").alias("source_bytes"),
        timestamp_literal(run_time).alias("uploaded_at"),
    )
    upload.write_folder(RECORD, manifest)
    release_manager.publish(build)
    return upload


def get_current_upload(warehouse: Warehouse) -> Warehouse:
    """Return the latest completed upload, with files in `FILES` and a Parquet manifest in `RECORD`."""
    release_manager = ReleaseManager(warehouse, UPLOADS)
    return release_manager.tables(release_manager.current())


def verify_landing(
    directory: str, manifest: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return (name, source_bytes, landed_bytes, status) for every file.

    Stored file sizes are compared with a manifest of (name, source_bytes). Failures do not raise;
    they are reported as MISSING, UNLISTED, UNVERIFIED (no size in the manifest) or MISMATCH.
    """
    landed_files = list_files(warehouse.spark, directory).toDF("name", "landed_bytes")
    expected_files = manifest.select(
        "name", "source_bytes", lit(True).alias("is_listed")
    )
    status = (
        when(isnull("is_listed"), "UNLISTED")
        .when(isnull("landed_bytes"), "MISSING")
        .when(isnull("source_bytes"), "UNVERIFIED")
        .when(col("landed_bytes") != col("source_bytes"), "MISMATCH")
        .otherwise("OK")
    )
    audit_df = expected_files.join(landed_files, "name", "full").withColumn(
        "status", status
    )
    return warehouse.replace(OUTCOME, audit_df.drop("is_listed"))
