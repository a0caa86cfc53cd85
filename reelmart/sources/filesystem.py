"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match a glob; empty if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory, in bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the path already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files in `directory` that end in `old_suffix` to end in `new_suffix`."""
    for path in glob_paths(spark, directory, f"*{old_suffix}"):
        fs, hadoop_path = resolve_path(spark, path)
        if not fs.rename(
            hadoop_path,
            resolve_path(spark, path.removesuffix(old_suffix) + new_suffix)[1],
        ):
            raise OSError(f"Could not rename {path}")
