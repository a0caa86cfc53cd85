"""Schemas and a reader for the corpus input tables, plus the document holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema, ignoring any extra columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag rows where crc32(string(doc_id)) % `num_folds` is 1. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
