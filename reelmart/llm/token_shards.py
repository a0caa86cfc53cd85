"""Read and write token ids as ORC shards in ascending doc_id order.

    <path>/shards/part-*.orc    doc_id, shard, shard_offset, n_tokens, ids
    <path>/manifest/            one row per shard, written last: id range, sizes, start offset

ORC stores the integers run-length encoded in stripes, which Spark reads in parallel. A filter on
doc_id skips files, stripes and row groups using min/max statistics and each row group's Bloom
filter. The texts are shuffled once, by range partitioning; the token ids are never shuffled.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr

from reelmart.llm import arrays
from reelmart.llm.encoding import Encoder, broadcast_encoder
from reelmart.llm.tasks import WorkerCache, iter_text_slices
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import with_running_total

SHARD_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control read parallelism, data skipping and Bloom filter accuracy."""

    stripe_bytes: int = 16 * 1024**2
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the ORC writer options."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",  # the format version that uses RLE v2
            "orc.stripe.size": self.stripe_bytes,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
            # Rows are whole documents, so stripes would exceed their target size by default.
            "orc.rows.between.memory.checks": 100,
        }


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: WorkerCache[Encoder] | None = None,
    end_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each (doc_id, text) row in full, append `end_id`, and write to a new `path`.

    A null or empty text is stored as just `end_id`. No rows are dropped: rows with duplicate ids
    are ordered by text hash, and null ids sort last. Other columns are ignored, and empty input
    produces an empty dataset.
    """
    spark = docs.sparkSession
    # The last two keys reduce skew from heavily duplicated ids, or even duplicated rows.
    sort_keys = col("doc_id").asc_nulls_last(), "text_hash", "split"
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(nvl(text, '')) AS text_hash",
        "spark_partition_id() AS split",
        "text",
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encode = partial(_encode_shard, encoder or broadcast_encoder(spark), end_id)
    encoded = sorted_texts.mapInArrow(encode, SHARD_SCHEMA)
    encoded.write.options(**layout.options()).orc(f"{path}/shards")

    shard_stats = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    manifest = with_running_total(shard_stats, ["shard"], "n_tokens", "shard_end")
    manifest.withColumn("shard_start", expr("shard_end - n_tokens")).write.orc(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, which has one row per shard. Fails if the write did not complete."""
    return spark.read.orc(f"{path}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids), where `start` is the global token offset."""
    shard_starts = read_manifest(spark, path).select("shard", "shard_start")
    joined = lookup_join(_read_shards(spark, path), shard_starts, ["shard"])
    return joined.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def checksum_tokens(tokens: DataFrame) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32), hashing ids as little-endian 32-bit integers."""

    def crc32(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<u4")
        offsets = ids.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
        )

    checksum = arrow_udf(crc32, "bigint")("ids")
    return tokens.select("doc_id", "start", "n_tokens", checksum.alias("ids_crc32"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).orc(f"{path}/shards")


def _encode_shard(
    encoder: WorkerCache[Encoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"]):
            ids, offsets = encoder.get().encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[: len(texts)],
                    "shard": np.full(len(texts), shard, np.int32),
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.list_array(ids, offsets),
                }
            )
            doc_ids = doc_ids[len(texts) :]
            tokens_written = tokens_written + len(ids)
