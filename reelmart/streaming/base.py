"""Base class for streaming jobs with a Parquet file source, a checkpoint and an output table."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.session import changed_settings
from reelmart.sources.schemas import SCHEMAS
from reelmart.sources.warehouse import Warehouse

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# One state entry per movie or update would exceed the executor heap, so default to the disk-backed
# RocksDB state store unless the session overrides it.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates a warehouse table as files arrive in a source directory.

    The checkpoint is stored in the same warehouse. Spark retries the last micro-batch after a
    failure, so `store_batch` must be idempotent.
    """

    name: ClassVar[str]
    input_table: ClassVar[str]
    keeps_state: ClassVar[bool] = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, read_raw: Callable[[], DataFrame]) -> Self:
        """Bootstrap any data the job needs from the raw table before its first micro-batch."""
        return self

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one transformed micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(
        self, source_dir: str, partitions: int | None = None, **trigger_kwargs: object
    ) -> StreamingQuery:
        """Start the streaming query, passing `trigger_kwargs` to `DataStreamWriter.trigger`.

        The number of state `partitions` is fixed on the first run and defaults to the session's
        shuffle partition count.
        """
        spark = self.warehouse.spark
        reader = spark.readStream.schema(SCHEMAS[self.input_table])
        stream_df = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
            source_dir
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .foreachBatch(self.store_batch)
            .trigger(**trigger_kwargs)
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_STORE_CONFIG.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # The query copies the session config at startup, so a temporary override is enough.
        with changed_settings(spark, settings):
            return writer.start()

    def drain(self, source_dir: str, partitions: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(source_dir, partitions, availableNow=True).awaitTermination()
