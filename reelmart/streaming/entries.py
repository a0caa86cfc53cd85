"""Streaming jobs that ingest chart entries and deduplicate them to the best entry per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from reelmart.functions.clock import timestamp_literal
from reelmart.ingest import loading
from reelmart.plans.staging import (
    MOVIE_COLUMNS,
    MOVIE_KEY,
    MOVIE_VALUE_COLUMNS,
    has_required_keys,
    normalize_raw_rows,
)
from reelmart.sources.schemas import SCHEMAS
from reelmart.sources.versioned import VersionedTable
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.base import StreamJob


class LineLoader(StreamJob):
    """Appends valid lines to the raw table and rejected lines to a quarantine table, exactly once.

    Each micro-batch has its own directory in both tables, so a retry overwrites its earlier output.
    The next full load replaces the entire raw table, including the streamed rows.
    """

    name = "line_loader"
    input_table = "landing_lines"
    REJECTED = "load_rejects_stream"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return loading.parse_lines(stream_df)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.create_if_absent(loading.RAW_TABLE, SCHEMAS[loading.RAW_TABLE])
        valid_df = loading.select_valid_rows(batch_df).withColumn(
            "loaded_at", timestamp_literal()
        )
        rejected_df = loading.select_rejected_lines(batch_df)
        batch_df.persist()
        try:
            self._raw_table().write_folder(f"batch-{batch_id}", valid_df)
            self.warehouse.write_folder(
                f"{self.REJECTED}/batch={batch_id}", rejected_df
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self._raw_table().read_folder("batch-*").drop("loaded_at")

    def _raw_table(self) -> Warehouse:
        return Warehouse(
            self.warehouse.spark, self.warehouse.location(loading.RAW_TABLE)
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected lines with their source location and rejection reason."""
        return self.warehouse.read_folder(self.REJECTED).drop("batch")


class BestEntries(StreamJob):
    """Maintains each movie's best entry and `entries` count, no matter how late an entry arrives.

    Uses a streaming `min`, so entries are partially aggregated before the shuffle and the state
    holds one row per movie. Only the movies present in a micro-batch are upserted.
    """

    name = "best_entries"
    input_table = "movies_raw"
    keeps_state = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._table = VersionedTable(warehouse, self.name, MOVIE_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Struct comparison sorts nulls first; an is-null flag before each value sorts them last.
        flag_value_pairs = (
            (isnull(name).alias(f"no_{name}"), col(name))
            for name in MOVIE_VALUE_COLUMNS
        )
        entry_struct = struct(*(field for pair in flag_value_pairs for field in pair))
        grouped = normalize_raw_rows(stream_df.filter(has_required_keys())).groupBy(
            *MOVIE_KEY
        )
        best_df = grouped.agg(
            F.min(entry_struct).alias("best"), count("*").alias("entries")
        )
        return best_df.select(*MOVIE_KEY, "best.*", "entries").select(
            *MOVIE_COLUMNS, "entries"
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._table.read()
