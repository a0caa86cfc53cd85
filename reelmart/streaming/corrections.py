"""Streaming jobs that merge corrections into the catalogue, no matter how late they arrive.

The catalogue tracks each movie's latest update, so these jobs need no streaming state.
"""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame

from reelmart.incremental.catalogue import Catalogue
from reelmart.incremental.decade_report import DecadeReport
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.base import StreamJob


class CatalogueMerger(StreamJob):
    """Merges each micro-batch of updates into the warehouse's catalogue."""

    name = "catalogue_merger"
    input_table = "movie_updates"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.catalogue = Catalogue(warehouse)

    def prepare(self, read_raw: Callable[[], DataFrame]) -> Self:
        self.catalogue.create_if_absent(read_raw())
        return self

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.catalogue.merge(batch_df)

    def result(self) -> DataFrame:
        return self.catalogue.movies()


class LiveDecadeReport(CatalogueMerger):
    """Merges updates and refreshes the decade totals, retracting replaced and deleted movies."""

    name = "live_decade_report"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._report = DecadeReport(warehouse)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store_batch(batch_df, batch_id)
        self._report.catch_up(self.catalogue)

    def result(self) -> DataFrame:
        return self._report.read()
