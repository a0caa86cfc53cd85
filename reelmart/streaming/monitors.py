"""Streaming monitors for incoming corrections: hourly data quality metrics and unknown names.

Updates can be redelivered or arrive arbitrarily late, so each monitor deduplicates against a table
of all previously seen updates. A micro-batch reads only the matching buckets of that table. The
streaming queries themselves are stateless.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window

from reelmart.operators.reshape import explode_lists
from reelmart.plans.marts import DIMENSION_LISTS
from reelmart.plans.staging import LIST_COLUMNS, has_required_keys, deduplicate_movies
from reelmart.quality.report import has_out_of_range_rating
from reelmart.sources.scratch import Scratch
from reelmart.sources.versioned import VersionedTable
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.base import StreamJob

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
DIMENSION_MEMBER_KEYS = ("dimension", "name")
RAW_LISTS_BY_DIMENSION = {
    dimension: LIST_COLUMNS[source] for dimension, source in DIMENSION_LISTS.items()
}


class Monitor(StreamJob):
    """Maintains running totals grouped by `keys`, counting each `update_id` exactly once.

    Version N of the totals table corresponds to version N of the seen-updates table, so retrying
    a micro-batch after a failure at any point never double-counts.
    """

    input_table = "movie_updates"
    keys: ClassVar[Sequence[str]]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._seen = VersionedTable(warehouse, f"{self.name}_updates", ["update_id"])
        self._totals = VersionedTable(warehouse, self.name, self.keys)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            updates_df = scratch.spill(batch_df.dropDuplicates(["update_id"]))
            if self._seen.latest_version() is not None:
                updates_df = updates_df.join(
                    self._seen.read(only=updates_df), "update_id", "left_anti"
                )
            seen_version = self._seen.upsert(updates_df)
            totals_version = self._totals.latest_version()
            for version in range(
                0 if totals_version is None else totals_version + 1, seen_version + 1
            ):
                new_updates_df = (
                    self._seen.changes(version) if version else self._seen.read(0)
                )
                totals_df = scratch.spill(
                    self._summed(self._contributions(new_updates_df))
                )
                totals_df = self._wanted(totals_df)
                if version:
                    totals_df = self._summed(
                        totals_df.unionByName(self._totals.read(only=totals_df))
                    )
                self._totals.upsert(totals_df)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _summed(self, df: DataFrame) -> DataFrame:
        measures = (name for name in df.columns if name not in self.keys)
        return df.groupBy(*self.keys).agg(
            *(self._combine(name).alias(name) for name in measures)
        )

    @abstractmethod
    def _contributions(self, updates_df: DataFrame) -> DataFrame:
        """Map updates to unaggregated rows with the same columns as the totals table."""

    def _combine(self, measure: str) -> Column:
        return F.sum(measure)

    def _wanted(self, totals_df: DataFrame) -> DataFrame:
        return totals_df


class HourlyQuality(Monitor):
    """Counts updates, deletions, missing keys, out-of-range ratings and late arrivals per hour.

    Windows use event time (`changed_at`), so a late update revises the row for its original hour.
    """

    name = "hourly_quality"
    keys = ("window_start",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        conditions = {
            "updates": lit(True),
            "deletions": col("is_deleted"),
            "missing_keys": ~has_required_keys(),
            "out_of_range": has_out_of_range_rating(),
            "late": col("loaded_at") > col("changed_at") + expr(LATE_ARRIVAL_THRESHOLD),
        }
        flags = (
            condition.eqNullSafe(True).cast("int").alias(name)
            for name, condition in conditions.items()
        )
        window_start = window("changed_at", "1 hour")["start"].alias("window_start")
        return stream_df.select("update_id", window_start, *flags)

    def _contributions(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.drop("update_id")


class UnknownNames(Monitor):
    """Reports names in updates that are missing from the raw table's five lookup dimensions.

    Names are aggregated before the lookup, so frequent names do not skew the join.
    """

    name = "unknown_names"
    keys = DIMENSION_MEMBER_KEYS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._known = VersionedTable(warehouse, "known_names", DIMENSION_MEMBER_KEYS)

    def prepare(self, read_raw: Callable[[], DataFrame]) -> Self:
        if self._known.latest_version() is None:
            names_df = explode_lists(
                deduplicate_movies(read_raw(), *LIST_COLUMNS),
                [],
                DIMENSION_LISTS,
                *DIMENSION_MEMBER_KEYS,
            )
            self._known.replace(names_df.distinct())
        return self

    def transform(self, stream_df: DataFrame) -> DataFrame:
        upserts_df = stream_df.filter(~col("is_deleted") & has_required_keys())
        return upserts_df.selectExpr(
            "update_id", "changed_at AS first_seen", *RAW_LISTS_BY_DIMENSION.values()
        )

    def _contributions(self, updates_df: DataFrame) -> DataFrame:
        names_df = explode_lists(
            updates_df,
            ["first_seen"],
            RAW_LISTS_BY_DIMENSION,
            *DIMENSION_MEMBER_KEYS,
            once=True,
        )
        return names_df.select(
            *DIMENSION_MEMBER_KEYS, lit(1).alias("updates"), "first_seen"
        )

    def _combine(self, measure: str) -> Column:
        return F.min(measure) if measure == "first_seen" else F.sum(measure)

    def _wanted(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.join(
            self._known.read(only=totals_df), list(DIMENSION_MEMBER_KEYS), "left_anti"
        )
