"""The versioned table of cleaned movies that updates are merged into."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.incremental.updates import (
    filter_newer_updates,
    add_empty_edit_columns,
    get_latest_updates,
)
from reelmart.ingest.loading import RAW_TABLE
from reelmart.plans.staging import MOVIE_COLUMNS, MOVIE_KEY, deduplicate_movies
from reelmart.sources.scratch import Scratch
from reelmart.sources.versioned import VersionedTable
from reelmart.sources.warehouse import Warehouse


def get_corrections_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse for corrections to the current full load. A new load starts empty."""
    return warehouse.within(f"corrected/load-{warehouse.version(RAW_TABLE)}")


class ChangeSet(NamedTuple):
    """The movie rows removed and added by a single merge."""

    removed: DataFrame
    added: DataFrame


class Catalogue:
    """Stores the latest update for each movie, including tombstones for deletes.

    Merges are therefore idempotent, and the result does not depend on the arrival order or
    batching of updates.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = VersionedTable(
            get_corrections_warehouse(warehouse), "movies_current", MOVIE_KEY
        )

    def create_if_absent(self, raw_df: DataFrame) -> Self:
        """Initialize the catalogue from the cleaned raw table if it does not exist yet."""
        if self.table.latest_version() is None:
            self.table.replace(
                add_empty_edit_columns(
                    deduplicate_movies(raw_df, *MOVIE_COLUMNS, sieved=True)
                )
            )
        return self

    def merge(self, updates: DataFrame) -> int:
        """Upsert the updates that are newer than the stored rows and return the new version."""
        with Scratch(updates.sparkSession) as scratch:
            latest_updates = scratch.spill(get_latest_updates(updates))
            return self.table.upsert(
                filter_newer_updates(
                    latest_updates, self.table.read(only=latest_updates)
                )
            )

    def movies(self, version: int | None = None) -> DataFrame:
        """Return the movies as of `version` (default: latest), each with its last `update_id`."""
        return _drop_deleted(self.table.read(version))

    def revision(self, version: int) -> ChangeSet:
        """Return the change set of the merge that created the given version."""
        changes = self.table.changes(version)
        return ChangeSet(
            _drop_deleted(self.table.read(version - 1, only=changes)),
            _drop_deleted(changes),
        )


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col("is_deleted")).select(*MOVIE_COLUMNS, "update_id")
