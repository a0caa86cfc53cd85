"""Tables derived from the catalogue and refreshed incrementally after each merge."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmart.incremental.catalogue import (
    Catalogue,
    ChangeSet,
    get_corrections_warehouse,
)
from reelmart.sources.scratch import temporary_spills
from reelmart.sources.versioned import VersionedTable
from reelmart.sources.warehouse import Warehouse


class DerivedTable(ABC):
    """Base class for tables whose version numbers match the catalogue's.

    This ensures each merge is applied exactly once, even if a run is interrupted or retried.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self._spark = warehouse.spark
        self._table = VersionedTable(
            get_corrections_warehouse(warehouse), f"{name}_current", keys
        )

    def catch_up(self, catalogue: Catalogue) -> None:
        """Build the table if it does not exist; otherwise apply any pending merges."""
        target_version = catalogue.table.latest_version()
        current_version = self._table.latest_version()
        if current_version is None:
            with temporary_spills(self._spark):
                self._table.replace(
                    self._build(catalogue.movies(target_version)), target_version
                )
            return
        for version in range(current_version + 1, target_version + 1):
            with temporary_spills(self._spark):
                self._apply(catalogue.revision(version))

    @abstractmethod
    def _build(self, movies: DataFrame) -> DataFrame:
        """Compute the full table from the given movies."""

    @abstractmethod
    def _apply(self, change_set: ChangeSet) -> None:
        """Apply one merge's change set, writing exactly one new version."""


def merge_and_refresh_derived(
    catalogue: Catalogue, updates: DataFrame, derived_tables: Sequence[DerivedTable]
) -> int:
    """Merge the updates, refresh the derived tables, and return the new version."""
    # Refresh first so a new dimension gets the same surrogate keys as a pre-merge full build.
    for table in derived_tables:
        table.catch_up(catalogue)
    version = catalogue.merge(updates)
    for table in derived_tables:
        table.catch_up(catalogue)
    return version
