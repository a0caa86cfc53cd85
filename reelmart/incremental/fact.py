"""The incremental fact table, which recomputes only the updated movies after a merge."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmart.incremental.catalogue import ChangeSet
from reelmart.incremental.derived import DerivedTable
from reelmart.plans.marts import compute_performance_measures
from reelmart.plans.staging import MOVIE_KEY
from reelmart.sources.warehouse import Warehouse


class IncrementalFact(DerivedTable):
    """Replaces an updated movie's entire row, so its flags and ratios cannot go stale."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse, "fact_movie_performance", ["movie_title", "time_id"]
        )

    def read(self) -> DataFrame:
        """Return the fact rows for non-deleted movies, without an audit column."""
        return self._table.read().filter(~col("withdrawn")).drop("withdrawn")

    def _build(self, movies: DataFrame) -> DataFrame:
        return _build_fact_rows(movies, withdrawn=False)

    def _apply(self, change_set: ChangeSet) -> None:
        deleted_movies = change_set.removed.join(
            change_set.added, list(MOVIE_KEY), "left_anti"
        )
        updated_facts = _build_fact_rows(change_set.added, withdrawn=False)
        self._table.upsert(
            updated_facts.unionByName(_build_fact_rows(deleted_movies, withdrawn=True))
        )


def _build_fact_rows(movies: DataFrame, withdrawn: bool) -> DataFrame:
    return compute_performance_measures(movies).withColumn("withdrawn", lit(withdrawn))
