"""Incrementally maintained lookup dimensions and bridge tables with stable surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmart.incremental.catalogue import Catalogue, ChangeSet
from reelmart.incremental.derived import DerivedTable
from reelmart.operators.dimensional import (
    lookup_surrogate_keys,
    build_new_members,
    assign_surrogate_keys,
)
from reelmart.operators.reshape import explode_range
from reelmart.plans.marts import Attribute
from reelmart.sources.scratch import spill
from reelmart.sources.warehouse import Warehouse


class GrowingDimension(DerivedTable):
    """A dimension whose members are never deleted or re-keyed. New names get the next keys."""

    def __init__(self, warehouse: Warehouse, attribute: Attribute):
        super().__init__(warehouse, attribute.dimension, [attribute.key])
        self.attribute = attribute

    def members(self) -> DataFrame:
        """Return (key, name) for all members, including those no longer referenced."""
        return self._table.read()

    def added(self, version: int) -> DataFrame:
        """Return the members inserted in the given version."""
        return self._table.changes(version)

    def usage(self, catalogue: Catalogue, version: int) -> DataFrame:
        """Return members as of `version`, flagged `is_new` if just added, `in_use` if referenced."""
        key = self.attribute.key
        name = self.attribute.name
        referenced_names = self.attribute.mentions(catalogue.movies(version)).distinct()
        return (
            self._table.read(version)
            .join(
                self.added(version).select(name, lit(True).alias("is_new")),
                name,
                "left",
            )
            .join(referenced_names.withColumn("in_use", lit(True)), name, "left")
            .select(key, name, "is_new", "in_use")
            .fillna(False)
        )

    def _build(self, movies: DataFrame) -> DataFrame:
        attribute = self.attribute
        return assign_surrogate_keys(
            attribute.mentions(movies), attribute.key, attribute.name
        )

    def _apply(self, change_set: ChangeSet) -> None:
        attribute = self.attribute
        mentions = attribute.mentions(change_set.added)
        self._table.upsert(
            build_new_members(mentions, self.members(), attribute.key, attribute.name)
        )


class IncrementalBridge(DerivedTable):
    """A bridge table that stores each distinct link with its row count, so links can be upserted.

    Names are matched exactly. A case-insensitive bridge would have to reprocess existing movies
    for every new case variant, so it requires a full rebuild instead.
    """

    def __init__(self, warehouse: Warehouse, dimension: GrowingDimension):
        self._attribute = attribute = dimension.attribute
        if attribute.bridge_ignores_case:
            raise ValueError(
                f"{attribute.bridge} ignores case and can only be rebuilt in full"
            )
        self._dimension = dimension
        self._keys = ["movie_id", attribute.key]
        super().__init__(warehouse, attribute.bridge, self._keys)

    def catch_up(self, catalogue: Catalogue) -> None:
        """Refresh the dimension before the bridge, so every surrogate key lookup succeeds."""
        self._dimension.catch_up(catalogue)
        super().catch_up(catalogue)

    def links(self) -> DataFrame:
        """Return the bridge table with one row per occurrence of a name."""
        exploded_df = explode_range(
            self._table.read(), lit(1), col("rows_after"), "occurrence"
        )
        return exploded_df.select(*self._keys, self._attribute.name)

    def changes(self, version: int) -> DataFrame:
        """Return the links changed in the given version, with `rows_before` and `rows_after`."""
        return self._table.changes(version)

    def _build(self, movies: DataFrame) -> DataFrame:
        links = self._net_links(self._mentions(movies, 1))
        return self._with_counts(links.withColumn("stored", lit(0).cast("bigint")))

    def _apply(self, change_set: ChangeSet) -> None:
        removed = self._mentions(change_set.removed, -1)
        added = self._mentions(change_set.added, 1)
        link_deltas = spill(self._net_links(removed.unionByName(added)))
        stored_counts = self._table.read(only=link_deltas).selectExpr(
            *self._keys, "rows_after AS stored"
        )
        joined_df = link_deltas.join(stored_counts, self._keys, "left").fillna(
            0, "stored"
        )
        self._table.upsert(self._with_counts(joined_df))

    def _mentions(self, movies: DataFrame, delta: int) -> DataFrame:
        return self._attribute.mentions(movies, "movie_id").withColumn(
            "change", lit(delta)
        )

    def _net_links(self, mentions: DataFrame) -> DataFrame:
        attribute = self._attribute
        net_changes = mentions.groupBy("movie_id", attribute.name).agg(
            F.sum("change").alias("change")
        )
        members = self._dimension.members()
        return lookup_surrogate_keys(
            spill(net_changes.filter("change != 0")),
            members,
            attribute.key,
            attribute.name,
        )

    def _with_counts(self, links: DataFrame) -> DataFrame:
        count_exprs = ("stored AS rows_before", "stored + change AS rows_after")
        return links.selectExpr(*self._keys, self._attribute.name, *count_exprs)
