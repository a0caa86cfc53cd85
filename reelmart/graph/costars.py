"""The co-star graph.

Actors are first assigned vertex IDs in name order. Iterative jobs then shuffle compact IDs instead
of names, and the smallest ID in a group still corresponds to its smallest name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
)

from reelmart.functions.text import split_distinct_names
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import number_rows
from reelmart.plans.classes import UNKNOWN
from reelmart.sources.scratch import checkpoint, spill


class CostarGraph:
    """Graph of actors connected by the movies they share.

    `actors` holds a materialized (vertex, actor_name, movies) row for every named actor.
    """

    def __init__(self, movies: DataFrame):
        cast = split_distinct_names("actors_raw", without=UNKNOWN).alias("cast")
        casts = checkpoint(
            movies.select(monotonically_increasing_id().alias("movie"), cast)
        )
        self._roles = casts.select("movie", explode("cast").alias("actor_name"))
        movie_counts = self._roles.groupBy("actor_name").agg(count("*").alias("movies"))
        self.actors = spill(number_rows(movie_counts, ["actor_name"], "vertex"))

    def links(self) -> DataFrame:
        """Return materialized, symmetric (src, dst, weight) edges, weighted by shared movie count.

        Pairs are generated within each movie's cast, whose size is bounded by the column's length
        limit. Every actor also has a self-loop weighted by their total movie count. Self-loops
        enumerate the graph's vertices and never count as co-star edges.
        """
        pairs = self._cast_members().select("src", explode("cast").alias("dst"))
        unique_edges = (
            pairs.filter("src <= dst")
            .groupBy("src", "dst")
            .agg(count("*").alias("weight"))
        )
        both_directions = (
            "array_distinct(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        return spill(unique_edges.selectExpr(f"inline({both_directions})", "weight"))

    def spanning_links(self) -> DataFrame:
        """Return materialized (src, dst) edges connecting each cast through its smallest vertex."""
        return spill(self._cast_members().select("src", array_min("cast").alias("dst")))

    def named(self, df: DataFrame, *vertex_columns: str) -> DataFrame:
        """Replace the IDs in `vertex_columns` of a materialized DataFrame with actor names."""
        joined = df
        for column in vertex_columns:
            names = self.actors.select("vertex", "actor_name").toDF(
                column, f"{column}_name"
            )
            joined = lookup_join(joined, names, [column], "left", keys_from=df)
        names = {column: col(f"{column}_name") for column in vertex_columns}
        return joined.withColumns(names).select(*df.columns)

    def _cast_members(self) -> DataFrame:
        roles_with_ids = lookup_join(self._roles, self.actors, ["actor_name"])
        casts = roles_with_ids.groupBy("movie").agg(
            collect_list("vertex").alias("cast")
        )
        return casts.select("cast", explode("cast").alias("src"))
