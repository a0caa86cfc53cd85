"""Single-source shortest path distances in an undirected graph, using breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from reelmart.operators.joins import repeated_lookups
from reelmart.operators.reshape import union_all
from reelmart.sources.scratch import Scratch, spill
from reelmart.sources.sizes import fits_broadcast

LEVELS_PER_ARCHIVE = 32


def compute_distances_from_top_vertex(links: DataFrame) -> DataFrame:
    """Run `compute_distances` from the vertex with the highest self-loop weight (lowest ID on ties)."""
    vertices = links.filter("src = dst")
    return compute_distances(
        links, vertices.orderBy(desc("weight"), "src").limit(1).select("src")
    )


def compute_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (vertex, distance, via) for each vertex, measured from the `src` of `sources`.

    `links` must be materialized and symmetric, with a self-loop for each vertex. `via` is the
    smallest neighbour that is one hop closer to the source. Both `distance` and `via` are null for
    unreachable vertices.

    A vertex's neighbours lie in the same BFS level or an adjacent one, so each iteration checks
    only the last two levels instead of the full visited set.
    """
    with Scratch(links.sparkSession) as scratch, repeated_lookups(
        links, ["src"]
    ) as join_links:
        initial_frontier = sources.selectExpr(
            "src", "0 AS distance", "nullif(src, src) AS via"
        )
        frontier, frontier_size = scratch.spill_and_count(initial_frontier)
        levels = [frontier]
        while frontier_size:
            # The edges are partitioned only if a frontier becomes too large to broadcast.
            if fits_broadcast(frontier):
                frontier_edges = links.join(broadcast(frontier), "src")
            else:
                frontier_edges = join_links(frontier)
            frontier, frontier_size = scratch.spill_and_count(
                _next_frontier(frontier_edges, levels[-2:])
            )
            levels.append(frontier)
            if len(levels) > LEVELS_PER_ARCHIVE:
                completed_levels = levels[:-2]
                levels[:-2] = [scratch.spill(union_all(completed_levels))]
                scratch.release(*completed_levels)
        distances = (
            links.filter("src = dst")
            .select("src")
            .join(union_all(levels), "src", "left")
        )
        return spill(distances.withColumnRenamed("src", "vertex"))


def _next_frontier(
    frontier_edges: DataFrame, last_levels: list[DataFrame]
) -> DataFrame:
    candidates = frontier_edges.selectExpr(
        "dst", "distance + 1 AS distance", "src AS via", "true AS is_new"
    )
    visited = union_all(last_levels).selectExpr(
        "src AS dst", "distance", "via", "false AS is_new"
    )
    per_vertex = candidates.unionByName(visited).groupBy("dst")
    shortest = per_vertex.agg(
        expr("min(distance) AS distance"),
        expr("min(via) AS via"),
        expr("every(is_new) AS is_new"),
    )
    return shortest.filter("is_new").selectExpr("dst AS src", "distance", "via")
