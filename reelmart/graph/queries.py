"""Co-star graph queries over the movies in the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.graph.communities import find_communities
from reelmart.graph.costars import CostarGraph
from reelmart.graph.distance import compute_distances_from_top_vertex
from reelmart.graph.pagerank import pagerank
from reelmart.operators.components import connected_components, summarize_components
from reelmart.plans.inputs import read_movies


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-star graph's connected components, each labelled by its first member."""
    graph = _build_costar_graph(spark, data_dir)
    labels = graph.named(connected_components(graph.spanning_links()), "vertex")
    return summarize_components(labels).toDF(
        "actor_name", "component", "component_size"
    )


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's co-star count and PageRank score."""
    graph = _build_costar_graph(spark, data_dir)
    return graph.named(pagerank(graph.links()), "vertex").toDF(
        "actor_name", "costars", "score"
    )


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each actor's degrees of separation from the busiest actor, and the co-star on the way."""
    graph = _build_costar_graph(spark, data_dir)
    distances = graph.named(
        compute_distances_from_top_vertex(graph.links()), "via", "vertex"
    )
    return distances.toDF("actor_name", "distance", "via")


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequent co-stars, each labelled by its first member."""
    graph = _build_costar_graph(spark, data_dir)
    labels = graph.named(find_communities(graph.links()), "vertex")
    return summarize_components(labels).toDF(
        "actor_name", "community", "community_size"
    )


def _build_costar_graph(spark: SparkSession, data_dir: str) -> CostarGraph:
    return CostarGraph(read_movies(spark, data_dir, "actors_raw", sieved=True))
