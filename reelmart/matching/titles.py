"""Find and cluster likely duplicate movies with slightly different titles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lower, struct

from reelmart.operators.components import connected_components, summarize_components
from reelmart.operators.edit_distance import find_pairs_within_two_edits


def find_near_duplicates(movies: DataFrame, spanning: bool = False) -> DataFrame:
    """Return movie pairs with the same year and director and lowercased titles within two edits.

    With `spanning`, return only enough pairs for `cluster_duplicates` to give the same clusters.
    """
    pairs = find_pairs_within_two_edits(
        movies.filter(isnotnull("director_raw")),
        block=["release_year", "director_raw"],
        text=lower("movie_title"),
        item=struct("movie_title", "release_year", "movie_id"),
        spanning=spanning,
    )
    return pairs.select(
        "a.release_year",
        col("a.movie_title").alias("title_a"),
        col("b.movie_title").alias("title_b"),
        col("a.movie_id").alias("movie_id_a"),
        col("b.movie_id").alias("movie_id_b"),
        "distance",
    )


def cluster_duplicates(pairs: DataFrame) -> DataFrame:
    """Map each movie in `pairs` to the best-ranked (lowest id) movie in its connected component."""
    endpoints = (
        struct(
            col(f"movie_id_{side}").alias("movie_id"),
            col(f"title_{side}").alias("movie_title"),
            "release_year",
        )
        for side in "ab"
    )
    components = summarize_components(
        connected_components(pairs.select(*endpoints).toDF("src", "dst"))
    )
    return components.select(
        "vertex.movie_title",
        "vertex.release_year",
        "vertex.movie_id",
        col("smallest.movie_id").alias("kept_movie_id"),
        col("smallest.movie_title").alias("kept_title"),
        col("size").alias("cluster_size"),
    )
