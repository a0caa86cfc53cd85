"""Denormalized export with one nested record per movie, so consumers need no star schema joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, expr, sort_array

from reelmart.functions.measures import decade
from reelmart.functions.text import split_distinct_names
from reelmart.operators.joins import lookup_join, tiled_join
from reelmart.operators.reshape import explode_lists
from reelmart.plans.staging import MOVIE_KEY, fill_missing_amounts
from reelmart.quality.profile import find_movies_with_duplicate_ids
from reelmart.sources.scratch import spill

NESTED_LIST_COLUMNS = {
    "genres": "genres_raw",
    "actors": "actors_raw",
    "directors": "director_raw",
    "countries": "country_raw",
    "languages": "language_raw",
}


def nested_movies(movies: DataFrame) -> DataFrame:
    """Return each cleaned movie with sorted arrays of the distinct bridge table names for its id.

    For most movies these are just the movie's own lists. Lists are merged only for movies that
    share an id, and therefore share bridge rows. Individual names are first deduplicated across
    all tasks, so the task that merges a list receives only what one record will hold and sorts it
    once.
    """
    duplicate_id_movies = spill(
        find_movies_with_duplicate_ids(movies).select(*movies.columns)
    )
    names = explode_lists(
        duplicate_id_movies, ["movie_id"], NESTED_LIST_COLUMNS, "list", "name"
    )
    merged_lists = names.distinct().groupBy("movie_id", "list")
    merged_lists = merged_lists.agg(sort_array(collect_list("name")).alias("names"))
    lists_by_id = spill(
        merged_lists.groupBy("movie_id").agg(
            *(
                expr(f"first(names) FILTER (WHERE list = '{n}') AS {n}")
                for n in NESTED_LIST_COLUMNS
            )
        )
    )
    list_columns = (
        coalesce(name, sort_array(split_distinct_names(source)), array()).alias(name)
        for name, source in NESTED_LIST_COLUMNS.items()
    )
    # Rows for a hot key are small before the join and very large after it, so use a tiled join.
    with_merged_lists = tiled_join(
        duplicate_id_movies, lists_by_id, ["movie_id"], shortest_edge=1
    )
    unique_id_movies = lookup_join(movies, lists_by_id, ["movie_id"], "left_anti")
    return fill_missing_amounts(
        with_merged_lists.unionByName(unique_id_movies, allowMissingColumns=True)
    ).select(
        "movie_id",
        *MOVIE_KEY,
        decade("release_year").alias("decade"),
        "imdb_rating",
        "box_office_millions",
        *list_columns,
    )
