"""Entry points for the matching jobs. Each reads movies from the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.matching import casts, people, spellings, titles
from reelmart.plans.inputs import read_movies
from reelmart.plans.staging import LIST_COLUMNS, MOVIE_KEY


def name_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that differ only in case, along with the preferred spelling."""
    return spellings.find_case_conflicts(read_movies(spark, data_dir, *LIST_COLUMNS))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates that exact deduplication misses."""
    movies = read_movies(spark, data_dir, "movie_id", *MOVIE_KEY, "director_raw")
    return titles.find_near_duplicates(movies)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate titles transitively and pick a canonical movie for each cluster."""
    movies = read_movies(spark, data_dir, "movie_id", *MOVIE_KEY, "director_raw")
    return titles.cluster_duplicates(titles.find_near_duplicates(movies, spanning=True))


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies with largely the same cast."""
    return casts.find_similar_casts(
        read_movies(spark, data_dir, *MOVIE_KEY, "actors_raw")
    )


def resolve_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve actors and directors to people, listing every spelling each is credited under."""
    return people.resolve_people(
        read_movies(spark, data_dir, *people.ROLE_COLUMNS.values())
    )
