"""Inspect derived categories and measures alongside their source columns."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.inputs import FACT_INPUT_COLUMNS, read_fact, read_movies, read_years
from reelmart.plans.marts import time_dimension
from reelmart.plans.staging import MOVIE_KEY, RATING_COLUMNS, classify_movies


def rating_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's IMDb rating and rating category."""
    return _select_movie_columns(spark, data_dir, "imdb_rating", "rating_category")


def takings_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's box office revenue and category; zero and null both count as unknown."""
    return _select_movie_columns(
        spark, data_dir, "box_office_millions", "box_office_category"
    )


def award_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's Oscar count and Oscar category."""
    return _select_movie_columns(spark, data_dir, "oscars_won", "oscar_category")


def runtime_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's runtime and runtime category."""
    return _select_movie_columns(spark, data_dir, "runtime_mins", "runtime_category")


def release_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release decade."""
    return _select_movie_columns(spark, data_dir, "decade")


def release_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's era as defined in the movie dimension."""
    return _select_movie_columns(spark, data_dir, "era")


def film_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's era as defined in the time dimension."""
    return _select_year_column(spark, data_dir, "era")


def centuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's century, treating 2000 as part of the 21st."""
    return _select_year_column(spark, data_dir, "century")


def decade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each year's decade."""
    return _select_year_column(spark, data_dir, "decade_label")


def mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's three ratings and their mean, normalized to a 100-point scale."""
    return _select_fact_columns(
        spark, data_dir, *RATING_COLUMNS, "avg_rating_normalized"
    )


def takings_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's box office revenue, runtime and revenue per minute."""
    return _select_fact_columns(
        spark, data_dir, "box_office_millions", "runtime_mins", "revenue_per_minute"
    )


def takings_per_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's box office revenue, Oscar count and revenue per Oscar."""
    return _select_fact_columns(
        spark, data_dir, "box_office_millions", "oscars_won", "box_office_per_oscar"
    )


def rating_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's three ratings and the number that are non-null."""
    return _select_fact_columns(
        spark, data_dir, *RATING_COLUMNS, "rating_sources_count"
    )


def masterpiece_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's IMDb rating and masterpiece flag."""
    return _select_fact_columns(spark, data_dir, "imdb_rating", "is_masterpiece")


def blockbuster_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's box office revenue and blockbuster flag."""
    return _select_fact_columns(
        spark, data_dir, "box_office_millions", "is_blockbuster"
    )


def award_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's Oscar count and Oscar winner flag."""
    return _select_fact_columns(spark, data_dir, "oscars_won", "has_oscars")


def completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's data quality score, which only missing ratings can lower."""
    return _select_fact_columns(
        spark, data_dir, "rating_sources_count", "data_quality_score"
    )


def _select_movie_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return classify_movies(read_movies(spark, data_dir, *FACT_INPUT_COLUMNS)).select(
        *MOVIE_KEY, *columns
    )


def _select_year_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return time_dimension(read_years(spark, data_dir)).select("year", column)


def _select_fact_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_fact(spark, data_dir).select("movie_title", "time_id", *columns)
