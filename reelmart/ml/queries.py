"""Entry points for the ML jobs. Each trains on movies from the input tables in `data_dir`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmart.ml import estimates, recommend, segments
from reelmart.ml.evaluation import EvaluationResult
from reelmart.ml.features import FEATURE_COLUMNS
from reelmart.plans.inputs import read_movies
from reelmart.plans.staging import MOVIE_KEY

log = logging.getLogger(__name__)

EXAMPLE_COLUMNS = ("movie_id", "movie_title", *FEATURE_COLUMNS)


def impute_metacritic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the Metacritic score, which is missing for half of the movies."""
    movies = read_movies(spark, data_dir, *EXAMPLE_COLUMNS)
    return _report_metrics("Review score", estimates.estimate_metacritic(movies))


def predict_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict box office revenue, as an alternative to filling missing values with zero."""
    movies = read_movies(spark, data_dir, *EXAMPLE_COLUMNS)
    return _report_metrics("Takings", estimates.estimate_box_office(movies))


def predict_oscar_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's probability of winning at least one Oscar."""
    movies = read_movies(spark, data_dir, *EXAMPLE_COLUMNS)
    return _report_metrics("Award", estimates.estimate_oscar_chance(movies))


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the movies into six segments by ratings, runtime and box office revenue."""
    movies = read_movies(spark, data_dir, *MOVIE_KEY, *segments.SEGMENT_COLUMNS)
    return segments.segment_movies(movies)


def recommend_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new actors for each director."""
    movies = read_movies(
        spark, data_dir, "movie_id", "director_raw", "actors_raw", sieved=True
    )
    return _report_metrics("Casting", recommend.recommend_actors(movies))


def _report_metrics(model: str, result: EvaluationResult) -> DataFrame:
    log.info("%s model on the held-out movies: %s", model, result.metrics)
    return result.rows
