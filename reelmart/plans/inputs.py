"""Read movies and facts directly from input tables, for jobs that run without a warehouse build."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.marts import compute_performance_measures
from reelmart.plans.staging import (
    AMOUNT_COLUMNS,
    MOVIE_KEY,
    RATING_COLUMNS,
    has_required_keys,
    deduplicate_movies,
)
from reelmart.sources.tables import read_table

FACT_INPUT_COLUMNS = ("movie_id", *MOVIE_KEY, *RATING_COLUMNS, *AMOUNT_COLUMNS)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table: one row per chart entry, including invalid and duplicate records."""
    return read_table(spark, data_dir, "movies_raw")


def read_movies(
    spark: SparkSession, data_dir: str, *columns: str, sieved: bool = False
) -> DataFrame:
    """Read the given columns of the cleaned, deduplicated movies."""
    return deduplicate_movies(read_raw(spark, data_dir), *columns, sieved=sieved)


def read_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read release years with repeats. Duplicate movies share a year, so deduplication is skipped."""
    return (
        read_raw(spark, data_dir)
        .filter(has_required_keys())
        .selectExpr("year AS release_year")
    )


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact table without its audit column. None of the five list columns is read."""
    return compute_performance_measures(
        read_movies(spark, data_dir, *FACT_INPUT_COLUMNS)
    )
