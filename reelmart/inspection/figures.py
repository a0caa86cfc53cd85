"""Summary statistics for a load, and individual sections of the data quality report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    floor,
    isnull,
    lit,
)

from reelmart.functions.measures import decade
from reelmart.plans.classes import BOX_OFFICE_CATEGORY
from reelmart.plans.inputs import read_fact, read_movies, read_raw
from reelmart.plans.staging import MOVIE_KEY, RATING_COLUMNS
from reelmart.quality.queries import data_quality_report
from reelmart.quality.report import on_scale, rounded_mean


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows."""
    return read_raw(spark, data_dir).agg(count("*").alias("total_records"))


def ratings_off_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-range raw values in each rating column, including the Metacritic score."""
    return read_raw(spark, data_dir).agg(
        *(count_if(~on_scale(r)).alias(r) for r in RATING_COLUMNS)
    )


def distinct_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and distinct ranks in the raw table."""
    return read_raw(spark, data_dir).agg(
        count("rank").alias("ranked_rows"), count_distinct("rank").alias("ranks")
    )


def surplus_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count minus the distinct ID count, or no rows if the IDs are unique."""
    duplicate_count = (count("*") - count_distinct("movie_id")).alias("surplus")
    return (
        read_movies(spark, data_dir, "movie_id")
        .agg(duplicate_count)
        .filter(col("surplus") > 0)
    )


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and unrounded mean IMDb rating."""
    rating_col = "imdb_rating"
    return read_movies(spark, data_dir, rating_col).agg(
        F.min(rating_col).alias("lowest"),
        F.max(rating_col).alias("highest"),
        avg(rating_col).alias("mean"),
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by IMDb rating, rounded down to an integer."""
    rating_bucket = floor("imdb_rating").alias("points")
    movies = read_movies(spark, data_dir, "imdb_rating")
    return movies.groupBy(rating_bucket).agg(count("*").alias("movies"))


def yearly_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean IMDb rating per year, rounded as in the data quality report."""
    movies = read_movies(spark, data_dir, "release_year", "imdb_rating")
    return movies.groupBy("release_year").agg(
        rounded_mean("imdb_rating").alias("avg_rating")
    )


def yearly_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and mean box office revenue per year, treating missing values as 0."""
    revenue_col = "box_office_millions"
    by_year = read_fact(spark, data_dir).groupBy("time_id")
    return by_year.agg(
        F.sum(revenue_col).alias("total_box_office"),
        avg(revenue_col).alias("avg_box_office"),
    )


def missing_ratings_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each rating column by release decade."""
    movies = read_movies(spark, data_dir, "release_year", *RATING_COLUMNS)
    by_decade = movies.groupBy(decade("release_year").alias("decade"))
    return by_decade.agg(
        *(count_if(isnull(rating)).alias(rating) for rating in RATING_COLUMNS)
    )


def critics_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's Metacritic score, falling back to its Rotten Tomatoes percentage."""
    score = coalesce("metacritic_score", "rotten_tomatoes_pct").alias("critics_score")
    return read_movies(spark, data_dir, *MOVIE_KEY, *RATING_COLUMNS).select(
        *MOVIE_KEY, score
    )


def audience_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's IMDb rating minus its mean critic score, on a 100-point scale."""
    imdb, rotten_tomatoes, metacritic = map(col, RATING_COLUMNS)
    rating_gap = (imdb * 10 - (rotten_tomatoes + metacritic) / 2).alias("audience_lead")
    return read_movies(spark, data_dir, *MOVIE_KEY, *RATING_COLUMNS).select(
        *MOVIE_KEY, rating_gap
    )


def chart_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned movies sorted by chart rank."""
    sort_columns = ("movie_id", *MOVIE_KEY)
    return read_movies(spark, data_dir, *sort_columns).orderBy(*sort_columns)


def takings_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per box office category, ordered from the highest category to the lowest."""
    label = BOX_OFFICE_CATEGORY("box_office_millions").alias("box_office_category")
    counts = read_fact(spark, data_dir).groupBy(label).agg(count("*").alias("movies"))
    labels = lit(list(BOX_OFFICE_CATEGORY.labels))
    return counts.orderBy(array_position(labels, col("box_office_category")))


def longest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest movies, to help detect runtimes recorded in the wrong unit."""
    movies = read_movies(spark, data_dir, *MOVIE_KEY, "runtime_mins")
    return movies.orderBy(desc_nulls_last("runtime_mins"), *MOVIE_KEY).limit(10)


def row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both staging relations have the expected row count."""
    return _get_report_section(spark, data_dir, "Row Counts")


def null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every movie has a non-null ID, title and year."""
    return _get_report_section(spark, data_dir, "NULL Checks")


def duplicate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that movie IDs are unique."""
    return _get_report_section(spark, data_dir, "Duplicates")


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that IMDb ratings and Rotten Tomatoes percentages are within their valid ranges."""
    return _get_report_section(spark, data_dir, "Range Checks")


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean IMDb rating with their expected values."""
    return _get_report_section(spark, data_dir, "Statistics")


def enrichment_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the expected number of movies have a rating category and a decade."""
    return _get_report_section(spark, data_dir, "Enrichment")


def _get_report_section(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    return data_quality_report(spark, data_dir).filter(col("category") == category)
