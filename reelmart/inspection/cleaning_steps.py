"""Inspect the cleaning steps and the data quality issues in the raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    least,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)

from reelmart.functions.text import (
    DUPLICATE_MARKER_PATTERN,
    split_names,
    normalize_title,
)
from reelmart.plans.classes import UNKNOWN
from reelmart.plans.inputs import read_movies, read_raw
from reelmart.plans.queries import stg_movies_cleaned, stg_movies_enriched
from reelmart.plans.staging import (
    AMOUNT_COLUMNS,
    LIST_COLUMNS,
    MOVIE_KEY,
    fill_missing_amounts,
    has_required_keys,
    normalize_raw_rows,
)
from reelmart.quality.report import RATING_RANGES, on_scale


def rows_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a rank, a title and a year."""
    return read_raw(spark, data_dir).filter(has_required_keys())


def first_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped raw rows by their first missing key column."""
    first_missing_key = (
        when(isnull("rank"), "rank").when(isnull("title"), "title").otherwise("year")
    )
    dropped_rows = read_raw(spark, data_dir).filter(~has_required_keys())
    return dropped_rows.groupBy(first_missing_key.alias("missing_key")).agg(
        count("*").alias("raw_rows")
    )


def renamed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with staging column names, before any are dropped."""
    return normalize_raw_rows(read_raw(spark, data_dir))


def normalized_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw title with the normalized title used for deduplication."""
    normalized_title = normalize_title("title").alias("movie_title")
    return read_raw(spark, data_dir).select("rank", "title", normalized_title)


def padded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw titles with leading or trailing spaces."""
    titles = read_raw(spark, data_dir).select(
        "rank", "title", trim("title").alias("trimmed")
    )
    return titles.filter(col("title") != col("trimmed"))


def marked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw titles that are marked as duplicates in the source data."""
    unmarked_title = regexp_replace("title", DUPLICATE_MARKER_PATTERN, "").alias(
        "unmarked"
    )
    marked_rows = read_raw(spark, data_dir).filter(
        col("title").rlike(DUPLICATE_MARKER_PATTERN)
    )
    return marked_rows.select("rank", "title", unmarked_title)


def cleaned_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five list columns of each raw row, trimmed and with blanks set to null."""
    return normalize_raw_rows(read_raw(spark, data_dir)).select(
        "movie_id", *LIST_COLUMNS
    )


def split_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw cast list with the actor names parsed from it."""
    actors = split_names("main_actors").alias("actors")
    return read_raw(spark, data_dir).select("rank", "main_actors", actors)


def implausible_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass cleaning despite an out-of-range rating or negative amount."""
    is_out_of_range = ~least(*map(on_scale, RATING_RANGES)) | (
        least(*AMOUNT_COLUMNS) < 0
    )
    return read_raw(spark, data_dir).filter(has_required_keys() & is_out_of_range)


def kept_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank retained as each movie's ID after deduplication."""
    return read_movies(spark, data_dir, *MOVIE_KEY, "movie_id")


def filled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's director, country and language, with a placeholder for missing values."""
    enriched = stg_movies_enriched(spark, data_dir)
    return enriched.select(*MOVIE_KEY, "director", "country", "language")


def known_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's directors, or null if the source value is missing or the placeholder."""
    director = nullif("director_raw", lit(UNKNOWN)).alias("director")
    return read_movies(spark, data_dir, *MOVIE_KEY, "director_raw").select(
        *MOVIE_KEY, director
    )


def filled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's runtime, Oscar count and box office revenue, with nulls filled with 0."""
    return fill_missing_amounts(
        read_movies(spark, data_dir, *MOVIE_KEY, *AMOUNT_COLUMNS)
    )


def audit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load and cleaning timestamps of each deduplicated movie record."""
    return stg_movies_cleaned(spark, data_dir).select(
        *MOVIE_KEY, "loaded_at", "dbt_updated_at"
    )
