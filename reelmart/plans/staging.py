"""Transform raw chart records into movies: clean, deduplicate, fill defaults and categorize.

A movie's natural key is its cleaned title and year. Its `movie_id` is its best chart rank, which
is not guaranteed to be unique.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from reelmart.functions.clock import timestamp_literal
from reelmart.functions.measures import all_non_null, decade
from reelmart.functions.text import blank_to_null, normalize_title
from reelmart.operators.ranking import keep_best
from reelmart.operators.sieve import keep_best_sieved
from reelmart.plans import classes

MOVIE_KEY = ("movie_title", "release_year")
RATING_COLUMNS = ("imdb_rating", "rotten_tomatoes_pct", "metacritic_score")
AMOUNT_COLUMNS = ("runtime_mins", "oscars_won", "box_office_millions")
# Maps each cleaned list column to its raw source column.
LIST_COLUMNS = {
    "genres_raw": "genres",
    "director_raw": "director",
    "actors_raw": "main_actors",
    "country_raw": "country",
    "language_raw": "language",
}
MOVIE_VALUE_COLUMNS = ("movie_id", *RATING_COLUMNS, *AMOUNT_COLUMNS, *LIST_COLUMNS)
MOVIE_COLUMNS = (
    "movie_id",
    *MOVIE_KEY,
    *RATING_COLUMNS,
    *AMOUNT_COLUMNS,
    *LIST_COLUMNS,
)
# Deduplication keeps each movie's first record, ordered by these columns ascending, nulls last.
DEDUP_ORDER_COLUMNS = (*MOVIE_VALUE_COLUMNS, "loaded_at")
# Maps each category column to its source column and classifier.
CLASSIFIERS = {
    "rating_category": ("imdb_rating", classes.RATING_CATEGORY),
    "box_office_category": ("box_office_millions", classes.BOX_OFFICE_CATEGORY),
    "oscar_category": ("oscars_won", classes.OSCAR_CATEGORY),
    "decade": ("release_year", decade),
    "era": ("release_year", classes.RELEASE_ERA),
    "runtime_category": ("runtime_mins", classes.RUNTIME_CATEGORY),
}


def has_required_keys() -> Column:
    """Return a predicate matching raw rows with a non-null rank, title and year."""
    return all_non_null("rank", "title", "year")


def normalize_raw_rows(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project raw rows onto the movie schema, followed by `passthrough_cols`."""
    return raw.select(
        col("rank").alias("movie_id"),
        normalize_title("title").alias("movie_title"),
        col("year").alias("release_year"),
        *RATING_COLUMNS,
        *AMOUNT_COLUMNS,
        *(blank_to_null(source).alias(name) for name, source in LIST_COLUMNS.items()),
        *passthrough_cols,
    )


def deduplicate_movies(
    raw: DataFrame, *columns: str, within: Sequence[str] = (), sieved: bool = False
) -> DataFrame:
    """Return `columns` from each movie's best-ranked record, per group of the `within` columns.

    Tie-breaking stops at the last requested sort column. Later ones cannot change the result, so
    they are neither read nor shuffled. `sieved` returns the same rows but avoids most of the
    shuffle at the cost of two extra scans, which suits callers that persist the result.
    """
    last_sort_idx = max(
        (
            DEDUP_ORDER_COLUMNS.index(name)
            for name in columns
            if name in DEDUP_ORDER_COLUMNS
        ),
        default=0,
    )
    order_by = [
        asc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS[: last_sort_idx + 1]
    ]
    normalized_df = normalize_raw_rows(
        raw.filter(has_required_keys()), "loaded_at", *within
    )
    dedup_fn = keep_best_sieved if sieved else keep_best
    return dedup_fn(normalized_df, [*within, *MOVIE_KEY], order_by).select(
        *within, *columns
    )


def clean_movies(
    raw: DataFrame, run_time: datetime | None = None, sieved: bool = False
) -> DataFrame:
    """Build `stg_movies_cleaned`: the full best-ranked record for each movie."""
    movies = deduplicate_movies(raw, *MOVIE_COLUMNS, "loaded_at", sieved=sieved)
    return movies.withColumn("dbt_updated_at", timestamp_literal(run_time))


def fill_missing_amounts(movies: DataFrame) -> DataFrame:
    """Fill null runtime, Oscar and box office values with 0. Null ratings are left as is."""
    amount_cols = (name for name in AMOUNT_COLUMNS if name in movies.columns)
    return movies.withColumns({name: coalesce(name, lit(0)) for name in amount_cols})


def classify_movies(movies: DataFrame) -> DataFrame:
    """Fill null amounts and add each category column whose source column is present."""
    category_exprs = {
        name: classifier(source)
        for name, (source, classifier) in CLASSIFIERS.items()
        if source in movies.columns
    }
    return fill_missing_amounts(movies).withColumns(category_exprs)


def enrich_movies(cleaned_df: DataFrame) -> DataFrame:
    """`stg_movies_enriched`: the cleaned movies with defaults filled in and classes added."""
    unknown = lit(classes.UNKNOWN)
    return classify_movies(cleaned_df).select(
        "movie_id",
        *MOVIE_KEY,
        coalesce("director_raw", unknown).alias("director"),
        coalesce("country_raw", unknown).alias("country"),
        coalesce("language_raw", unknown).alias("language"),
        "genres_raw",
        "actors_raw",
        col("country_raw").alias("country_list"),
        col("language_raw").alias("language_list"),
        "runtime_mins",
        "oscars_won",
        *RATING_COLUMNS,
        "box_office_millions",
        *CLASSIFIERS,
        "loaded_at",
        "dbt_updated_at",
    )
