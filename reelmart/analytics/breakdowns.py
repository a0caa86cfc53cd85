"""Fact table aggregations by movie category and across the many-to-many bridge tables.

`movie_id` is not unique, so the fact table is pre-aggregated per id before it is joined to a
bridge table. This avoids a fan-out between all movies and all bridge rows with the same id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lower,
    size,
    struct,
    try_divide,
)

from reelmart.operators.joins import lookup_join
from reelmart.plans.classes import FILM_ERA

FLAG_COUNT_ALIASES = {
    "is_masterpiece": "masterpieces",
    "is_blockbuster": "blockbusters",
    "has_oscars": "oscar_winners",
}
CATEGORY_COLUMNS = (
    "era",
    "rating_category",
    "box_office_category",
    "oscar_category",
    "runtime_category",
)


def aggregate_by_genre(fact: DataFrame, genre_bridge: DataFrame) -> DataFrame:
    """Aggregate ratings, box office and flag counts per `genre_name`.

    `total_box_office` counts a movie in full in each of its genres; `allocated_box_office` splits
    its revenue evenly across them, so the column is additive.
    """
    flag_counts = (F.sum(flag).alias(name) for flag, name in FLAG_COUNT_ALIASES.items())
    per_id = fact.groupBy("movie_id").agg(
        *_partial_aggregates("imdb_rating"), *flag_counts
    )
    with_genres = per_id.join(
        _collect_names_per_id(genre_bridge, "genre_name", "genres"), "movie_id"
    )
    by_genre = with_genres.withColumn("genre_name", explode("genres")).groupBy(
        "genre_name"
    )
    return by_genre.agg(
        _sum_column("movies"),
        _mean_rating().alias("avg_rating"),
        _sum_column("total_box_office"),
        F.sum(col("total_box_office") / size("genres")).alias("allocated_box_office"),
        *map(_sum_column, FLAG_COUNT_ALIASES.values()),
    )


def aggregate_by_genre_country_and_era(
    fact: DataFrame, genre_bridge: DataFrame, country_bridge: DataFrame
) -> DataFrame:
    """Aggregate movie count, box office, rating and quality score per genre, country and era."""
    per_id = fact.groupBy("movie_id", FILM_ERA("time_id").alias("era")).agg(
        *_partial_aggregates("imdb_rating"),
        F.sum("data_quality_score").alias("quality_sum"),
    )
    exploded = (
        per_id.join(
            _collect_names_per_id(genre_bridge, "genre_name", "genres"), "movie_id"
        )
        .join(
            _collect_names_per_id(country_bridge, "country_name", "countries"),
            "movie_id",
        )
        .withColumn("genre_name", explode("genres"))
        .withColumn("country_name", explode("countries"))
    )
    return exploded.groupBy("genre_name", "country_name", "era").agg(
        _sum_column("movies"),
        _sum_column("total_box_office"),
        _mean_rating().alias("avg_rating"),
        (F.sum("quality_sum") / F.sum("movies")).alias("avg_quality_score"),
    )


def aggregate_by_director(fact: DataFrame, director_bridge: DataFrame) -> DataFrame:
    """Return career span, totals and top-grossing movie per `director_name`.

    The director bridge is case-insensitive, so names that differ only in case get the same metrics.
    """
    top_movie_sort_key = struct(
        (-col("box_office_millions")).alias("shortfall"), "movie_title"
    )
    per_id = fact.groupBy("movie_id").agg(
        *_partial_aggregates("avg_rating_normalized"),
        F.sum("oscars_won").alias("total_oscars"),
        F.min("time_id").alias("first_year"),
        F.max("time_id").alias("last_year"),
        F.min(top_movie_sort_key).alias("success"),
    )
    normalized_name = lower("director_name").alias("person")
    credits = director_bridge.select("movie_id", normalized_name).distinct()
    career_stats = (
        lookup_join(credits, per_id, ["movie_id"], keys_from=director_bridge)
        .groupBy("person")
        .agg(
            _sum_column("movies"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            _mean_rating().alias("avg_score"),
            _sum_column("total_box_office"),
            _sum_column("total_oscars"),
            F.min("success")["movie_title"].alias("top_movie"),
        )
    )
    name_variants = (
        director_bridge.select("director_name").distinct().select("*", normalized_name)
    )
    return name_variants.join(career_stats, "person").drop("person")


def compute_category_subtotals(enriched: DataFrame) -> DataFrame:
    """Compute subtotals for every subset of the five categories, with "All" in rolled-up columns.

    The cube expands each input row 32 times, so movies are first aggregated at the finest grain.
    """
    pre_aggregated = enriched.groupBy(*CATEGORY_COLUMNS).agg(
        *_partial_aggregates("imdb_rating"), F.sum("oscars_won").alias("total_oscars")
    )
    totals = pre_aggregated.cube(*CATEGORY_COLUMNS).agg(
        *map(_sum_column, ("movies", "total_box_office", "total_oscars")),
        _mean_rating().alias("avg_rating"),
    )
    return totals.fillna("All", list(CATEGORY_COLUMNS))


def _collect_names_per_id(bridge: DataFrame, name: str, output_col: str) -> DataFrame:
    """Collect distinct names per id. Only for low-cardinality genres and countries."""
    return bridge.groupBy("movie_id").agg(collect_set(name).alias(output_col))


def _partial_aggregates(rating_col: str) -> list[Column]:
    return [
        count("*").alias("movies"),
        F.sum("box_office_millions").alias("total_box_office"),
        F.sum(rating_col).alias("rating_sum"),
        count(rating_col).alias("rated"),
    ]


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _mean_rating() -> Column:
    return try_divide(F.sum("rating_sum"), F.sum("rated"))
