"""Language shares by film era and co-productions between countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    try_divide,
)

from reelmart.functions.text import split_distinct_names
from reelmart.operators.reshape import explode_with_total
from reelmart.plans.classes import FILM_ERA
from reelmart.plans.staging import fill_missing_amounts
from reelmart.sources.scratch import checkpoint

ERA_SHARE_COLUMNS = {
    "classic_share": "Classic Era",
    "new_hollywood_share": "New Hollywood Era",
    "blockbuster_share": "Blockbuster Era",
    "modern_share": "Modern Era",
}


def compute_language_shares(movies: DataFrame) -> DataFrame:
    """Return each language's movie count and its share of all movies in each film era."""
    movie_languages = movies.select(
        FILM_ERA("release_year").alias("era"),
        explode_with_total(split_distinct_names("language_raw")).alias("language_name"),
    )
    era_counts = (
        count_if(col("era") == era).alias(name)
        for name, era in ERA_SHARE_COLUMNS.items()
    )
    counts = checkpoint(
        movie_languages.groupBy("language_name").agg(
            count("*").alias("movies"), *era_counts
        )
    )
    era_totals = counts.filter(isnull("language_name")).first() or dict.fromkeys(
        ERA_SHARE_COLUMNS, 0
    )
    shares = {
        name: try_divide(name, lit(era_totals[name])) for name in ERA_SHARE_COLUMNS
    }
    return counts.filter(isnotnull("language_name")).withColumns(shares)


def aggregate_coproductions(movies: DataFrame) -> DataFrame:
    """Return movie count, first year, box office and Jaccard overlap per co-producing country pair.

    Pairs are generated within each movie's country list. Self-pairs provide each country's total
    movie count.
    """
    countries = col("countries")
    countries_from_position = F.slice(countries, col("place") + 1, size(countries))
    pairs = (
        fill_missing_amounts(movies)
        .withColumn("countries", sort_array(split_distinct_names("country_raw")))
        .select("*", posexplode_outer(countries).alias("place", "country_a"))
        .withColumn("country_b", explode(countries_from_position))
    )
    totals = checkpoint(
        pairs.groupBy("country_a", "country_b").agg(
            count("*").alias("movies"),
            F.min("release_year").alias("first_year"),
            F.sum("box_office_millions").alias("total_box_office"),
        )
    )
    country_counts = totals.filter(col("country_a") == col("country_b")).select(
        "country_a", "movies"
    )
    union_size = col("movies_a") + col("movies_b") - col("movies")
    return (
        totals.filter(col("country_a") != col("country_b"))
        .join(country_counts.toDF("country_a", "movies_a"), "country_a")
        .join(country_counts.toDF("country_b", "movies_b"), "country_b")
        .select(*totals.columns, (col("movies") / union_size).alias("overlap"))
    )
