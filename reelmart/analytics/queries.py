"""Report queries, each computed directly from the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import (
    box_office,
    breakdowns,
    export,
    genre_sets,
    origins,
    people,
    ratings,
    sketches,
    stored,
)
from reelmart.operators.numbering import number_rows
from reelmart.plans import layers, staging
from reelmart.plans.inputs import FACT_INPUT_COLUMNS, read_fact, read_movies, read_raw
from reelmart.plans.marts import (
    ACTOR,
    COUNTRY,
    DIRECTOR,
    GENRE,
    Attribute,
    compute_performance_measures,
)
from reelmart.sources.scratch import checkpoint
from reelmart.sources.warehouse import create_temp_warehouse


def box_office_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total box office, average rating and total Oscars per decade."""
    return box_office.aggregate_box_office_by_decade(read_fact(spark, data_dir))


def top_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-grossing movies.

    The fact table has the same ids and titles as the movie dimension, so it is used for both.
    """
    columns = ("movie_id", "movie_title", *box_office.TOP_GROSSING_MEASURES)
    fact = checkpoint(
        staging.fill_missing_amounts(read_movies(spark, data_dir, *columns))
    )
    return box_office.get_top_grossing_movies(fact, fact)


def yearly_box_office_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly total and median box office, with prior-year, five-year and running totals."""
    return box_office.compute_yearly_trend(read_fact(spark, data_dir))


def genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings, box office and flag counts per genre."""
    movies = read_movies(spark, data_dir, *FACT_INPUT_COLUMNS, GENRE.source)
    totals = breakdowns.aggregate_by_genre(
        compute_performance_measures(movies), GENRE.mentions(movies, "movie_id")
    )
    return _add_surrogate_keys(totals, GENRE)


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie count, average rating, box office and top-grossing movie per director."""
    movies = checkpoint(
        read_movies(spark, data_dir, *FACT_INPUT_COLUMNS, DIRECTOR.source)
    )
    credits = DIRECTOR.mentions(movies, "movie_id")
    return _add_surrogate_keys(
        breakdowns.aggregate_by_director(compute_performance_measures(movies), credits),
        DIRECTOR,
    )


def genre_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by genre, country and film era."""
    movies = read_movies(
        spark, data_dir, *FACT_INPUT_COLUMNS, GENRE.source, COUNTRY.source
    )
    bridges = (attribute.mentions(movies, "movie_id") for attribute in (GENRE, COUNTRY))
    return breakdowns.aggregate_by_genre_country_and_era(
        compute_performance_measures(movies), *bridges
    )


def category_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by era, rating, box office, Oscar and runtime category, with all subtotals."""
    movies = read_movies(spark, data_dir, *FACT_INPUT_COLUMNS)
    return breakdowns.compute_category_subtotals(staging.classify_movies(movies))


def movie_nested_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested record per movie and read the export back."""
    records = export.nested_movies(
        checkpoint(read_movies(spark, data_dir, *staging.MOVIE_COLUMNS))
    )
    return create_temp_warehouse(spark).write_folder("movie_nested_export", records)


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie and lead role counts, career span, longest gap and longest streak per actor."""
    movies = read_movies(spark, data_dir, "release_year", ACTOR.source)
    return _add_surrogate_keys(people.summarize_actor_careers(movies), ACTOR)


def director_actor_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-actor pairs with at least two movies in common."""
    columns = ("imdb_rating", DIRECTOR.source, ACTOR.source)
    return people.aggregate_collaborations(read_movies(spark, data_dir, *columns))


def top_movies_per_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-rated movies per genre and decade."""
    columns = ("movie_id", *staging.MOVIE_KEY, "imdb_rating", GENRE.source)
    return ratings.get_top_rated_per_genre_and_decade(
        read_movies(spark, data_dir, *columns)
    )


def rating_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between the three rating sources per decade."""
    return ratings.compare_rating_sources(
        read_movies(spark, data_dir, "release_year", *staging.RATING_COLUMNS)
    )


def language_share_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's share of movies in each of the four film eras."""
    return origins.compute_language_shares(
        read_movies(spark, data_dir, "release_year", "language_raw")
    )


def country_coproductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate co-production counts and box office per country pair."""
    columns = ("release_year", "box_office_millions", COUNTRY.source)
    return origins.aggregate_coproductions(read_movies(spark, data_dir, *columns))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre combinations with at least 0.5% support, along with their lift."""
    return genre_sets.find_frequent_genre_sets(
        read_movies(spark, data_dir, GENRE.source)
    )


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct actor and director counts per year, per decade and overall."""
    columns = ("release_year", DIRECTOR.source, ACTOR.source)
    return sketches.estimate_distinct_people(read_movies(spark, data_dir, *columns))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box office, runtime and rating quantiles per decade."""
    columns = ("release_year", *sketches.QUANTILE_MEASURES)
    return sketches.estimate_measure_quantiles(read_movies(spark, data_dir, *columns))


def approx_frequent_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the raw credits, such as placeholders and studio pseudonyms."""
    return sketches.estimate_frequent_people(read_raw(spark, data_dir))


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and 13 reports built solely from it; return their control totals."""
    warehouse = create_temp_warehouse(spark)
    layers.store_marts(
        staging.clean_movies(read_raw(spark, data_dir), sieved=True), warehouse
    )
    return stored.compute_control_totals(stored.write_reports(warehouse))


def _add_surrogate_keys(report: DataFrame, attribute: Attribute) -> DataFrame:
    """Derive surrogate keys from row numbers, avoiding a join to the dimension.

    The keys match because the report has one row per dimension member.
    """
    return number_rows(report, [attribute.name], attribute.key)
