"""Entry points for the warehouse's relations and jobs, run on the input tables in `data_dir`.

Those that write tables use a new warehouse in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.clock import in_utc
from reelmart.ingest.loading import RAW_TABLE
from reelmart.plans import layers, marts, publishing, staging
from reelmart.plans.inputs import FACT_INPUT_COLUMNS, read_movies, read_raw, read_years
from reelmart.plans.refresh import DailyRefresh
from reelmart.sources.scratch import checkpoint
from reelmart.sources.tables import create_literal_df, read_table
from reelmart.sources.warehouse import Warehouse, create_temp_warehouse


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the landing lines and return row and failed test counts per relation."""
    job = DailyRefresh(
        lambda: read_table(spark, data_dir, "landing_lines"),
        create_temp_warehouse(spark),
    )
    job.run()
    return job.summary()


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three staging views and reconcile their row counts with the raw table."""
    raw = read_raw(spark, data_dir)
    views = layers.publish_views(
        layers.build_staging_relations(staging.clean_movies(raw))
    )
    return layers.staging_balance(raw, views)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the thirteen mart tables and return their row and distinct key counts."""
    run_time = in_utc()
    cleaned_df = staging.clean_movies(read_raw(spark, data_dir), run_time)
    return layers.count_keys(
        layers.store_marts(cleaned_df, create_temp_warehouse(spark), run_time)
    )


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    target: str = "reelmart",
) -> DataFrame:
    """Write and register the raw table and marts, then describe the target from a new session."""
    warehouse = Warehouse(spark, location) if location else create_temp_warehouse(spark)
    raw = warehouse.replace(RAW_TABLE, read_raw(spark, data_dir))
    run_time = in_utc()
    layers.store_marts(staging.clean_movies(raw, run_time), warehouse, run_time)
    publishing.publish(warehouse, target)
    catalog_df = publishing.describe_target(spark.newSession(), target)
    return create_literal_df(
        spark, (row.asDict() for row in catalog_df.collect()), catalog_df.schema
    )


def stg_movies_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-ranked record for each movie, with title and list columns cleaned."""
    return staging.clean_movies(read_raw(spark, data_dir))


def stg_movies_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned movies with default values and category columns."""
    return staging.enrich_movies(stg_movies_cleaned(spark, data_dir))


def dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie dimension."""
    run_time = in_utc()
    enriched_df = staging.enrich_movies(
        staging.clean_movies(read_raw(spark, data_dir), run_time)
    )
    return _store_mart(
        spark, "dim_movies", marts.movie_dimension(enriched_df, run_time)
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension, at year grain."""
    return _store_mart(
        spark, "dim_time", marts.time_dimension(read_years(spark, data_dir))
    )


def fact_movie_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: ratings, box office, ratios, flags and completeness per movie."""
    fact_df = marts.performance_fact(read_movies(spark, data_dir, *FACT_INPUT_COLUMNS))
    return _store_mart(spark, "fact_movie_performance", fact_df)


def dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre dimension."""
    return _store_dimension(spark, data_dir, marts.GENRE)


def dim_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the actor dimension."""
    return _store_dimension(spark, data_dir, marts.ACTOR)


def dim_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the director dimension."""
    return _store_dimension(spark, data_dir, marts.DIRECTOR)


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country dimension."""
    return _store_dimension(spark, data_dir, marts.COUNTRY)


def dim_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the language dimension."""
    return _store_dimension(spark, data_dir, marts.LANGUAGE)


def bridge_movie_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie-genre bridge table."""
    return _store_bridge(spark, data_dir, marts.GENRE)


def bridge_movie_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie-actor bridge table."""
    return _store_bridge(spark, data_dir, marts.ACTOR)


def bridge_movie_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie-director bridge table, which links every case variant of a name."""
    return _store_bridge(spark, data_dir, marts.DIRECTOR)


def bridge_movie_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie-country bridge table."""
    return _store_bridge(spark, data_dir, marts.COUNTRY)


def bridge_movie_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie-language bridge table."""
    return _store_bridge(spark, data_dir, marts.LANGUAGE)


def _store_mart(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    return layers.store_mart(create_temp_warehouse(spark), name, rows)


def _store_dimension(
    spark: SparkSession, data_dir: str, attribute: marts.Attribute
) -> DataFrame:
    dimension_df = marts.build_lookup_dimension(
        read_movies(spark, data_dir, attribute.source), attribute
    )
    return _store_mart(spark, attribute.dimension, dimension_df)


def _store_bridge(
    spark: SparkSession, data_dir: str, attribute: marts.Attribute
) -> DataFrame:
    movies = checkpoint(read_movies(spark, data_dir, "movie_id", attribute.source))
    tables = layers.store_attribute(
        movies, attribute, create_temp_warehouse(spark), in_utc()
    )
    return tables[attribute.bridge]
