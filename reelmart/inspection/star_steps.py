"""Inspect how list values are mapped to surrogate keys and how the star schema tables join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, lower

from reelmart.operators.dimensional import lookup_surrogate_keys, assign_surrogate_keys
from reelmart.operators.joins import lookup_join
from reelmart.operators.reshape import explode_pipe_list, union_all
from reelmart.plans.inputs import read_fact, read_movies, read_raw
from reelmart.plans.marts import ACTOR, DIRECTOR, GENRE, Attribute
from reelmart.plans.queries import dim_time
from reelmart.plans.staging import MOVIE_KEY
from reelmart.sources.scratch import checkpoint, spill


def genre_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre list into trimmed values, including empty strings."""
    movies = read_movies(spark, data_dir, "movie_id", GENRE.source)
    return explode_pipe_list(movies, ["movie_id"], GENRE.source, "piece")


def genre_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre list into genre names, dropping empty strings."""
    return GENRE.mentions(
        read_movies(spark, data_dir, "movie_id", GENRE.source), "movie_id"
    )


def genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genre names before surrogate keys are assigned."""
    return GENRE.mentions(read_movies(spark, data_dir, GENRE.source)).distinct()


def actor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each actor's surrogate key without writing the dimension table."""
    mentions = ACTOR.mentions(read_movies(spark, data_dir, ACTOR.source))
    return assign_surrogate_keys(mentions, ACTOR.key, ACTOR.name)


def folded_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct director name with the lowercase join key used for the bridge table."""
    director_names = DIRECTOR.mentions(
        read_movies(spark, data_dir, DIRECTOR.source)
    ).distinct()
    return director_names.withColumn("folded", lower(DIRECTOR.name))


def keyed_genre_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre bridge rows keyed by title and year, to distinguish movies that share an ID."""
    return _build_keyed_mentions(spark, data_dir, GENRE)


def keyed_director_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director bridge rows keyed by title and year, one per case variant of a name."""
    return _build_keyed_mentions(spark, data_dir, DIRECTOR)


def all_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the actor and director credits, keeping duplicates."""
    movies = read_movies(spark, data_dir, "movie_id", DIRECTOR.source, ACTOR.source)
    return union_all(
        role.mentions(movies, "movie_id").select(
            "movie_id", lit(role.entity).alias("role"), col(role.name).alias("name")
        )
        for role in (ACTOR, DIRECTOR)
    )


def facts_with_year_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fact row has a match in the stored time dimension."""
    facts = read_fact(spark, data_dir).select("movie_title", "time_id")
    joined = lookup_join(facts, dim_time(spark, data_dir), ["time_id"], "left")
    return joined.select(*facts.columns, isnotnull("year").alias("year_known"))


def takings_with_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each movie's box office revenue to its decade, era and century in the time dimension."""
    facts = read_fact(spark, data_dir).select(
        "movie_title", "time_id", "box_office_millions"
    )
    joined = lookup_join(facts, dim_time(spark, data_dir), ["time_id"])
    return joined.select(*facts.columns, "decade", "era", "century")


def entries_without_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose rank is null or matches no movie ID, to explain gaps in the IDs."""
    movie_ids = spill(read_movies(spark, data_dir, "movie_id").distinct().toDF("rank"))
    raw_df = read_raw(spark, data_dir).select("rank", "title", "year")
    return lookup_join(raw_df, movie_ids, ["rank"], "left_anti")


def _build_keyed_mentions(
    spark: SparkSession, data_dir: str, attribute: Attribute
) -> DataFrame:
    movies = checkpoint(read_movies(spark, data_dir, *MOVIE_KEY, attribute.source))
    mentions = attribute.mentions(movies, *MOVIE_KEY)
    key_col, name_col = attribute.key, attribute.name
    dimension = spill(assign_surrogate_keys(mentions, key_col, name_col))
    keyed_mentions = lookup_surrogate_keys(
        mentions, dimension, key_col, name_col, attribute.bridge_ignores_case
    )
    return keyed_mentions.select(*MOVIE_KEY, name_col, key_col)
