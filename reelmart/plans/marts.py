"""The star schema: seven dimensions, five bridge tables and one fact table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.functions.clock import timestamp_literal
from reelmart.functions.measures import count_non_null, decade, to_flag, safe_divide
from reelmart.operators.dimensional import lookup_surrogate_keys, assign_surrogate_keys
from reelmart.operators.numbering import number_within
from reelmart.operators.reshape import explode_lists, explode_names
from reelmart.plans import classes
from reelmart.plans.staging import MOVIE_KEY, RATING_COLUMNS, fill_missing_amounts
from reelmart.sources.scratch import spill

POINTS_PER_KNOWN_VALUE = 20


@dataclass(frozen=True)
class Attribute:
    """A multi-valued movie attribute, modeled as a lookup dimension and a bridge table."""

    entity: str
    dimension: str
    source: str
    bridge_ignores_case: bool = False

    @property
    def key(self) -> str:
        return f"{self.entity}_id"

    @property
    def name(self) -> str:
        return f"{self.entity}_name"

    @property
    def bridge(self) -> str:
        return f"bridge_movie_{self.entity}"

    def mentions(self, movies: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Explode the source list into one row per name occurrence, keeping `passthrough_cols`."""
        return explode_names(movies, passthrough_cols, self.source, self.name)


GENRE = Attribute("genre", "dim_genres", "genres_raw")
ACTOR = Attribute("actor", "dim_actors", "actors_raw")
DIRECTOR = Attribute(
    "director", "dim_directors", "director_raw", bridge_ignores_case=True
)
COUNTRY = Attribute("country", "dim_countries", "country_raw")
LANGUAGE = Attribute("language", "dim_languages", "language_raw")
ATTRIBUTES = (GENRE, ACTOR, DIRECTOR, COUNTRY, LANGUAGE)
DIMENSION_LISTS = {attribute.dimension: attribute.source for attribute in ATTRIBUTES}

MART_TABLES = (
    "dim_movies",
    "dim_time",
    *(attribute.dimension for attribute in ATTRIBUTES),
    *(attribute.bridge for attribute in ATTRIBUTES),
    "fact_movie_performance",
)
# Sort columns for each table's files. Sorting lets lookups skip row groups.
ROW_ORDER = {
    "dim_movies": ("movie_id",),
    "dim_time": ("year",),
    **{attribute.dimension: (attribute.name,) for attribute in ATTRIBUTES},
    **{attribute.bridge: ("movie_id", attribute.key) for attribute in ATTRIBUTES},
    "fact_movie_performance": ("movie_id",),
}


def movie_dimension(enriched: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build `dim_movies`. The `primary_` columns hold the full list, not just its first element."""
    return enriched.select(
        "movie_id",
        *MOVIE_KEY,
        "decade",
        "era",
        "imdb_rating",
        "rating_category",
        "rotten_tomatoes_pct",
        "metacritic_score",
        "runtime_mins",
        "runtime_category",
        "oscars_won",
        "oscar_category",
        "box_office_millions",
        "box_office_category",
        *(
            col(name).alias(f"primary_{name}")
            for name in ("director", "country", "language")
        ),
        "genres_raw",
        "actors_raw",
        "country_list",
        "language_list",
        "loaded_at",
        "dbt_updated_at",
        timestamp_literal(run_time).alias("dim_created_at"),
    )


def time_dimension(movies: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build `dim_time` from the distinct release years. Gaps between years are not filled."""
    year = col("release_year")
    years_df = movies.select(year).distinct()
    return years_df.select(
        year.alias("time_id"),
        year.alias("year"),
        decade(year).alias("decade"),
        classes.FILM_ERA(year).alias("era"),
        classes.CENTURY(year).alias("century"),
        classes.DECADE_LABEL(year).alias("decade_label"),
        timestamp_literal(run_time).alias("dim_created_at"),
    )


def build_lookup_dimension(
    movies: DataFrame, attribute: Attribute, run_time: datetime | None = None
) -> DataFrame:
    """Return the attribute's distinct names with surrogate keys 1 to N in code point order.

    A new name shifts all later keys, so a dimension is always rebuilt with its bridge table.
    """
    dimension_df = assign_surrogate_keys(
        attribute.mentions(movies), attribute.key, attribute.name
    )
    return dimension_df.withColumn("dim_created_at", timestamp_literal(run_time))


def build_lookup_dimensions(
    movies: DataFrame, run_time: datetime | None = None
) -> dict[Attribute, DataFrame]:
    """Apply `build_lookup_dimension` logic to all five attributes, sharing one key assignment."""
    names_df = explode_lists(
        movies, [], DIMENSION_LISTS, "dimension", "name"
    ).distinct()
    keyed_df = number_within(names_df, "dimension", ["name"], "key")
    return {
        attribute: keyed_df.filter(col("dimension") == attribute.dimension).select(
            col("key").alias(attribute.key),
            col("name").alias(attribute.name),
            timestamp_literal(run_time).alias("dim_created_at"),
        )
        for attribute in ATTRIBUTES
    }


def bridge(
    movies: DataFrame,
    dimension_df: DataFrame,
    attribute: Attribute,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build a bridge table: one row per name occurrence, keyed from the stored `dimension_df`."""
    exploded_df = attribute.mentions(movies, "movie_id")
    bridge_df = lookup_surrogate_keys(
        exploded_df,
        dimension_df,
        attribute.key,
        attribute.name,
        attribute.bridge_ignores_case,
    )
    created_at = timestamp_literal(run_time).alias("bridge_created_at")
    return bridge_df.select("movie_id", attribute.key, attribute.name, created_at)


def build_unkeyed_bridge(movies: DataFrame, attribute: Attribute) -> DataFrame:
    """Return the bridge rows as (movie_id, name), skipping surrogate key assignment."""
    exploded_df = attribute.mentions(movies, "movie_id")
    if not attribute.bridge_ignores_case:
        return exploded_df
    names_df = exploded_df.select(attribute.name).distinct()
    dimension_df = spill(names_df.withColumn(attribute.key, col(attribute.name)))
    bridge_df = lookup_surrogate_keys(
        exploded_df, dimension_df, attribute.key, attribute.name, ignore_case=True
    )
    return bridge_df.select(*exploded_df.columns)


def compute_performance_measures(
    movies: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols`, then the fact keys and measures, for cleaned or enriched movies.

    Null amounts are filled with 0, so only null ratings lower `data_quality_score`.
    """
    imdb, rotten_tomatoes, metacritic = map(col, RATING_COLUMNS)
    box_office = col("box_office_millions")
    non_null_count = count_non_null(*RATING_COLUMNS, box_office, "runtime_mins")
    return fill_missing_amounts(movies).select(
        *passthrough_cols,
        "movie_id",
        col("release_year").alias("time_id"),
        "movie_title",
        *RATING_COLUMNS,
        ((imdb * 10 + rotten_tomatoes + metacritic) / 3).alias("avg_rating_normalized"),
        box_office,
        "oscars_won",
        "runtime_mins",
        safe_divide(box_office, "runtime_mins").alias("revenue_per_minute"),
        safe_divide(box_office, "oscars_won").alias("box_office_per_oscar"),
        count_non_null(*RATING_COLUMNS).alias("rating_sources_count"),
        to_flag(imdb >= classes.MASTERPIECE_RATING).alias("is_masterpiece"),
        to_flag(box_office >= classes.BLOCKBUSTER_MILLIONS).alias("is_blockbuster"),
        to_flag(col("oscars_won") > 0).alias("has_oscars"),
        (non_null_count * POINTS_PER_KNOWN_VALUE).alias("data_quality_score"),
    )


def performance_fact(movies: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build `fact_movie_performance`. `time_id` is the release year, so no key lookup is needed."""
    return compute_performance_measures(movies).withColumn(
        "fact_created_at", timestamp_literal(run_time)
    )
