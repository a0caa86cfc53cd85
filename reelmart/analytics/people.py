"""Actor career statistics and director-actor collaborations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    first,
    isnull,
    lag,
    lit,
    posexplode,
    when,
)

from reelmart.functions.text import split_distinct_names
from reelmart.operators.joins import lookup_join
from reelmart.operators.reshape import explode_with_total
from reelmart.plans.classes import UNKNOWN
from reelmart.sources.scratch import checkpoint, spill


def summarize_actor_careers(movies: DataFrame) -> DataFrame:
    """Return movie and lead role counts, career span, longest gap and longest streak per actor.

    Credits are partially aggregated into counts and a set of years before the only shuffle, so
    each window partition has one row per active year, even for the most prolific actor.
    """
    year = col("release_year")
    exploded_cast = posexplode(split_distinct_names("actors_raw")).alias(
        "billing", "actor_name"
    )
    active_years = (
        movies.select(year, exploded_cast)
        .groupBy("actor_name")
        .agg(
            count("*").alias("movies"),
            count_if(col("billing") == 0).alias("leads"),
            collect_set(year).alias("years"),
        )
        .select("actor_name", "movies", "leads", explode("years").alias("release_year"))
    )
    actor_window = Window.partitionBy("actor_name").orderBy(year)
    with_gaps = active_years.withColumn("gap", year - lag(year).over(actor_window) - 1)
    streak_start = F.max(when(~col("gap").eqNullSafe(0), year)).over(actor_window)
    return (
        with_gaps.withColumn("streak", year - streak_start + 1)
        .groupBy("actor_name")
        .agg(
            F.max("movies").alias("movies"),
            F.max("leads").alias("lead_movies"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            count("*").alias("active_years"),
            coalesce(F.max("gap"), lit(0)).alias("longest_gap"),
            F.max("streak").alias("longest_streak"),
        )
    )


def aggregate_collaborations(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Rank director-actor pairs sharing at least `min_movies`, with the director's overall stats."""
    credits = movies.select(
        "imdb_rating",
        split_distinct_names("actors_raw", without=UNKNOWN).alias("actors"),
        explode(split_distinct_names("director_raw", without=UNKNOWN)).alias(
            "director_name"
        ),
    ).withColumn("actor_name", explode_with_total("actors"))
    pair_stats = credits.groupBy("director_name", "actor_name").agg(
        count("*").alias("movies"), avg("imdb_rating").alias("avg_rating")
    )
    pair_stats = checkpoint(pair_stats.filter(col("movies") >= min_movies))

    # A director may have millions of collaborators but only a few distinct shared-movie counts.
    # Rank those counts and join the ranks back to the pairs to avoid a skewed window.
    is_total_row = isnull("actor_name")
    partner_count = col("partners")
    histogram = pair_stats.groupBy("director_name", "movies").agg(
        count("actor_name").alias("partners"),
        F.max(when(is_total_row, col("avg_rating"))).alias("overall_rating"),
    )
    director_window = Window.partitionBy("director_name").orderBy(desc("movies"))
    rank_lookup = histogram.select(
        "director_name",
        "movies",
        first("movies").over(director_window).alias("director_movies"),
        first("overall_rating").over(director_window).alias("director_avg_rating"),
        (F.sum(partner_count).over(director_window) - partner_count + 1).alias(
            "partner_rank"
        ),
    )
    ranked = lookup_join(
        pair_stats.filter(~is_total_row),
        spill(rank_lookup),
        ["director_name", "movies"],
    )
    return ranked.select(*pair_stats.columns, *rank_lookup.columns[2:])
