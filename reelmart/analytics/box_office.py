"""Box office trends and top-grossing movies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, broadcast, col, desc

from reelmart.functions.measures import decade
from reelmart.operators.quantiles import exact_median
from reelmart.operators.ranking import top_k_per_group
from reelmart.sources.scratch import checkpoint
from reelmart.sources.tables import create_literal_df

TOP_GROSSING_MEASURES = ("box_office_millions", "imdb_rating", "oscars_won")


def aggregate_box_office_by_decade(fact: DataFrame) -> DataFrame:
    """Return total box office, average rating and total Oscars per decade, sorted by decade.

    `time_id` is the year, so the decade is derived from it without a join to `dim_time`.
    """
    by_decade = fact.groupBy(decade("time_id").alias("decade"))
    return by_decade.agg(
        F.sum("box_office_millions").alias("total_box_office"),
        avg("imdb_rating").alias("avg_rating"),
        F.sum("oscars_won").alias("total_oscars"),
    ).orderBy("decade")


def get_top_grossing_movies(
    fact: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` rows by box office from the fact table joined to the movie dimension.

    Duplicate `movie_id` keys fan out in the join, so both sides are first pruned to the rows that
    can appear in the result: `k` fact rows, and `k` titles for each of their ids.
    """
    primary_order = [desc("box_office_millions"), "movie_id"]
    tiebreakers = [asc_nulls_last("imdb_rating"), "oscars_won"]
    top_facts = (
        fact.select("movie_id", *TOP_GROSSING_MEASURES)
        .orderBy(*primary_order, *tiebreakers)
        .limit(k)
    )
    top_rows = [row.asDict() for row in top_facts.collect()]
    is_top_movie = col("movie_id").isin([row["movie_id"] for row in top_rows])
    titles = movies.select("movie_id", "movie_title").filter(is_top_movie)
    joined = top_k_per_group(titles, ["movie_id"], ["movie_title"], k).join(
        broadcast(create_literal_df(fact.sparkSession, top_rows, top_facts.schema)),
        "movie_id",
    )
    top_movies = joined.orderBy(*primary_order, "movie_title", *tiebreakers).limit(k)
    return top_movies.select("movie_title", *TOP_GROSSING_MEASURES)


def compute_yearly_trend(fact: DataFrame) -> DataFrame:
    """Return yearly total and median box office, with prior-year, five-year and running totals."""
    amount = col("box_office_millions")
    movie_count = col("count")
    histogram = checkpoint(fact.groupBy(col("time_id").alias("year"), amount).count())
    totals = histogram.groupBy("year").agg(
        F.sum(movie_count).alias("movies"),
        F.sum(amount * movie_count).alias("total_box_office"),
    )
    medians = exact_median(
        histogram.filter(amount > 0),
        ["year"],
        "box_office_millions",
        "count",
        "median_box_office",
    )
    # An unpartitioned window is safe here: the input has one row per calendar year.
    year_window = Window.orderBy("year")
    total = F.sum("total_box_office")
    return totals.join(medians, "year", "left").select(
        "*",
        total.over(year_window.rangeBetween(-1, -1)).alias("previous_year_total"),
        total.over(year_window.rangeBetween(-4, 0)).alias("five_year_total"),
        total.over(year_window).alias("running_total"),
    )
