"""Top-rated movies and agreement between rating sources."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reelmart.functions.measures import decade
from reelmart.functions.text import split_distinct_names
from reelmart.operators.ranking import top_k_per_group
from reelmart.plans.staging import MOVIE_KEY
from reelmart.quality.report import on_scale


def get_top_rated_per_genre_and_decade(movies: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` top-rated movies per genre and decade, excluding out-of-range ratings."""
    key_columns = ["movie_id", *MOVIE_KEY]
    candidates = movies.filter(on_scale("imdb_rating")).select(
        *key_columns,
        "imdb_rating",
        decade("release_year").alias("decade"),
        explode(split_distinct_names("genres_raw")).alias("genre_name"),
    )
    sort_order = [desc("imdb_rating"), *key_columns]
    top_rated = top_k_per_group(candidates, ["decade", "genre_name"], sort_order, k)
    return top_rated.select(
        "genre_name", "decade", "position", *key_columns, "imdb_rating"
    )


def compare_rating_sources(movies: DataFrame) -> DataFrame:
    """Return means, mean absolute difference and correlation per decade and rating source pair.

    Scores are normalized to a 0-100 scale.
    """
    scores = {
        "imdb": col("imdb_rating") * 10,
        "rt": col("rotten_tomatoes_pct").cast("double"),
        "mc": col("metacritic_score").cast("double"),
    }
    pairs = (
        struct(
            lit(f"{a}_{b}").alias("pair"), scores[a].alias("x"), scores[b].alias("y")
        )
        for a, b in combinations(scores, 2)
    )
    x, y = col("x"), col("y")
    # Avoid `corr`, which raises on a zero-variance score in ANSI mode.
    correlation = when(
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
    return (
        movies.select(decade("release_year").alias("decade"), inline(array(*pairs)))
        .filter(x.between(0, 100) & y.between(0, 100))
        .groupBy("decade", "pair")
        .agg(
            count("*").alias("movies"),
            avg(x).alias("mean_first"),
            avg(y).alias("mean_second"),
            avg(F.abs(x - y)).alias("mean_abs_gap"),
            correlation.alias("correlation"),
        )
    )
