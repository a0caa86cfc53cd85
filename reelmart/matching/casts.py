"""Find movies with largely the same cast, such as sequels and undetected duplicates."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, size, sort_array, struct

from reelmart.functions.text import split_distinct_names
from reelmart.operators.joins import tiled_join
from reelmart.operators.set_similarity import find_similar_sets
from reelmart.plans.classes import UNKNOWN
from reelmart.plans.staging import MOVIE_KEY
from reelmart.sources.scratch import spill


def find_similar_casts(
    movies: DataFrame, threshold: Fraction = Fraction(3, 5), min_cast_size: int = 3
) -> DataFrame:
    """Return every pair of movies whose casts have a Jaccard similarity of at least `threshold`.

    Each distinct cast is matched only once, regardless of how many movies share it.
    """
    cast = sort_array(split_distinct_names("actors_raw", without=UNKNOWN))
    casts = movies.select(cast.alias("cast"), struct(*MOVIE_KEY).alias("movie"))
    casts = spill(casts.filter(size("cast") >= min_cast_size))

    duplicate_casts = casts.groupBy("cast").count().filter(col("count") > 1)
    exact_matches = duplicate_casts.selectExpr(
        "cast AS a", "cast AS b", "size(cast) AS shared", "1D AS similarity"
    )
    matches = spill(
        find_similar_sets(casts, "cast", threshold, min_cast_size).unionByName(
            exact_matches
        )
    )

    left_matches = spill(tiled_join(casts.toDF("a", "one"), matches, ["a"]))
    pairs = tiled_join(left_matches, casts.toDF("b", "other"), ["b"]).filter(
        "a != b OR one < other"
    )
    movie_a = least("one", "other")
    movie_b = greatest("one", "other")
    return pairs.select(
        movie_a["movie_title"].alias("title_a"),
        movie_a["release_year"].alias("year_a"),
        movie_b["movie_title"].alias("title_b"),
        movie_b["release_year"].alias("year_b"),
        col("shared").alias("shared_actors"),
        "similarity",
    )
