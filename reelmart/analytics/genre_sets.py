"""Frequent itemset mining on genre combinations, with support and lift."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, explode, product, size, sort_array

from reelmart.functions.text import split_distinct_names
from reelmart.sources.scratch import checkpoint


def find_frequent_genre_sets(
    movies: DataFrame, min_support: Fraction = Fraction(1, 200), min_movies: int = 2
) -> DataFrame:
    """Return all genre sets that meet both the `min_movies` and `min_support` thresholds.

    Support is relative to the movies with at least one genre. FP-growth aggregates each task's
    movies into prefix trees before the shuffle, so even a very common genre causes little skew.
    """
    transactions = movies.select(split_distinct_names("genres_raw").alias("items"))
    transactions = checkpoint(transactions).filter(size("items") > 0)
    total = max(transactions.count(), 1)
    min_count = max(min_movies, math.ceil(total * min_support))
    # Subtract 0.5 so that floating-point error cannot round the minimum count up by one.
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / total, 1.0))
    frequent_itemsets = fp_growth.fit(transactions).freqItemsets.filter(
        col("freq") >= min_count
    )
    itemsets = checkpoint(frequent_itemsets.withColumn("support", col("freq") / total))

    genre_support = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("genre"), col("support").alias("own_support")
    )
    exploded = itemsets.select(
        array_join(sort_array("items"), "|").alias("genre_set"),
        size("items").alias("set_size"),
        col("freq").alias("movies"),
        "support",
        explode("items").alias("genre"),
    )
    by_itemset = exploded.join(genre_support, "genre").groupBy(
        "genre_set", "set_size", "movies", "support"
    )
    return by_itemset.agg((col("support") / product("own_support")).alias("lift"))
