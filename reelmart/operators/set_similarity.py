"""Jaccard set similarity join using prefix filtering (Xiao et al., WWW 2008).

Each set's items are sorted by global frequency, rarest first. Sets with enough overlap must have
their first two common items within a short prefix, so only sets that share a pair of prefix items
are compared. Very frequent items sort last and generate no candidates.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from reelmart.operators.joins import lookup_join, tiled_join
from reelmart.sources.scratch import checkpoint, spill


def find_similar_sets(
    df: DataFrame, column: str, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return (a, b, shared, similarity) once per pair of distinct sets that meets `threshold`.

    The result is exact. `column` must hold sorted arrays of at least `min_size` distinct items.
    """
    # The fraction of its items that a set must share with a set of equal or greater size.
    smaller_overlap_ratio = 2 * threshold / (1 + threshold)
    min_overlap = math.ceil(smaller_overlap_ratio * min_size)
    if min_overlap < 2:
        raise ValueError(
            "The threshold and minimum size must imply at least two shared items"
        )

    sorted_sets = _sort_items_by_frequency(
        df.select(col(column).alias("items")).distinct()
    )
    smaller_prefixes = _generate_prefix_pairs(
        sorted_sets, _compute_min_overlap(smaller_overlap_ratio), "a"
    )
    larger_prefixes = _generate_prefix_pairs(
        sorted_sets, greatest(_compute_min_overlap(threshold), lit(min_overlap)), "b"
    )
    size_a = size("a")
    size_b = size("b")
    intersection = array_intersect("a", "b")
    intersection_size = size(intersection)
    union_size = size_a + size_b - intersection_size
    return (
        tiled_join(larger_prefixes, smaller_prefixes, ["first", "second"])
        .filter((size_a < size_b) | ((size_a == size_b) & (col("a") < col("b"))))
        # Two sets can match on several prefix pairs; deduplicate on their first two common items.
        .filter(get(intersection, 1) == col("second"))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            sort_array("a").alias("a"),
            sort_array("b").alias("b"),
            intersection_size.alias("shared"),
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's items rarest first and count the leading items unique to it (`unshared`)."""
    with_ids = checkpoint(sets.withColumn("set_id", monotonically_increasing_id()))
    set_items = with_ids.select("set_id", explode("items").alias("item"))
    with_counts = lookup_join(
        set_items, spill(set_items.groupBy("item").count()), ["item"]
    )
    sorted_sets = with_counts.groupBy("set_id").agg(
        sort_array(collect_list(struct("count", "item")))["item"].alias("items"),
        count_if(col("count") == 1).cast("int").alias("unshared"),
    )
    return checkpoint(sorted_sets.drop("set_id"))


def _compute_min_overlap(ratio: Fraction) -> Column:
    """Compute ceil(set size * ratio) using integer arithmetic."""
    numerator = ratio.numerator
    denominator = ratio.denominator
    return expr(
        f"int((size(items) * {numerator} + {denominator - 1}) div {denominator})"
    )


def _generate_prefix_pairs(
    sorted_sets: DataFrame, min_overlap: Column, output_col: str
) -> DataFrame:
    """Generate each set's item pairs that could be the first two of `min_overlap` common items."""
    return (
        sorted_sets.withColumn("latest", size("items") - min_overlap + 1)
        .filter("unshared < latest")
        .selectExpr("*", "explode(sequence(unshared, latest - 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, latest)) AS j")
        .selectExpr("items[i] AS first", "items[j] AS second", f"items AS {output_col}")
    )
