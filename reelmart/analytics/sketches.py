"""Approximate aggregations using bounded-size, mergeable sketches. Only sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from reelmart.functions.measures import decade
from reelmart.operators.reshape import explode_lists
from reelmart.plans.staging import RATING_COLUMNS

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_MEASURES = ("box_office_millions", "runtime_mins", *RATING_COLUMNS)
# Number of intermediate groups in the two-stage merge of map-side sketches.
MERGE_GROUPS = 256


def estimate_distinct_people(movies: DataFrame) -> DataFrame:
    """Count credits and estimate distinct actors and directors per year, per decade and overall.

    Each name is hashed once into its year's HyperLogLog sketch. Decade and overall estimates are
    unions of the yearly sketches. Credit counts are exact.
    """
    role_columns = {"actor": "actors_raw", "director": "director_raw"}
    credits = explode_lists(movies, ["release_year"], role_columns, "role", "name")
    yearly_sketches = credits.groupBy("role", "release_year").agg(
        count("*").alias("credits"),
        hll_sketch_agg("name", HLL_PRECISION).alias("sketch"),
    )
    levels = {
        "year": col("release_year"),
        "decade": decade("release_year"),
        "all": lit(0),
    }
    period_columns = [period.alias(level) for level, period in levels.items()]
    return (
        yearly_sketches.unpivot(
            ["role", "credits", "sketch"], period_columns, "level", "period"
        )
        .groupBy("role", "level", "period")
        .agg(
            F.sum("credits").alias("credits"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
    )


def estimate_measure_quantiles(
    movies: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and p99 per measure and decade, within a relative `rank_error`."""
    measure_values = (
        movies.withColumn("decade", decade("release_year"))
        .unpivot("decade", list(QUANTILE_MEASURES), "measure", "value")
        .filter(isnotnull("value"))
    )
    estimates = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return measure_values.groupBy("decade", "measure").agg(
        count("*").alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def estimate_frequent_people(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find actors and directors with at least `min_share` of their role's raw credits.

    Counts come from a frequent-items sketch whose error is below 0.25 * `min_share` of the total.
    A threshold of 0.75 * `min_share` therefore gives no false negatives, and no false positives
    below 0.5 * `min_share`.
    """
    # The sketch's error is at most 3.5 / capacity of the total credit count.
    capacity = round(16 / min_share)
    role_columns = {"actor": "main_actors", "director": "director"}
    credits = explode_lists(raw, [], role_columns, "role", "name")
    sketches = (
        credits.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("role", "merge_group")
        .agg(
            count("*").alias("credits"),
            expr(f"approx_top_k_accumulate(name, {capacity})").alias("sketch"),
        )
        .groupBy("role")
        .agg(
            F.sum("credits").alias("total_credits"),
            expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        )
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {round(2 / min_share)})"))
    estimates = sketches.select(
        "role", top_items.alias("name", "credits"), "total_credits"
    )
    return estimates.filter(col("credits") >= 0.75 * min_share * col("total_credits"))
