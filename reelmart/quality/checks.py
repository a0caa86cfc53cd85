"""Checks that return violations, for debugging failed data tests. An empty result is a pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelmart.functions.measures import all_non_null
from reelmart.operators.joins import lookup_join
from reelmart.operators.reshape import union_all
from reelmart.plans.classes import MASTERPIECE_RATING
from reelmart.sources.scratch import spill


def find_null_values(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return one row per null in `required_cols`: `column_name`, then the required columns."""
    null_col_names = array_compact(
        array(*(when(isnull(name), name) for name in required_cols))
    )
    violations_df = df.filter(~all_non_null(*required_cols))
    return violations_df.select(
        explode(null_col_names).alias("column_name"), *required_cols
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return (value, n_records) for non-null values that occur more than once."""
    by_value = df.filter(isnotnull(column)).groupBy(col(column).alias("value"))
    return by_value.agg(count("*").alias("n_records")).filter(col("n_records") > 1)


def find_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Return (column_name, value, n_records) for non-null values not in `accepted_values`."""
    violation_exprs = (
        when(
            ~col(name).isin(*values),
            struct(
                lit(name).alias("column_name"), col(name).cast("string").alias("value")
            ),
        )
        for name, values in accepted_values.items()
    )
    violations_df = df.select(inline(array(*violation_exprs))).filter(
        isnotnull("value")
    )
    return violations_df.groupBy("column_name", "value").agg(
        count("*").alias("n_records")
    )


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null `foreign_key` has no matching `parent_key`."""
    parent_keys_df = spill(
        parent_df.select(col(parent_key).alias(foreign_key)).distinct()
    )
    return lookup_join(
        child_df.filter(isnotnull(foreign_key)),
        parent_keys_df,
        [foreign_key],
        "left_anti",
    )


def check_movie_count(movies: DataFrame, expected_count: int) -> DataFrame:
    """Return one row with the actual `movie_count` if it differs from `expected_count`."""
    return movies.agg(count("*").alias("movie_count")).filter(
        col("movie_count") != expected_count
    )


def count_orphan_links(
    bridges: Mapping[str, DataFrame], movies: DataFrame
) -> DataFrame:
    """Return (bridge_table, orphan_count) for bridges with null or unmatched `movie_id` values."""
    bridge_rows_df = union_all(
        df.select(lit(name).alias("bridge_table"), "movie_id")
        for name, df in bridges.items()
    )
    counts_by_movie_df = bridge_rows_df.groupBy("movie_id").agg(
        *(count_if(col("bridge_table") == name).alias(name) for name in bridges)
    )
    orphans_df = counts_by_movie_df.join(
        movies.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    totals_df = orphans_df.agg(*(F.sum(name).alias(name) for name in bridges))
    counts_df = totals_df.unpivot([], list(bridges), "bridge_table", "orphan_count")
    return counts_df.filter(col("orphan_count") > 0)


def find_inconsistent_flags(fact_df: DataFrame) -> DataFrame:
    """Return fact rows whose `is_masterpiece` flag contradicts the rating, with an `issue` column."""
    meets_threshold = (col("imdb_rating") >= MASTERPIECE_RATING).eqNullSafe(True)
    flag = col("is_masterpiece")
    issue = when(
        meets_threshold & (flag == 0), f"Rating >= {MASTERPIECE_RATING} but flag = 0"
    ).when(
        ~meets_threshold & (flag == 1), f"Rating < {MASTERPIECE_RATING} but flag = 1"
    )
    checked_df = fact_df.select(
        "movie_id", "movie_title", "imdb_rating", flag, issue.alias("issue")
    )
    return checked_df.filter(isnotnull("issue"))
