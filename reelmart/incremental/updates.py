"""Last-write-wins update semantics: a movie's latest update replaces or deletes its entire row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct

from reelmart.functions.measures import all_non_null
from reelmart.operators.ranking import keep_best
from reelmart.plans.staging import MOVIE_KEY, normalize_raw_rows

# Updates are ordered by event time, never by arrival time.
UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per movie, normalized. Only deletes may have a null rank."""
    is_valid = all_non_null("title", "year") & (col("is_deleted") | isnotnull("rank"))
    valid_updates = normalize_raw_rows(
        updates.filter(is_valid), *UPDATE_ORDER_COLUMNS, "is_deleted"
    )
    return keep_best(valid_updates, MOVIE_KEY, list(map(desc, UPDATE_ORDER_COLUMNS)))


def add_empty_edit_columns(movies: DataFrame) -> DataFrame:
    """Add the change-tracking columns, with defaults for movies that have never been updated."""
    return movies.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS update_id",
        "false AS is_deleted",
    )


def filter_newer_updates(latest_updates: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep only the updates that are newer than the last update applied to their movie."""
    update_order = struct(*UPDATE_ORDER_COLUMNS)
    last_applied = movies.filter(isnotnull("update_id")).select(
        *MOVIE_KEY, update_order.alias("last_edit")
    )
    joined_df = latest_updates.join(last_applied, list(MOVIE_KEY), "left")
    return joined_df.filter(
        isnull("last_edit") | (update_order > col("last_edit"))
    ).drop("last_edit")


def apply_updates(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `movies` with the updates applied, keeping the same columns. Nothing is written."""
    latest_updates = get_latest_updates(updates)
    unchanged_movies = movies.join(latest_updates, list(MOVIE_KEY), "left_anti")
    return (
        latest_updates.filter(~col("is_deleted"))
        .select(*movies.columns)
        .unionByName(unchanged_movies)
    )
