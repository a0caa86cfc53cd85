"""Change detection between consecutive movie snapshots.

A snapshot is all rows with the same `snapshot_at`, cleaned independently. After deduplication, a
movie has at most one row per snapshot, so per-movie window partitions stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import top_k_per_group
from reelmart.plans.staging import (
    MOVIE_COLUMNS,
    MOVIE_KEY,
    MOVIE_VALUE_COLUMNS,
    deduplicate_movies,
)
from reelmart.sources.scratch import spill

SNAPSHOT_COLUMN = "snapshot_at"


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the movies added, removed or changed in each snapshot, with the changed columns."""
    previous, current = col("before"), col("now")
    is_new = previous.isNull() & isnotnull("previous_at")
    is_missing_from_next = (
        ~lead(SNAPSHOT_COLUMN).over(_movie_history_window()).eqNullSafe(col("next_at"))
    )
    events = array(
        when(is_new, _change_event(SNAPSHOT_COLUMN, "added", array())),
        when(
            previous != current,
            _change_event(SNAPSHOT_COLUMN, "changed", _changed_columns()),
        ),
        when(is_missing_from_next, _change_event("next_at", "removed", array())),
    )
    return (
        _with_previous_values(snapshots, MOVIE_VALUE_COLUMNS)
        .select(*MOVIE_KEY, events.alias("events"))
        .select(*MOVIE_KEY, inline("events"))
        .filter(isnotnull("change"))
        .select(SNAPSHOT_COLUMN, *MOVIE_KEY, "change", "changed_columns")
    )


def compute_reload_impact(stored_raw: DataFrame, incoming_raw: DataFrame) -> DataFrame:
    """Diff a pending load against the stored data to catch incomplete deliveries before loading."""
    stored_df, incoming_df = (
        deduplicate_movies(raw_df, *MOVIE_COLUMNS).select(
            *MOVIE_KEY, struct(*MOVIE_VALUE_COLUMNS).alias(alias)
        )
        for raw_df, alias in ((stored_raw, "before"), (incoming_raw, "now"))
    )
    previous, current = col("before"), col("now")
    change_type = (
        when(previous.isNull(), "added")
        .when(current.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = when(previous != current, _changed_columns()).otherwise(array())
    diff_df = stored_df.join(incoming_df, list(MOVIE_KEY), "full").filter(
        ~previous.eqNullSafe(current)
    )
    return diff_df.select(
        *MOVIE_KEY,
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
    )


def build_scd2_dimension(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 movie dimension: one row per run of consecutive unchanged snapshots.

    `valid_to` is exclusive, and null for current rows. Absence from a snapshot closes a version.
    """
    starts_version = col("starts_version")
    window = _movie_history_window()
    versions_df = (
        _with_previous_values(snapshots, MOVIE_VALUE_COLUMNS)
        .withColumn("starts_version", ~col("before").eqNullSafe(col("now")))
        .select(
            *MOVIE_COLUMNS,
            count_if(starts_version).over(window).cast("int").alias("version"),
            F.max(when(starts_version, col(SNAPSHOT_COLUMN)))
            .over(window)
            .alias("valid_from"),
            col("next_at").alias("valid_to"),
            isnull("next_at").alias("is_current"),
            lead(starts_version, default=True).over(window).alias("ends_version"),
        )
    )
    return versions_df.filter("ends_version").drop("ends_version")


def get_top_movers(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` largest rank gains and the `k` largest rank drops in each snapshot."""
    previous_rank = col("before.movie_id")
    current_rank = col("movie_id")
    changed_df = _with_previous_values(snapshots, ["movie_id"]).filter(
        previous_rank != current_rank
    )
    rank_changes = changed_df.select(
        SNAPSHOT_COLUMN,
        when(current_rank < previous_rank, "up").otherwise("down").alias("direction"),
        *MOVIE_KEY,
        previous_rank.alias("previous_rank"),
        current_rank.alias("current_rank"),
        F.abs(current_rank - previous_rank).alias("places"),
    )
    order_by = [desc("places"), "current_rank", *MOVIE_KEY]
    top_movers = top_k_per_group(
        rank_changes, [SNAPSHOT_COLUMN, "direction"], order_by, k
    )
    return top_movers.select(
        SNAPSHOT_COLUMN, "direction", "position", *rank_changes.columns[2:]
    )


def _changed_columns() -> Column:
    """Return the sorted names of the fields that differ between the `before` and `now` structs."""
    names = (
        expr(f"if(before.{n} <=> now.{n}, NULL, '{n}')")
        for n in sorted(MOVIE_VALUE_COLUMNS)
    )
    return array_compact(array(*names))


def _change_event(
    timestamp_column: str, change_type: str, changed_columns: Column
) -> Column:
    return struct(
        col(timestamp_column).alias(SNAPSHOT_COLUMN),
        lit(change_type).alias("change"),
        changed_columns.alias("changed_columns"),
    )


def _movie_history_window() -> WindowSpec:
    return Window.partitionBy(*MOVIE_KEY).orderBy(SNAPSHOT_COLUMN)


def _with_previous_values(
    snapshots: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return deduplicated movies with the adjacent snapshot times and two structs of values.

    `now` holds the current values. `before` holds the previous snapshot's, or null if absent there.
    """
    # One row per snapshot, taken from the raw rows so that snapshots with no valid rows count too.
    snapshot_window = Window.orderBy(SNAPSHOT_COLUMN)
    snapshot_times = snapshots.select(SNAPSHOT_COLUMN).distinct()
    snapshot_times = snapshot_times.withColumns(
        {
            "previous_at": lag(SNAPSHOT_COLUMN).over(snapshot_window),
            "next_at": lead(SNAPSHOT_COLUMN).over(snapshot_window),
        }
    )
    movies = deduplicate_movies(
        snapshots, *MOVIE_KEY, *value_columns, within=[SNAPSHOT_COLUMN]
    )
    current = struct(*value_columns)
    movie_window = _movie_history_window()
    in_previous_snapshot = lag(SNAPSHOT_COLUMN).over(movie_window) == col("previous_at")
    previous = struct(
        *(lag(name).over(movie_window).alias(name) for name in value_columns)
    )
    return lookup_join(movies, spill(snapshot_times), [SNAPSHOT_COLUMN]).withColumns(
        {"now": current, "before": when(in_previous_snapshot, previous)}
    )
