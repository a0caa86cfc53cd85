"""Incremental refresh of the published star schema, with stable surrogate keys.

Only the rows of updated movies are recomputed. All others are copied from the current build into
a new build, which is published atomically.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower, struct, to_json

from reelmart.functions.clock import in_utc, timestamp_literal
from reelmart.incremental.updates import (
    filter_newer_updates,
    add_empty_edit_columns,
    get_latest_updates,
)
from reelmart.operators.dimensional import build_new_members
from reelmart.operators.key_set import KeySet
from reelmart.operators.reshape import union_all
from reelmart.plans import layers, marts
from reelmart.plans.staging import LIST_COLUMNS, MOVIE_COLUMNS, MOVIE_KEY, enrich_movies
from reelmart.session import run_concurrently
from reelmart.sources.scratch import spill
from reelmart.sources.warehouse import Warehouse

# A refreshed build also stores the ids whose rows were recomputed rather than copied.
UPDATED_IDS_TABLE = "revised_ids"
ID_COLUMNS = ("movie_id",)


def refresh_star(
    warehouse: Warehouse, updates: DataFrame, run_time: datetime | None = None
) -> layers.Relations:
    """Apply the updates to the current build, publish the result, and return its tables.

    The build tracks each movie's last update, so stale and duplicate updates are ignored. The
    attribute and time dimensions are append-only.
    """
    run_time, table_names = in_utc(run_time), (layers.SOURCE_MOVIES, *marts.MART_TABLES)
    old_tables = layers.read_tables(layers.get_current_build(warehouse), table_names)
    old_movies = old_tables[layers.SOURCE_MOVIES]
    if "update_id" not in old_movies.columns:
        old_movies = add_empty_edit_columns(old_movies.select(*MOVIE_COLUMNS))
    newer_updates = spill(filter_newer_updates(get_latest_updates(updates), old_movies))
    updated_keys = KeySet(spill(newer_updates.select(*MOVIE_KEY)))
    updated_ids_df = updated_keys.matching(
        old_movies.select(*ID_COLUMNS, *MOVIE_KEY), MOVIE_KEY
    ).select(*ID_COLUMNS)
    updated_ids_df = updated_ids_df.union(newer_updates.select(*ID_COLUMNS)).distinct()
    audit_columns = dict.fromkeys(
        ("loaded_at", "dbt_updated_at"), timestamp_literal(run_time)
    )
    upserts = newer_updates.filter("NOT is_deleted").withColumns(audit_columns)

    with layers.new_build(warehouse, run_time) as build:
        updated_ids = KeySet(build.replace(UPDATED_IDS_TABLE, updated_ids_df))
        merged_movies = build.replace(
            layers.SOURCE_MOVIES,
            _replace_rows(old_movies, updated_keys, MOVIE_KEY, newer_updates),
        )
        active_movies = merged_movies.filter("NOT is_deleted").select(
            *ID_COLUMNS, *LIST_COLUMNS
        )
        affected_movies = spill(updated_ids.matching(active_movies, ID_COLUMNS))
        dim_movie_rows = marts.movie_dimension(enrich_movies(upserts), run_time)
        new_years = marts.time_dimension(upserts, run_time).join(
            old_tables["dim_time"], "time_id", "left_anti"
        )
        refreshed_tables = {
            "dim_time": old_tables["dim_time"].unionByName(new_years),
            "dim_movies": _replace_rows(
                old_tables["dim_movies"], updated_keys, MOVIE_KEY, dim_movie_rows
            ),
            "fact_movie_performance": _replace_rows(
                old_tables["fact_movie_performance"],
                updated_keys,
                ("movie_title", "time_id"),
                marts.performance_fact(upserts, run_time),
            ),
        }

        def refresh_attribute(attribute: marts.Attribute) -> None:
            members = old_tables[attribute.dimension]
            links = old_tables[attribute.bridge]
            mentions = attribute.mentions(upserts)
            new_members = spill(
                build_new_members(mentions, members, attribute.key, attribute.name)
            )
            new_dim_rows = new_members.withColumn(
                "dim_created_at", timestamp_literal(run_time)
            )
            members = layers.store_mart(
                build, attribute.dimension, members.unionByName(new_dim_rows)
            )
            ids, movies = updated_ids, affected_movies
            if attribute.bridge_ignores_case:
                expanded_ids = ids.keys.union(
                    _find_ids_with_new_spelling(links, new_members, attribute)
                ).distinct()
                ids = KeySet(
                    build.replace(
                        f"{UPDATED_IDS_TABLE}_{attribute.entity}", expanded_ids
                    )
                )
                movies = ids.matching(
                    active_movies.select(*ID_COLUMNS, attribute.source), ID_COLUMNS
                )
            new_links = marts.bridge(movies, members, attribute, run_time)
            layers.store_mart(
                build,
                attribute.bridge,
                _replace_rows(links, ids, ID_COLUMNS, new_links),
            )

        jobs = [
            partial(layers.store_mart, build, *table)
            for table in refreshed_tables.items()
        ]
        run_concurrently(
            warehouse.spark,
            jobs
            + [partial(refresh_attribute, attribute) for attribute in marts.ATTRIBUTES],
        )
    return {
        name: build.read(name, old_tables[name].schema) for name in marts.MART_TABLES
    }


def get_updated_ids(warehouse: Warehouse) -> Mapping[str, KeySet]:
    """Return the recomputed movie ids by table. The current build must come from a refresh."""
    build = layers.get_current_build(warehouse)
    updated_ids = KeySet(build.read(UPDATED_IDS_TABLE))
    ids_by_table = dict.fromkeys(("dim_movies", "fact_movie_performance"), updated_ids)
    for attribute in marts.ATTRIBUTES:
        expanded_ids_table = f"{UPDATED_IDS_TABLE}_{attribute.entity}"
        ids_by_table[attribute.bridge] = (
            KeySet(build.read(expanded_ids_table))
            if attribute.bridge_ignores_case
            else updated_ids
        )
    return ids_by_table


def compare_builds(
    before: layers.Relations,
    after: layers.Relations,
    updated_ids: Mapping[str, KeySet] | None = None,
) -> DataFrame:
    """Return (relation, rows_before, rows_added, rows_removed, rows_after), ignoring audit times.

    If `updated_ids` is given (from `get_updated_ids` for the refresh between the two builds), rows
    that the refresh copied are counted without being shuffled.
    """

    def serialize_row(df: DataFrame) -> Column:
        # Adding zero normalizes -0.0 to 0.0 so that both serialize identically.
        values = (
            (col(name) + 0.0 if dtype == "double" else col(name)).alias(str(index))
            for index, (name, dtype) in enumerate(sorted(df.dtypes))
            if dtype != "timestamp_ntz"
        )
        return to_json(struct(*values)).alias("content")

    def union_builds(transform: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
        return union_all(
            transform(name, df).withColumns(
                {"relation": lit(name), "is_new": lit(is_new)}
            )
            for is_new, tables in ((False, before), (True, after))
            for name, df in tables.items()
        )

    def select_diff_candidates(name: str, df: DataFrame) -> DataFrame:
        candidates = (
            updated_ids[name].suspects(df, ID_COLUMNS)
            if updated_ids and name in updated_ids
            else df
        )
        return candidates.select(serialize_row(df))

    row_counts = union_builds(lambda _, df: df.select()).groupBy("relation")
    row_counts = row_counts.agg(
        expr("count_if(NOT is_new) AS rows_before"),
        expr("count_if(is_new) AS rows_after"),
    )
    grouped_by_content = union_builds(select_diff_candidates).groupBy(
        "relation", "content"
    )
    deltas = grouped_by_content.agg(expr("sum(if(is_new, 1, -1)) AS gain"))
    change_counts = deltas.groupBy("relation").agg(
        expr("sum(greatest(gain, 0)) AS rows_added"),
        expr("sum(greatest(-gain, 0)) AS rows_removed"),
    )
    counts = row_counts.join(change_counts, "relation", "left").select(
        "relation", "rows_before", "rows_added", "rows_removed", "rows_after"
    )
    return layers.fill_missing_counts(after, counts)


def _replace_rows(
    table: DataFrame, keys: KeySet, on: Sequence[str], new_rows: DataFrame
) -> DataFrame:
    """Return `table` with the rows matching `keys` removed and `new_rows` appended."""
    unchanged_rows = keys.others(table, on)
    return unchanged_rows.unionByName(new_rows).select(*table.columns)


def _find_ids_with_new_spelling(
    links: DataFrame, new_members: DataFrame, attribute: marts.Attribute
) -> DataFrame:
    lowercase_name = lower(attribute.name).alias("folded")
    new_names = KeySet(new_members.select(lowercase_name))
    return new_names.matching(
        links.select("movie_id", lowercase_name), ["folded"]
    ).select("movie_id")
