"""Tests for the stored star schema: atomic publishing, catalog access, reports and updates."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelmart.analytics.stored import compute_control_totals, write_reports
from reelmart.incremental.star import compare_builds, refresh_star
from reelmart.plans import layers, publishing, queries
from reelmart.plans.inputs import read_raw
from reelmart.plans.marts import ATTRIBUTES, ROW_ORDER
from reelmart.plans.staging import clean_movies
from reelmart.sources.tables import read_table
from reelmart.sources.warehouse import Warehouse
from reelmart.specs import build_spec_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_raw_row,
    create_df,
    collect_sorted,
    run_sql,
    update,
)
from tests.test_refresh import FailingWarehouse

VIEWS = ("stg_movies_cleaned", "stg_movies_enriched", "data_quality_report")


def build_marts(warehouse, *rows):
    raw_df = create_df(warehouse.spark, rows, "movies_raw")
    return layers.store_marts(clean_movies(raw_df), warehouse)


def collect_movie_genres(marts):
    bridge_df = marts["bridge_movie_genre"].drop("genre_name")
    return collect_sorted(
        bridge_df.join(marts["dim_genres"], "genre_id"), "movie_id", "genre_name"
    )


def collect_without_timestamps(df):
    return collect_sorted(
        df, *(name for name, dtype in df.dtypes if dtype != "timestamp_ntz")
    )


def test_readers_see_consistent_build_across_failure_publish_and_rollback(
    spark, warehouse
):
    drama_row = make_raw_row(1, "A", genres="Drama")
    action_row = make_raw_row(2, "B", genres="Action")
    build_marts(warehouse, drama_row)
    with pytest.raises(OSError, match="outage"):
        build_marts(FailingWarehouse(spark, warehouse.root), drama_row, action_row)
    previous_marts = layers.read_marts(warehouse)

    build_marts(warehouse, drama_row, action_row)
    assert collect_movie_genres(layers.read_marts(warehouse)) == [
        (1, "Drama"),
        (2, "Action"),
    ]
    assert collect_movie_genres(previous_marts) == [(1, "Drama")]
    layers.get_mart_releases(warehouse).roll_back()
    assert collect_movie_genres(layers.read_marts(warehouse)) == [(1, "Drama")]
    with pytest.raises(FileNotFoundError, match="no earlier build"):
        layers.get_mart_releases(warehouse).roll_back()


def test_new_session_reads_sorted_tables_and_live_views_from_catalog(
    spark, warehouse, odd_dir
):
    published = collect_sorted(
        queries.publish_warehouse(spark, odd_dir, warehouse.root, "live")
    )
    reader_session = spark.newSession()
    assert len(published) == 17
    for layer, name, relation_type, columns, row_count in published:
        df = reader_session.table(f"live_{layer}.{name}")
        assert_matches_sql(
            df, build_spec_sql("raw_table" if layer == "raw" else name), odd_dir
        )
        assert (relation_type == "view", columns, row_count) == (
            name in VIEWS,
            df.columns,
            df.count(),
        )
        for file in df.inputFiles() if layer == "marts" else ():
            sort_keys = list(
                zip(*pq.read_table(file).select(ROW_ORDER[name]).to_pydict().values())
            )
            assert sort_keys == sorted(sort_keys)
    for name, expected_df in layers.build_staging_relations(
        clean_movies(read_raw(spark, odd_dir))
    ).items():
        assert reader_session.table(f"live_staging.{name}").dtypes == expected_df.dtypes

    publishing.publish(warehouse, "other")
    warehouse.replace(
        "movies_raw", create_df(spark, [make_raw_row(1, "Only")], "movies_raw")
    )
    publishing.publish(warehouse, "live")
    reader_session = spark.newSession()
    assert collect_sorted(
        reader_session.table("live_staging.stg_movies_enriched"), "movie_title"
    ) == [("Only",)]
    assert reader_session.table("other_staging.stg_movies_enriched").count() > 1


@pytest.fixture(scope="module")
def marts_only(spark, odd_dir, tmp_path_factory):
    """Return a warehouse with a star schema and no raw table."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    layers.store_marts(clean_movies(read_raw(spark, odd_dir)), warehouse)
    return warehouse


def test_reports_from_stored_marts_match_reports_from_raw_table(marts_only, odd_dir):
    reports = write_reports(marts_only)
    expected_totals = []
    for name, report_df in reports.items():
        assert_matches_sql(report_df, build_spec_sql(name), odd_dir)
        for (column, dtype), values in zip(
            report_df.dtypes, zip(*collect_sorted(report_df))
        ):
            non_null = [value for value in values if value is not None]
            if dtype in ("int", "bigint", "double"):
                expected_totals.append(
                    (name, column, len(values), len(non_null), float(sum(non_null)))
                )
    assert_same_rows(collect_sorted(compute_control_totals(reports)), expected_totals)


def test_incremental_refresh_matches_full_rebuild_but_preserves_surrogate_keys(
    spark, marts_only, odd_dir
):
    before = layers.read_marts(marts_only)
    after = refresh_star(marts_only, read_table(spark, odd_dir, "movie_updates"))
    layers.get_mart_releases(marts_only).roll_back()
    old_rows, new_rows = (
        {name: collect_without_timestamps(df) for name, df in marts.items()}
        for marts in (before, after)
    )

    columns, merged_rows = run_sql(build_spec_sql("merged_movies"), odd_dir)
    merged_raw_sql = f"""
        WITH movies_raw AS (FROM '{odd_dir}/movies_raw.parquet')
        SELECT * RENAME (
            movie_id AS rank, movie_title AS title, release_year AS year, genres_raw AS genres,
            director_raw AS director, actors_raw AS main_actors, country_raw AS country,
            language_raw AS language), NULL::TIMESTAMP AS loaded_at
        FROM ({build_spec_sql("merged_movies")})"""

    def get_rebuilt_rows(name):
        rows = run_sql(build_spec_sql(name), odd_dir, movies_raw=merged_raw_sql)[1]
        return [row[: len(new_rows[name][0])] for row in rows]

    for name in ("dim_movies", "fact_movie_performance"):
        assert_same_rows(new_rows[name], get_rebuilt_rows(name))
    assert new_rows["dim_time"] == sorted(
        {*old_rows["dim_time"], *get_rebuilt_rows("dim_time")}
    )
    for attribute in ATTRIBUTES:
        column_index = columns.index((attribute.source, "string"))
        tokens = (
            (row[0], token.strip(" "))
            for row in merged_rows
            for token in (row[column_index] or "").split("|")
        )
        mentions = [(movie_id, name) for movie_id, name in tokens if name]
        names = [name for _, name in old_rows[attribute.dimension]]
        names += sorted({name for _, name in mentions} - set(names))
        assert new_rows[attribute.dimension] == list(enumerate(names, 1))
        normalize, keys_by_name = (
            str.lower if attribute.bridge_ignores_case else str
        ), {}
        for key, name in enumerate(names, 1):
            keys_by_name.setdefault(normalize(name), []).append(key)
        bridge_rows = [
            (movie_id, key, name)
            for movie_id, name in mentions
            for key in keys_by_name[normalize(name)]
        ]
        assert new_rows[attribute.bridge] == sorted(bridge_rows)

    row_counters = {
        name: (Counter(old_rows[name]), Counter(new_rows[name])) for name in old_rows
    }
    assert collect_sorted(compare_builds(before, after)) == sorted(
        (name, old.total(), (new - old).total(), (old - new).total(), new.total())
        for name, (old, new) in row_counters.items()
    )


def test_incremental_refresh_handles_failures_replays_and_late_updates(
    spark, warehouse
):
    initial_rows = (
        make_raw_row(1, "A", director="Ann Lee"),
        make_raw_row(2, "B", director="Unknown"),
        make_raw_row(2, "C"),
    )
    initial_marts = build_marts(warehouse, *initial_rows)
    updates = [
        update(1, 5, 3, "D", director="ANN LEE"),
        update(2, 5, None, "B", is_deleted=True),
    ]
    with pytest.raises(OSError, match="outage"):
        refresh_star(
            FailingWarehouse(spark, warehouse.root),
            create_df(spark, updates, "movie_updates"),
        )
    assert collect_without_timestamps(
        layers.read_marts(warehouse)["dim_movies"]
    ) == collect_without_timestamps(initial_marts["dim_movies"])

    for batch in (updates, [*updates[:1], update(3, 4, 9, "B", director="Too Late")]):
        marts = refresh_star(warehouse, create_df(spark, batch, "movie_updates"))
        assert collect_without_timestamps(marts["dim_directors"]) == [
            (1, "Ann Lee"),
            (2, "Unknown"),
            (3, "ANN LEE"),
        ]
        assert [
            row[:2]
            for row in collect_without_timestamps(marts["bridge_movie_director"])
        ] == [(movie_id, key) for movie_id in (1, 3) for key in (1, 3)]
