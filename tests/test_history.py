from datetime import datetime

import pytest

from reelmart.history import backfill, changes, queries
from reelmart.specs import build_spec_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_raw_row,
    create_df,
    collect_sorted,
    run_sql,
)

SNAPSHOT_TIMES = [
    datetime(2025, 2, 10),
    datetime(2025, 2, 11, 6, 0, 0, 500),
    datetime(2025, 2, 20, 6, 10),
]


def create_snapshots_df(spark, *snapshots):
    rows = (
        row | {"snapshot_at": snapshot_at}
        for snapshot_at, snapshot in zip(SNAPSHOT_TIMES, snapshots)
        for row in snapshot
    )
    return create_df(spark, rows, "movie_snapshots")


def test_removal_closes_scd2_version_even_if_movie_is_readded_unchanged(spark):
    retained_row = make_raw_row(1, "Stays")
    readded_row = make_raw_row(2, "Returns")
    snapshots_df = create_snapshots_df(
        spark,
        [retained_row, readded_row],
        [retained_row],
        [retained_row | {"genres": "New"}, readded_row],
    )
    scd2_df = changes.build_scd2_dimension(snapshots_df)
    assert collect_sorted(
        scd2_df, "movie_title", "version", "valid_from", "valid_to", "is_current"
    ) == [
        ("Returns", 1, SNAPSHOT_TIMES[0], SNAPSHOT_TIMES[1], False),
        ("Returns", 2, SNAPSHOT_TIMES[2], None, True),
        ("Stays", 1, SNAPSHOT_TIMES[0], SNAPSHOT_TIMES[2], False),
        ("Stays", 2, SNAPSHOT_TIMES[2], None, True),
    ]
    assert collect_sorted(changes.diff_snapshots(snapshots_df)) == [
        (SNAPSHOT_TIMES[1], "Returns", 2000, "removed", []),
        (SNAPSHOT_TIMES[2], "Returns", 2000, "added", []),
        (SNAPSHOT_TIMES[2], "Stays", 2000, "changed", ["genres_raw"]),
    ]


def test_reload_impact_matches_snapshot_diff(spark, odd_dir):
    snapshots_sql = f"""
        SELECT TIMESTAMP '{SNAPSHOT_TIMES[0]}' AS snapshot_at, * EXCLUDE (loaded_at) FROM movies_raw
        UNION ALL SELECT TIMESTAMP '{SNAPSHOT_TIMES[1]}', * FROM ({build_spec_sql("loaded_raw_table")})"""
    diff_sql = (
        f"SELECT * EXCLUDE (snapshot_at) FROM ({build_spec_sql('snapshot_diff')})"
    )
    impact_df = queries.reload_impact(spark, odd_dir)
    assert_matches_sql(impact_df, diff_sql, odd_dir, movie_snapshots=snapshots_sql)


def test_backfill_contains_fact_rows_for_each_snapshot(spark, odd_dir):
    expected = []
    for (snapshot_at,) in run_sql(
        "SELECT DISTINCT snapshot_at FROM movie_snapshots", odd_dir
    )[1]:
        snapshot_sql = f"FROM movie_snapshots WHERE snapshot_at = '{snapshot_at}'"
        _, fact_rows = run_sql(
            build_spec_sql("fact_movie_performance"), odd_dir, movies_raw=snapshot_sql
        )
        expected += [(snapshot_at, *row) for row in fact_rows]
    assert_same_rows(
        collect_sorted(queries.fact_snapshot_backfill(spark, odd_dir)), expected
    )


def test_backfill_overwrites_only_targeted_snapshots(spark, warehouse):
    backfill.backfill_fact(
        create_snapshots_df(spark, *[[make_raw_row(1, "Old")]] * 3), warehouse
    )
    revised_df = create_snapshots_df(
        spark,
        [make_raw_row(1, "New")],
        [make_raw_row(None, "Gone")],
        [make_raw_row(1, "Ignored")],
    )
    stored_df = backfill.backfill_fact(revised_df, warehouse, only=SNAPSHOT_TIMES[:2])
    assert collect_sorted(stored_df, "snapshot_at", "movie_title") == [
        (SNAPSHOT_TIMES[0], "New"),
        (SNAPSHOT_TIMES[2], "Old"),
    ]

    stored_df = backfill.backfill_fact(
        create_snapshots_df(spark, [make_raw_row(1, "Newer")]), warehouse
    )
    assert collect_sorted(stored_df, "snapshot_at", "movie_title") == [
        (SNAPSHOT_TIMES[0], "Newer"),
        (SNAPSHOT_TIMES[2], "Old"),
    ]


def test_backfill_clears_snapshot_without_valid_movies_and_rejects_missing_snapshot(
    spark, warehouse
):
    backfill.backfill_fact(
        create_snapshots_df(spark, *[[make_raw_row(1, "Old")]] * 2), warehouse
    )
    revised_df = create_snapshots_df(spark, [make_raw_row(None, "Gone")])
    with pytest.raises(FileNotFoundError, match="no snapshot"):
        backfill.backfill_fact(revised_df, warehouse, only=[SNAPSHOT_TIMES[1]])
    stored_df = backfill.backfill_fact(revised_df, warehouse)
    assert collect_sorted(stored_df, "snapshot_at", "movie_title") == [
        (SNAPSHOT_TIMES[1], "Old")
    ]
