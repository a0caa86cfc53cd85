from reelmart.incremental import queries
from reelmart.sources.versioned import MAX_FILTER_BUCKETS
from tests.support import update, write_tables
from tests.traffic.support import (
    LONG_TITLE_LENGTH,
    generate_raw_rows,
    run_and_measure_shuffle,
)


def test_large_merge_does_not_shuffle_full_table_for_lookups(
    spark, tmp_path, as_if_large
):
    raw_rows = generate_raw_rows(20_000, LONG_TITLE_LENGTH)
    deleted_rows = raw_rows[: MAX_FILTER_BUCKETS + 50]
    updates = [
        update(row["rank"], 5, None, row["title"], is_deleted=True)
        for row in deleted_rows
    ]
    tables = write_tables(tmp_path, movies_raw=raw_rows, movie_updates=updates)
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: queries.incremental_bridge_actor(spark, tables)
    )

    deleted_credits = {
        (row["rank"], name)
        for row in deleted_rows
        for name in row["main_actors"].split("|")
        if name
    }
    assert sorted((row[0], row[2]) for row in rows) == sorted(deleted_credits)
    assert {row[4] for row in rows} == {0}
    assert shuffle_bytes < 3 * 20_000 * LONG_TITLE_LENGTH
