from reelmart.incremental import queries
from tests.support import update, write_tables
from tests.traffic.support import (
    LONG_TITLE_LENGTH,
    generate_raw_rows,
    run_and_measure_shuffle,
)


def test_refresh_and_row_counts_do_not_shuffle_unchanged_movies(
    spark, tmp_path, as_if_large
):
    raw_rows = generate_raw_rows(4000, LONG_TITLE_LENGTH)
    deleted_row = raw_rows[1]
    director = raw_rows[100]["director"]
    updates = [
        update(1, 5, None, deleted_row["title"], is_deleted=True),
        update(2, 5, 9000, "New", director=director.upper()),
    ]
    tables = write_tables(tmp_path, movies_raw=raw_rows, movie_updates=updates)
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: queries.incremental_star_refresh(spark, tables)
    )

    inserted_count = 2 + sum(row["director"] == director for row in raw_rows)
    assert (
        "bridge_movie_director",
        4000,
        inserted_count,
        1,
        3999 + inserted_count,
    ) in rows
    assert ("dim_movies", 4000, 1, 1, 4000) in rows
    assert shuffle_bytes < 4000 * LONG_TITLE_LENGTH
