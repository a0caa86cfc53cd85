from reelmart.analytics import queries
from tests.support import write_tables
from tests.traffic.support import (
    LONG_TITLE_LENGTH,
    generate_raw_rows,
    run_and_measure_shuffle,
)


def test_titles_are_shuffled_once_across_all_reports(spark, tmp_path, as_if_large):
    tables = write_tables(
        tmp_path, movies_raw=generate_raw_rows(4000, LONG_TITLE_LENGTH)
    )
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: queries.warehouse_reports(spark, tables)
    )
    assert ("director_scorecard", "movies", 400, 400, 4000) in rows
    assert shuffle_bytes < 2.5 * 4000 * LONG_TITLE_LENGTH
