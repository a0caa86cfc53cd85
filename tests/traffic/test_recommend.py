from reelmart.ml import queries
from tests.support import write_tables
from tests.traffic.support import generate_raw_rows, run_and_measure_shuffle


def test_recommend_actors_limits_shuffle_size(spark, tmp_path):
    tables = write_tables(tmp_path, movies_raw=generate_raw_rows(2000))
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: queries.recommend_actors(spark, tables)
    )
    assert len(rows) == 5 * 200 and shuffle_bytes < 700 * 2000
