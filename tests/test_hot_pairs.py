"""Test that hot keys with quadratic output produce complete results and balanced partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from reelmart.analytics.export import nested_movies
from reelmart.matching import titles
from reelmart.matching.casts import find_similar_casts
from reelmart.operators import edit_distance
from reelmart.plans.staging import clean_movies
from reelmart.session import changed_settings
from reelmart.sources.scratch import spill
from tests.support import make_raw_row, create_df, collect_sorted


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    """Disable auto-broadcast. Keep AQE coalescing, which can merge small but high-fan-out partitions."""
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def assert_balanced_partitions(df, expected_total):
    partition_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == expected_total and max(counts) <= 2 * expected_total / 8


def create_numbered_titles_df(spark, count):
    rows = [
        (number, f"Chapter {chr(0x4E00 + number)}", 2000, "D")
        for number in range(count)
    ]
    schema = (
        "movie_id bigint, movie_title string, release_year bigint, director_raw string"
    )
    return create_df(spark, rows, schema)


def test_near_duplicate_title_pairs_are_balanced_across_partitions(spark, monkeypatch):
    original_compare = edit_distance._compare
    expected_pair_count = 700 * 699 // 2

    def check_balance_and_compare(candidates_df):
        assert_balanced_partitions(candidates_df, expected_pair_count)
        return original_compare(candidates_df)

    monkeypatch.setattr(edit_distance, "_compare", check_balance_and_compare)
    assert (
        titles.find_near_duplicates(create_numbered_titles_df(spark, 700)).count()
        == expected_pair_count
    )


def test_spanning_mode_clusters_duplicates_with_linear_edge_count(spark):
    edges_df = titles.find_near_duplicates(
        create_numbered_titles_df(spark, 1500), spanning=True
    )
    assert edges_df.count() == 1499
    assert (
        collect_sorted(
            titles.cluster_duplicates(edges_df), "kept_movie_id", "cluster_size"
        )
        == [(0, 1500)] * 1500
    )


def test_identical_cast_pairs_are_balanced_across_partitions(spark):
    movies_df = spark.range(6000).selectExpr(
        "string(id) AS movie_title",
        "2000L AS release_year",
        "if(id < 2000, 'A|B|C', concat_ws('|', id, -id, id + 0.5)) AS actors_raw",
    )
    assert_balanced_partitions(find_similar_casts(movies_df), 2000 * 1999 // 2)


def test_nested_records_with_same_id_are_balanced_across_partitions(spark):
    rows = [
        make_raw_row(1, f"M{number}", main_actors=f"A{number}|Star")
        for number in range(900)
    ]
    nested_df = nested_movies(spill(clean_movies(create_df(spark, rows, "movies_raw"))))
    assert_balanced_partitions(nested_df.filter("size(actors) = 901"), 900)
