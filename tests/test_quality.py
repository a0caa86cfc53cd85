"""Tests for data quality checks, using corrupted tables since valid data triggers few failures."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from reelmart.plans import layers
from reelmart.plans.staging import clean_movies
from reelmart.quality import checks, report, rules, suite
from reelmart.sources.warehouse import Warehouse
from tests.support import make_raw_row, create_df, collect_sorted

LIST_COLUMN_VALUES = {
    "genres": "A|B",
    "director": "D",
    "main_actors": "X",
    "country": "C",
    "language": "L",
}


@pytest.fixture(scope="module")
def relations(spark, tmp_path_factory):
    rows = (
        make_raw_row(n, f"M{n}", 2000 + n, imdb_rating=7.5 + n, **LIST_COLUMN_VALUES)
        for n in (1, 2)
    )
    raw_df = create_df(spark, rows, "movies_raw")
    cleaned_df = clean_movies(raw_df)
    tables = layers.store_marts(
        cleaned_df, Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    )
    return {
        "movies_raw": raw_df,
        **layers.build_staging_relations(cleaned_df, 2),
        **tables,
    }


def test_valid_warehouse_passes_all_97_tests(relations):
    outcomes_df = suite.evaluate_all(relations, expected_movies=2)
    results = collect_sorted(outcomes_df, "model", "column_name", "test", "status")
    assert len(set(results)) == len(results) == 97
    assert {status for *_, status in results} == {"PASS"}


def test_corrupted_tables_fail_exactly_the_expected_tests(relations):
    fact_name = "fact_movie_performance"
    genres_df = relations["dim_genres"]
    null_id = lit(None).cast("bigint")
    corrupted_relations = relations | {
        "stg_movies_enriched": relations["stg_movies_enriched"].replace(
            "Excellent", "Fine"
        ),
        "dim_time": relations["dim_time"].filter("year = 2001"),
        "dim_genres": genres_df.union(
            genres_df.withColumn("genre_id", col("genre_id") + 2)
        ),
        "dim_actors": relations["dim_actors"].limit(0),
        "bridge_movie_genre": relations["bridge_movie_genre"].replace(2, 9, "movie_id"),
        "bridge_movie_director": relations["bridge_movie_director"].withColumn(
            "movie_id", null_id
        ),
        fact_name: relations[fact_name].withColumns(
            {"is_masterpiece": lit(1), "is_blockbuster": lit(2)}
        ),
    }
    failed_df = suite.get_failed_tests(
        suite.evaluate_all(corrupted_relations, expected_movies=3)
    )
    assert collect_sorted(failed_df, "model", "column_name", "test", "failures") == [
        ("bridge_movie_actor", "actor_id", "relationships", 2),
        ("bridge_movie_director", "movie_id", "not_null", 2),
        ("bridge_movie_genre", "movie_id", "relationships", 2),
        ("dim_genres", "genre_name", "unique", 2),
        ("dim_movies", "*", "assert_movie_count", 1),
        ("dim_movies", "*", "assert_no_orphan_bridges", 2),
        ("dim_movies", "release_year", "relationships", 1),
        (fact_name, "*", "assert_rating_consistency", 1),
        (fact_name, "is_blockbuster", "accepted_values", 1),
        (fact_name, "time_id", "relationships", 1),
        ("stg_movies_enriched", "rating_category", "accepted_values", 1),
    ]


def test_rules_count_failing_rows_or_values_and_only_not_null_rejects_nulls(spark):
    child_df = create_df(
        spark, [(key,) for key in (None, None, 1, 1, 1, 2, 7, 7, 8)], "key bigint"
    )
    parent_df = create_df(spark, [(None,), (1,), (1,), (2,), (3,)], "id int")
    child_rules = [
        *rules.not_null("child", "key"),
        *rules.unique("child", "key"),
        *rules.accepted_values("child", key=[1, 2]),
        *rules.relationships("child", key=("parent", "id")),
    ]
    counts_df = rules.count_failures(
        child_rules, {"child": child_df, "parent": parent_df}
    )
    assert dict(collect_sorted(counts_df, "test", "failures")) == {
        "not_null": 2,
        "unique": 2,
        "accepted_values": 2,
        "relationships": 3,
    }
    assert collect_sorted(checks.find_duplicate_values(child_df, "key")) == [
        (1, 3),
        (7, 2),
    ]
    assert collect_sorted(
        checks.find_orphan_rows(child_df, "key", parent_df, "id")
    ) == [(7,), (7,), (8,)]
    unaccepted_df = checks.find_unaccepted_values(child_df, {"key": [1, 2]})
    assert collect_sorted(unaccepted_df, "value", "n_records") == [("7", 2), ("8", 1)]


def test_flag_check_detects_false_positives_and_false_negatives(spark):
    rows = [
        (1, "", 9.0, 0),
        (2, "", 9.0, 1),
        (3, "", 8.9, 1),
        (4, "", None, 1),
        (5, "", None, 0),
    ]
    schema = "movie_id int, movie_title string, imdb_rating double, is_masterpiece int"
    fact_df = create_df(spark, rows, schema)
    assert collect_sorted(
        checks.find_inconsistent_flags(fact_df), "movie_id", "issue"
    ) == [
        (1, "Rating >= 9.0 but flag = 0"),
        (3, "Rating < 9.0 but flag = 1"),
        (4, "Rating < 9.0 but flag = 1"),
    ]


def test_quality_report_checks_each_relation_independently(relations):
    cleaned_df = relations["stg_movies_cleaned"].withColumns(
        {"movie_id": nullif("movie_id", lit(1)), "rotten_tomatoes_pct": lit(101)}
    )
    report_df = report.build_quality_report(
        cleaned_df, relations["stg_movies_enriched"].limit(1), 2
    )
    assert list(dict.fromkeys(row.category for row in report_df.collect())) == list(
        report.CATEGORIES
    )
    assert dict(
        collect_sorted(report.failed_checks(report_df), "check_name", "value")
    ) == {
        "Total Rows (Enriched)": 1,
        "NULL movie_id": 1,
        "Duplicate movie_id": 1,
        "RT Range (0-100)": 2,
        "Rating Category": 1,
        "Decade Populated": 1,
    }


def test_rounded_mean_rounds_half_up(spark):
    ratings_df = create_df(
        spark, [(8.1,), (8.2,), (8.2,), (8.2,)], "rating double"
    ).coalesce(1)
    assert ratings_df.agg(report.rounded_mean("rating")).first()[0] == 8.18
