from datetime import datetime

from reelmart.analytics import box_office, breakdowns
from reelmart.plans import layers, marts
from reelmart.plans.inputs import read_raw
from reelmart.plans.staging import clean_movies
from reelmart.specs import build_spec_sql
from tests.support import assert_matches_sql, make_raw_row, create_df, collect_sorted

RUN_TIME = datetime(2025, 3, 21, 6)


def create_movies_df(spark, column, *values):
    rows = (
        make_raw_row(rank, f"Movie {rank}", **{column: names})
        for rank, names in enumerate(values, 1)
    )
    return clean_movies(create_df(spark, rows, "movies_raw"))


def test_surrogate_keys_follow_code_point_order(spark, as_if_large):
    movies_df = create_movies_df(spark, "genres", "a|Z", "😀|É|\uffee", "B|a", None)
    dimension_df = marts.build_lookup_dimension(movies_df, marts.GENRE)
    assert collect_sorted(dimension_df, "genre_id", "genre_name") == list(
        enumerate("BZaÉ\uffee😀", 1)
    )


def test_bridge_preserves_duplicate_names(spark, warehouse):
    movies_df = create_movies_df(spark, "main_actors", "X|| Y |X", None)
    tables = layers.store_attribute(movies_df, marts.ACTOR, warehouse, RUN_TIME)
    bridge_rows = collect_sorted(
        tables["bridge_movie_actor"], "movie_id", "actor_id", "actor_name"
    )
    assert bridge_rows == [(1, 1, "X"), (1, 1, "X"), (1, 2, "Y")]


def test_director_bridge_joins_case_insensitively(spark, warehouse, as_if_large):
    movies_df = create_movies_df(spark, "director", "Ann Lée", "ANN LÉE", " ")
    tables = layers.store_attribute(movies_df, marts.DIRECTOR, warehouse, RUN_TIME)
    bridge_rows = collect_sorted(
        tables["bridge_movie_director"], "movie_id", "director_id", "director_name"
    )
    assert bridge_rows == [
        (1, 1, "Ann Lée"),
        (1, 2, "Ann Lée"),
        (2, 1, "ANN LÉE"),
        (2, 2, "ANN LÉE"),
    ]


def test_fact_treats_null_amounts_as_zero(spark):
    ratings = {"imdb_rating": 9.0, "rotten_tomatoes_pct": 80}
    amounts = {"runtime_mins": 125, "oscars_won": 4}
    rows = [
        make_raw_row(
            1,
            "Full",
            **ratings,
            **amounts,
            metacritic_score=70,
            box_office_millions=1000.0,
        ),
        make_raw_row(2, "Partial", **ratings, **amounts),
        make_raw_row(
            3, "Negative", runtime_mins=-1, oscars_won=-1, box_office_millions=5.0
        ),
    ]
    fact_df = marts.performance_fact(clean_movies(create_df(spark, rows, "movies_raw")))
    ratio_columns = (
        "avg_rating_normalized",
        "revenue_per_minute",
        "box_office_per_oscar",
    )
    flag_columns = ("is_masterpiece", "is_blockbuster", "has_oscars")
    assert collect_sorted(
        fact_df, "movie_id", *ratio_columns, *flag_columns, "data_quality_score"
    ) == [
        (1, 80.0, 8.0, 250.0, 1, 1, 1, 100),
        (2, None, 0.0, 0.0, 1, 0, 1, 80),
        (3, None, None, None, 0, 0, 0, 40),
    ]


def test_rebuild_overwrites_all_marts_and_reports_match_specs(
    spark, warehouse, odd_dir
):
    layers.store_marts(create_movies_df(spark, "genres", "Stale"), warehouse)
    layers.store_marts(
        clean_movies(read_raw(spark, odd_dir), RUN_TIME), warehouse, RUN_TIME
    )
    tables = layers.read_marts(warehouse)
    for name, table_df in tables.items():
        assert_matches_sql(table_df, build_spec_sql(name), odd_dir)
        assert table_df.first()[-1] == RUN_TIME

    fact_df = tables["fact_movie_performance"]
    top_grossing_df = box_office.get_top_grossing_movies(fact_df, tables["dim_movies"])
    assert_matches_sql(top_grossing_df, build_spec_sql("top_box_office"), odd_dir)
    scorecard_sql = (
        f"SELECT * EXCLUDE (director_id) FROM ({build_spec_sql('director_scorecard')})"
    )
    directors_df = breakdowns.aggregate_by_director(
        fact_df, tables["bridge_movie_director"]
    )
    assert_matches_sql(directors_df, scorecard_sql, odd_dir)
