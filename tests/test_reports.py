"""Tests for reports on a small dataset with hand-computed expected results."""

from datetime import datetime

import pytest

from reelmart.analytics import queries as analytics
from reelmart.history.queries import rank_movers
from reelmart.inspection.cleaning_steps import implausible_entries
from tests.support import assert_same_rows, make_raw_row, collect_sorted, write_tables

COLUMNS = (
    "genres main_actors country language imdb_rating rotten_tomatoes_pct box_office_millions"
).split()
# A and B share an id, C has only null attributes, and deduplication drops the second row for D.
MOVIES = [
    (1, "A", 1990, "Drama|Noir", "Ann|Bo", "X|Y", "en", 9.0, 80, 100.0),
    (1, "B", 1991, "Drama|Drama", "Bo|Ann", "X", "en|fr", 7.0, 90, 20.0),
    (3, "C", 1991, None, None, None, None, None, None, None),
    (4, "D", 2005, "Noir|Drama", "Ann", "Y|X|Z", "fr", None, 50, 30.0),
    (5, "D (dup)", 2005, "War", "Cy", "Q", "de", 1.0, 1, 999.0),
    (6, "E", 2005, "War", " Ann |Ann", "Z", None, 6.0, 101, 1000.0),
]
FIRST = datetime(2025, 2, 1)
SECOND = datetime(2025, 2, 2)
RANKS = {
    FIRST: {"A": 5, "B": 6, "C": 1, "D": 9, "E": 2},
    SECOND: {"A": 3, "B": 4, "C": 3, "D": 9},
}

EXPECTED_ROWS = {
    analytics.actor_careers: [
        (1, "Ann", 4, 3, 1990, 2005, 3, 13, 2),
        (2, "Bo", 2, 1, 1990, 1991, 2, 0, 2),
    ],
    analytics.genre_performance: [
        (1, "Drama", 3, 8.0, 150.0, 75.0, 1, 0, 0),
        (2, "Noir", 3, 8.0, 150.0, 75.0, 1, 0, 0),
        (3, "War", 1, 6.0, 1000.0, 1000.0, 0, 1, 0),
    ],
    analytics.country_coproductions: [
        ("X", "Y", 2, 1990, 130.0, 2 / 3),
        ("X", "Z", 1, 2005, 30.0, 1 / 4),
        ("Y", "Z", 1, 2005, 30.0, 1 / 3),
    ],
    analytics.language_share_by_era: [
        ("en", 2, None, None, 2 / 3, 0.0),
        ("fr", 2, None, None, 1 / 3, 1 / 2),
    ],
    analytics.rating_source_agreement: [(1990, "imdb_rt", 2, 80.0, 85.0, 15.0, -1.0)],
    analytics.frequent_genre_sets: [
        ("Drama", 1, 3, 3 / 4, 1.0),
        ("Drama|Noir", 2, 2, 2 / 4, 4 / 3),
        ("Noir", 1, 2, 2 / 4, 1.0),
    ],
    analytics.yearly_box_office_trend: [
        (1990, 1, 100.0, 100.0, None, 100.0, 100.0),
        (1991, 2, 20.0, 20.0, 100.0, 120.0, 120.0),
        (2005, 2, 1030.0, 515.0, None, 1030.0, 1150.0),
    ],
    rank_movers: [
        (SECOND, "down", 1, "C", 2000, 1, 3, 2),
        (SECOND, "up", 1, "A", 2000, 5, 3, 2),
        (SECOND, "up", 2, "B", 2000, 6, 4, 2),
    ],
}


@pytest.mark.parametrize("report", EXPECTED_ROWS, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(spark, tmp_path, report):
    data_dir = write_tables(
        tmp_path,
        movies_raw=[
            make_raw_row(*movie[:3], **dict(zip(COLUMNS, movie[3:])))
            for movie in MOVIES
        ],
        movie_snapshots=[
            make_raw_row(rank, title, snapshot_at=snapshot_at)
            for snapshot_at, ranks_by_title in RANKS.items()
            for title, rank in ranks_by_title.items()
        ],
    )
    assert_same_rows(collect_sorted(report(spark, data_dir)), EXPECTED_ROWS[report])


def test_out_of_range_values_are_flagged_as_implausible(spark, tmp_path):
    rows = [
        make_raw_row(
            1, "Fine", imdb_rating=10.0, rotten_tomatoes_pct=0, metacritic_score=100
        ),
        make_raw_row(2, "Unrated"),
        make_raw_row(3, "Audience", imdb_rating=10.1, metacritic_score=50),
        make_raw_row(4, "Critics", rotten_tomatoes_pct=-1),
        make_raw_row(5, "Reviews", metacritic_score=101),
        make_raw_row(6, "Length", runtime_mins=-1),
    ]
    implausible_df = implausible_entries(spark, write_tables(tmp_path, movies_raw=rows))
    assert collect_sorted(implausible_df, "rank") == [(3,), (4,), (5,), (6,)]
