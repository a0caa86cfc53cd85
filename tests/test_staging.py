import random
from datetime import UTC, datetime, timedelta, timezone

import pytest

from reelmart.functions.measures import decade
from reelmart.functions.text import split_names
from reelmart.plans import classes
from reelmart.plans.staging import (
    MOVIE_KEY,
    DEDUP_ORDER_COLUMNS,
    clean_movies,
    enrich_movies,
    deduplicate_movies,
)
from tests.support import make_raw_row, create_df, collect_sorted


def create_cleaned_df(spark, *rows):
    return clean_movies(create_df(spark, rows, "movies_raw"))


def test_duplicate_markers_are_removed_in_one_case_sensitive_pass(spark):
    titles = [
        "A (dup) B (dup2)",
        "C(dup)",
        "D (DUP)",
        "E ( (dup)dup)",
        "   ",
        "\tF ",
        "G (dup٣)",
    ]
    movies_df = create_cleaned_df(
        spark, *(make_raw_row(rank, title) for rank, title in enumerate(titles))
    )
    expected = ["A B", "C(dup)", "D (DUP)", "E (dup)", "", "\tF", "G (dup٣)"]
    assert collect_sorted(movies_df, "movie_id", "movie_title") == list(
        enumerate(expected)
    )


def test_deduplication_keeps_best_ranked_row_without_merging_values(spark):
    movies_df = create_cleaned_df(
        spark,
        make_raw_row(None, "Beta", imdb_rating=1.0),
        make_raw_row(2, "Beta", imdb_rating=8.0, genres="Drama"),
        make_raw_row(1, "Beta (dup)", runtime_mins=90),
        make_raw_row(3, "Beta", 2001),
        make_raw_row(3, "beta"),
    )
    assert collect_sorted(
        movies_df, "movie_id", *MOVIE_KEY, "imdb_rating", "genres_raw", "runtime_mins"
    ) == [
        (1, "Beta", 2000, None, None, 90),
        (3, "Beta", 2001, None, None, None),
        (3, "beta", 2000, None, None, None),
    ]


def test_deduplication_breaks_ties_ascending_with_nulls_last(spark):
    tied_rows = (
        make_raw_row(1, "Tie", genres=genres) for genres in (None, "é", "a", "Z", "  ")
    )
    assert collect_sorted(create_cleaned_df(spark, *tied_rows), "genres_raw") == [
        ("Z",)
    ]


def test_column_pruning_does_not_change_deduplication_result(spark):
    choice = random.Random(1).choice
    rows = [
        make_raw_row(choice([1, 2]), choice("AB"))
        | {"imdb_rating": choice([None, 7.0]), "oscars_won": choice([None, 0, 1])}
        | {
            name: choice([None, "x", "y"])
            for name in ("genres", "main_actors", "language")
        }
        for _ in range(60)
    ]
    raw_df = create_df(spark, rows, "movies_raw").repartition(5)
    for column in DEDUP_ORDER_COLUMNS[::3]:
        pruned_df = deduplicate_movies(raw_df, *MOVIE_KEY, column)
        assert collect_sorted(pruned_df) == collect_sorted(
            clean_movies(raw_df), *MOVIE_KEY, column
        )


def test_defaults_fill_names_and_amounts_but_not_lists_or_ratings(spark):
    movie = enrich_movies(
        create_cleaned_df(spark, make_raw_row(1, "Bare", country=" A|B "))
    ).first()
    assert (movie.director, movie.country, movie.language) == (
        "Unknown",
        "A|B",
        "Unknown",
    )
    assert (movie.runtime_mins, movie.oscars_won, movie.box_office_millions) == (
        0,
        0,
        0.0,
    )
    assert (movie.language_list, movie.imdb_rating) == (None, None)


def test_run_time_is_stored_in_utc(spark):
    run_time = datetime(2025, 3, 9, 12, tzinfo=timezone(timedelta(hours=9, minutes=30)))
    movies_df = clean_movies(
        create_df(spark, [make_raw_row(1, "A")], "movies_raw"), run_time
    )
    assert collect_sorted(movies_df, "dbt_updated_at") == [
        (run_time.astimezone(UTC).replace(tzinfo=None),)
    ]


BOUNDARIES = {
    classes.RATING_CATEGORY: {
        "No Rating": [None],
        "Average": [-0.1, 7.49],
        "Good": [7.5, 7.99],
        "Very Good": [8, 8.49],
        "Excellent": [8.5, 8.99],
        "Masterpiece": [9, 10.1],
    },
    classes.BOX_OFFICE_CATEGORY: {
        "Unknown": [None, -1, 0],
        "Modest": [1e-300, 99.9],
        "Hit": [100, 499.9],
        "Major Hit": [500, 999.9],
        "Blockbuster": [1000],
    },
    classes.OSCAR_CATEGORY: {
        "No Oscar": [None, -1, 0],
        "Oscar Winner (1-2)": [1, 2],
        "Oscar Winner (3-4)": [3, 4],
        "Oscar Winner (5+)": [5],
    },
    classes.RUNTIME_CATEGORY: {
        "Unknown": [None, -1, 0],
        "Very Short (<1.5 hours)": [1, 89],
        "Short (1.5-2 hours)": [90, 119],
        "Standard (2-2.5 hours)": [120, 149],
        "Long (2.5-3 hours)": [150, 179],
        "Epic (3+ hours)": [180],
    },
    classes.RELEASE_ERA: {
        "Classic Era (<1930)": [-1, 1929],
        "1930s": [1930, 1939],
        "2000s": [2000, 2009],
        "Modern Era (2010s+)": [2010, 9999],
    },
    classes.FILM_ERA: {
        "Classic Era": [1959],
        "New Hollywood Era": [1960, 1979],
        "Blockbuster Era": [1980, 1999],
        "Modern Era": [2000],
    },
    classes.CENTURY: {"20th Century": [0, 1999], "21st Century": [2000]},
    classes.DECADE_LABEL: {
        "Pre-1950s": [1949],
        "1950s": [1950],
        "2000s": [2009],
        "2010s+": [2010],
    },
}


@pytest.mark.parametrize(
    "ladder", BOUNDARIES, ids=lambda classifier: classifier.labels[0]
)
def test_category_boundaries(spark, ladder):
    cases = [
        (value, label)
        for label, values in BOUNDARIES[ladder].items()
        for value in values
    ]
    cases_df = create_df(spark, cases, "value double, label string")
    assert collect_sorted(cases_df.select("value", ladder("value"))) == collect_sorted(
        cases_df
    )


def test_decade_is_exact_for_negative_and_large_years(spark):
    cases = [
        (-11, -20),
        (-10, -10),
        (-1, -10),
        (0, 0),
        (1999, 1990),
        (2**62 + 1, 2**62 - 4),
    ]
    years_df = create_df(spark, cases, "year bigint, expected bigint")
    assert collect_sorted(years_df.select("year", decade("year"))) == cases


def test_split_names_trims_only_spaces_and_drops_empty_tokens(spark):
    raw_values = [" X|| Y  Z | |X ", "\tA|\u00a0", "|", None]
    names_df = create_df(spark, enumerate(raw_values, 1), "n int, names string")
    assert collect_sorted(names_df.select("n", split_names("names"))) == [
        (1, ["X", "Y  Z", "X"]),
        (2, ["\tA", "\u00a0"]),
        (3, []),
        (4, None),
    ]
