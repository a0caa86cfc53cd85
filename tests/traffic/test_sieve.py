import pytest

from reelmart.operators import sieve
from reelmart.plans.staging import MOVIE_COLUMNS, deduplicate_movies
from tests.support import make_raw_row, create_df, collect_sorted
from tests.traffic.support import generate_raw_rows


@pytest.mark.parametrize("words", [2, sieve.SIEVE_WORDS])
def test_prefilter_preserves_deduplication_result_despite_hash_collisions(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    rows = generate_raw_rows(400)
    duplicates = [
        row | {"title": f"{row['title']} (dup)", "rank": 50} for row in rows[:100]
    ]
    raw_df = create_df(
        spark, [*rows, *duplicates, *rows[90:110], make_raw_row(1, None)], "movies_raw"
    )
    expected = collect_sorted(deduplicate_movies(raw_df, *MOVIE_COLUMNS))
    assert (
        collect_sorted(deduplicate_movies(raw_df, *MOVIE_COLUMNS, sieved=True))
        == expected
    )
