"""End-to-end query tests on skewed data.

A hot id, a duplicated row and a hot name each account for a third of the raw table.
"""

import pyarrow.parquet as pq
import pytest

from reelmart.analytics import queries as analytics
from reelmart.matching import queries as matching
from reelmart.plans import queries as plans
from reelmart.quality import queries as quality
from reelmart.specs import build_spec_sql
from tests.support import assert_matches_sql, make_raw_row, get_sample_dir, write_tables


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    sample_rows = pq.read_table(
        f"{get_sample_dir('sf0.01')}/movies_raw.parquet"
    ).to_pylist()[:4500]
    hot_id_rows = [row | {"rank": 7} for row in sample_rows[0::3]]
    hot_name_rows = [
        row
        | {
            "year": 2024,
            "director": "House Name",
            "main_actors": f"Star|Extra {n % 700}|E{n}",
        }
        for n, row in enumerate(sample_rows[1::3])
    ]
    duplicate_rows = [make_raw_row(1, "Untitled", genres="Drama")] * 1500
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        movies_raw=hot_id_rows + hot_name_rows + duplicate_rows,
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.bridge_movie_director,
        quality.removed_duplicates,
        analytics.top_box_office,
        analytics.genre_country_matrix,
        analytics.director_scorecard,
        analytics.director_actor_collaborations,
        analytics.yearly_box_office_trend,
        matching.near_duplicate_titles,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_spec_without_broadcast_joins(
    spark, skewed_dir, as_if_large, query
):
    assert_matches_sql(
        query(spark, skewed_dir), build_spec_sql(query.__name__), skewed_dir
    )
