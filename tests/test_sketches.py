"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from reelmart.analytics import queries, sketches
from reelmart.specs import build_spec_sql
from tests.support import collect_sorted, run_sql, get_sample_dir


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.01")


def test_distinct_people(spark, data_dir):
    roles = {"dim_actors": "actor", "dim_directors": "director"}
    sql = (
        f"SELECT dimension, release_year, name FROM ({build_spec_sql('name_mentions')})"
    )
    names_by_group = defaultdict(list)
    for dimension, year, name in run_sql(sql, data_dir)[1]:
        for period in (("year", year), ("decade", year // 10 * 10), ("all", 0)):
            if dimension in roles:
                names_by_group[roles[dimension], *period].append(name)

    estimates = collect_sorted(queries.approx_distinct_people(spark, data_dir))
    assert [row[:4] for row in estimates] == sorted(
        (*key, len(names)) for key, names in names_by_group.items()
    )
    for *key, _, approx_count in estimates:
        exact_count = len(set(names_by_group[tuple(key)]))
        assert approx_count >= 1 and abs(approx_count - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_measure_quantiles(spark, data_dir):
    measures = sketches.QUANTILE_MEASURES
    sql = f"SELECT release_year, {', '.join(measures)} FROM ({build_spec_sql('stg_movies_cleaned')})"
    groups = defaultdict(list)
    for year, *values in run_sql(sql, data_dir)[1]:
        for measure, value in zip(measures, values, strict=True):
            if value is not None:
                groups[year // 10 * 10, measure].append(value)

    estimates = collect_sorted(queries.approx_measure_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for decade, measure, n, *quantiles in estimates:
        values = groups[decade, measure]
        for p, quantile in zip(sketches.QUANTILES.values(), quantiles, strict=True):
            assert quantile in values
            assert sum(value < quantile for value in values) <= (p + 0.005) * n + 1
            assert sum(value <= quantile for value in values) >= (p - 0.005) * n - 1


def assert_frequent_people(raw_df):
    raw_rows = collect_sorted(raw_df, "main_actors", "director")
    results = collect_sorted(sketches.estimate_frequent_people(raw_df))
    for column_index, role in enumerate(("actor", "director")):
        tokens = (
            token.strip(" ")
            for row in raw_rows
            for token in (row[column_index] or "").split("|")
        )
        exact_counts = Counter(filter(None, tokens))
        total = exact_counts.total()
        estimates = {
            row[1]: row[2] for row in results if (row[0], row[3]) == (role, total)
        }
        assert {
            name for name, count in exact_counts.items() if count >= total / 1000
        } <= set(estimates)
        for name, approx_count in estimates.items():
            assert (
                exact_counts[name] >= total / 2000
                and abs(approx_count - exact_counts[name]) <= total / 2000
            )


def test_frequent_people(spark, data_dir):
    assert_frequent_people(queries.read_raw(spark, data_dir))


def test_frequent_people_when_cardinality_exceeds_sketch_capacity(spark):
    assert_frequent_people(
        spark.range(200_000, numPartitions=5).selectExpr(
            "concat('Extra ', id, '|Star ', int(sqrt(id * 2))) AS main_actors",
            "concat('Director ', if(id % 3 = 0, 0, id)) AS director",
        )
    )
