"""Tests for the ML models, evaluated on held-out movies."""

import logging
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reelmart.ml import estimates, queries, recommend, segments
from reelmart.ml.evaluation import is_held_out
from reelmart.plans.inputs import read_movies
from reelmart.plans.staging import MOVIE_COLUMNS, MOVIE_KEY, clean_movies
from tests.support import make_raw_row, create_df, collect_sorted, get_sample_dir

ESTIMATORS = {
    "metacritic_score": estimates.estimate_metacritic,
    "box_office_millions": estimates.estimate_box_office,
    "oscars_won": estimates.estimate_oscar_chance,
}


@pytest.fixture
def movies(spark, odd_dir):
    return read_movies(spark, odd_dir, *MOVIE_COLUMNS)


def get_actual_and_predicted(rows, split):
    """Return the actual and predicted values for a split as two arrays."""
    return np.array([(row[2], row[4]) for row in rows if row[3] == split]).T


def test_metacritic_model_beats_mean_baseline(movies):
    result = estimates.estimate_metacritic(movies)
    rows = collect_sorted(result.rows)
    actual, predicted = get_actual_and_predicted(rows, "test")
    errors = {
        "test_error": np.abs(actual - predicted).mean(),
        "baseline_error": np.abs(
            actual - get_actual_and_predicted(rows, "train")[0].mean()
        ).mean(),
    }
    assert result.metrics == pytest.approx(errors)
    assert errors["test_error"] <= 0.7 * errors["baseline_error"]
    assert all(0 <= row[4] <= 100 for row in rows)
    assert [row[3] for row in rows] == [
        "unlabelled" if score not in range(101) else "train" if movie_id % 5 else "test"
        for _, _, score, movie_id in collect_sorted(
            movies, *MOVIE_KEY, "metacritic_score", "movie_id"
        )
    ]


def test_box_office_model_beats_mean_baseline_and_logs_metrics(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "reelmart"):
        rows = collect_sorted(queries.predict_box_office(spark, odd_dir))
    assert "test_error" in caplog.text and "baseline_error" in caplog.text
    actual, predicted = np.log(get_actual_and_predicted(rows, "test"))
    baseline = np.log(get_actual_and_predicted(rows, "train")[0]).mean()
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - baseline).mean()
    assert all(0 < row[4] < math.inf for row in rows)


def test_oscar_model_meets_auc_threshold_and_is_calibrated(movies):
    result = estimates.estimate_oscar_chance(movies)
    rows = collect_sorted(result.rows)
    labels, probabilities = get_actual_and_predicted(rows, "test")
    auc = (
        np.sign(
            probabilities[labels == 1, None] - probabilities[None, labels == 0]
        ).mean()
        + 1
    ) / 2
    assert auc >= 0.7 and result.metrics["test_auc"] == pytest.approx(auc, abs=0.01)
    labels, probabilities = get_actual_and_predicted(rows, "train")
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.03)
    assert all(0 <= row[4] <= 1 for row in rows)


@pytest.mark.parametrize("target", ESTIMATORS)
def test_held_out_labels_do_not_leak_into_predictions(movies, target):
    relabelled_df = movies.withColumn(
        target, when(is_held_out(), 3).otherwise(col(target))
    )
    before, after = (
        collect_sorted(ESTIMATORS[target](df).rows) for df in (movies, relabelled_df)
    )
    assert [row[4] for row in after] == pytest.approx(
        [row[4] for row in before], rel=1e-9
    )


@pytest.mark.parametrize("target", ESTIMATORS)
@pytest.mark.parametrize("labels", [[None], [4, 4], [0, 1, 5]], ids=str)
def test_tiny_dataset_produces_finite_predictions(spark, target, labels):
    rows = [
        make_raw_row(rank, f"M{rank}", **{target: label})
        for rank, label in enumerate(labels, 1)
    ]
    result = ESTIMATORS[target](clean_movies(create_df(spark, rows, "movies_raw")))
    assert [math.isfinite(row[4]) for row in collect_sorted(result.rows)] == [
        True
    ] * len(labels)
    assert set(result.metrics.values()) == {None}


def test_segments_have_low_within_cluster_variance(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = collect_sorted(queries.movie_segments(spark, data_dir))
    movies_df = read_movies(spark, data_dir, *MOVIE_KEY, *segments.SEGMENT_COLUMNS)
    imdb, rotten_tomatoes, runtime, box_office = np.array(
        [row[2:] for row in collect_sorted(movies_df)], float
    ).T
    eligible = (
        (abs(imdb - 5) <= 5)
        & (abs(rotten_tomatoes - 50) <= 50)
        & (runtime > 0)
        & (box_office > 0)
    )
    assert [(row[2], row[3] is not None) for row in rows] == [
        (flag, flag) for flag in eligible
    ]

    features = np.column_stack([imdb, rotten_tomatoes, runtime, box_office])[eligible]
    features[:, 3] = np.log(features[:, 3])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([row[3] - 1 for row in rows if row[2]])
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert set(assignments) == set(range(6))
    assert squared_distances[np.arange(len(assignments)), assignments].mean() <= 2.1
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95


def test_identical_features_share_segment_and_ineligible_movies_get_null(spark):
    features = dict(zip(segments.SEGMENT_COLUMNS, (7.1, 70, 100, 0.3), strict=True))
    rows = [
        make_raw_row(1, "A", **features),
        make_raw_row(2, "B", **features),
        make_raw_row(3, "C"),
    ]
    rows.append(make_raw_row(4, "D", **features | {"box_office_millions": 0.0}))
    result_df = segments.segment_movies(
        clean_movies(create_df(spark, rows, "movies_raw"))
    )
    assert collect_sorted(result_df, "eligible", "segment") == [
        *[(False, None)] * 2,
        *[(True, 1)] * 2,
    ]


def test_recommendations_exclude_known_actors_and_meet_hit_rate_threshold(movies):
    train_actors, test_actors, candidates = defaultdict(set), defaultdict(set), set()
    for movie_id, *raw_credits in collect_sorted(
        movies, "movie_id", "director_raw", "actors_raw"
    ):
        directors, cast = (
            {name.strip(" ") for name in (names or "").split("|")} - {"", "Unknown"}
            for names in raw_credits
        )
        candidates |= cast if movie_id % 5 else set()
        for director in directors if cast else ():
            (train_actors if movie_id % 5 else test_actors)[director] |= cast

    result = recommend.recommend_actors(movies)
    rows = collect_sorted(result.rows)
    recommended = defaultdict(set)
    for director, _, actor in rows:
        recommended[director].add(actor)
    assert [row[:2] for row in rows] == [
        (d, n) for d in sorted(train_actors) for n in range(1, 6)
    ]
    assert all(
        len(recommended[d] & (candidates - train_actors[d])) == 5 for d in train_actors
    )
    hits = [
        bool(recommended[d] & test_actors[d])
        for d in train_actors
        if test_actors[d] & (candidates - train_actors[d])
    ]
    assert (
        result.metrics["hit_rate"] == pytest.approx(np.mean(hits))
        and np.mean(hits) >= 0.2
    )
    assert (
        collect_sorted(recommend.recommend_actors(movies.filter(~is_held_out())).rows)
        == rows
    )


def test_recommendations_fall_back_to_unconnected_actors_until_candidates_are_exhausted(
    spark,
):
    casts = [
        (1, "D", "A|B"),
        (2, "E", "A|B|C"),
        (3, None, "X"),
        (4, "F", None),
        (5, "D", "Y"),
    ]
    movies_df = create_df(
        spark, casts, "movie_id bigint, director_raw string, actors_raw string"
    )
    recommendations_df = recommend.recommend_actors(movies_df).rows
    assert collect_sorted(recommendations_df) == [
        ("D", 1, "C"),
        ("D", 2, "X"),
        ("E", 1, "X"),
    ]


def test_genre_and_country_features_do_not_collide(spark):
    # Each of 80 names raises the score as a genre and lowers it as a country.
    rows = [
        make_raw_row(
            5 * n + 1,
            f"M{n}",
            metacritic_score=score,
            **{column: f"Name {n // 2 % 80}"},
        )
        for n, (column, score) in enumerate([("genres", 80), ("country", 20)] * 80 * 30)
    ]
    result = estimates.estimate_metacritic(
        clean_movies(create_df(spark, rows, "movies_raw"))
    )
    assert all(abs(row[4] - row[2]) < 20 for row in collect_sorted(result.rows))
