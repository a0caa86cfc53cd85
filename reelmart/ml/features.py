"""Encode movie attributes as features for a linear model."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    explode,
    from_json,
    lit,
    pmod,
    transform,
    try_element_at,
    xxhash64,
)

from reelmart.functions.text import split_distinct_names


class NumericFeature(NamedTuple):
    """A SQL expression over one column, its valid range and a typical value used for centring."""

    expression: str
    lowest: float
    typical: float
    highest: float


NUMERIC_FEATURES = {
    "release_year": NumericFeature("release_year", 1880, 1995, 2100),
    "imdb_rating": NumericFeature("imdb_rating", 1, 7, 10),
    "rotten_tomatoes_pct": NumericFeature("rotten_tomatoes_pct", 0, 70, 100),
    "metacritic_score": NumericFeature("metacritic_score", 0, 60, 100),
    "runtime_mins": NumericFeature("runtime_mins", 30, 115, 300),
    "oscars_won": NumericFeature("log1p(oscars_won)", 0, 0, 3),
    "box_office_millions": NumericFeature("ln(box_office_millions)", -7, 2.5, 9),
}
TAG_COLUMNS = ("genres_raw", "country_raw")
FEATURE_COLUMNS = (*NUMERIC_FEATURES, *TAG_COLUMNS)
# Genres and countries are hashed into this many buckets, which bounds the model size.
NUM_HASH_BUCKETS = 1 << 20


class FeatureEncoder:
    """Encode all numeric features except `target`, and multi-hot encode genres and countries.

    Only genres and countries seen in training get a feature. A missing or out-of-range numeric
    value is imputed with the typical value and sets that feature's missing indicator.
    """

    def __init__(self, train: DataFrame, target: str):
        self._numbers: list[str] = []
        for name, (expr, lower, typical, upper) in NUMERIC_FEATURES.items():
            if name != target:
                in_range = f"{expr} BETWEEN {lower} AND {upper}"
                self._numbers.append(f"if({in_range}, {expr} - {typical}D, 0)")
                self._numbers.append(f"if({in_range}, 0D, 1)")
        self._tags = array_distinct(concat(*map(_hash_tags, TAG_COLUMNS)))
        observed_buckets = train.select(explode(self._tags).alias("slot")).distinct()
        self._vocabulary = sorted(row.slot for row in observed_buckets.collect()) or [
            ""
        ]

    def vectors(self, examples: DataFrame) -> DataFrame:
        """Return (label, features) rows for training."""
        numeric_columns = {
            f"number_{i}": F.expr(expr) for i, expr in enumerate(self._numbers)
        }
        vectorizer = CountVectorizerModel.from_vocabulary(
            self._vocabulary, "tags", "tag_flags"
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_columns, "tag_flags"], outputCol="features"
        )
        prepared = examples.withColumns({**numeric_columns, "tags": self._tags})
        return assembler.transform(vectorizer.transform(prepared)).select(
            "label", "features"
        )

    def weighted_sum(self, intercept: float, coefficients: Sequence[float]) -> Column:
        """Return a fitted model as a column expression, so scoring needs no vectors or MLlib."""
        weights = [float(weight) for weight in coefficients]
        terms = (f"{weight}D * {expr}" for weight, expr in zip(weights, self._numbers))
        weights_by_tag = dict(
            zip(self._vocabulary, weights[len(self._numbers) :], strict=True)
        )
        tag_weights = from_json(lit(json.dumps(weights_by_tag)), "map<string, double>")
        return F.expr(" + ".join(terms)) + aggregate(
            self._tags,
            lit(intercept),
            lambda acc, tag: acc + coalesce(try_element_at(tag_weights, tag), lit(0.0)),
        )


def _hash_tags(tag_list: str) -> Column:
    """Hash each tag with its column name, so a genre and a country with the same name differ."""
    return transform(
        coalesce(split_distinct_names(tag_list), array()),
        lambda name: pmod(xxhash64(lit(tag_list), name), lit(NUM_HASH_BUCKETS)).cast(
            "string"
        ),
    )
