"""The train/test split and the result type for model evaluation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class EvaluationResult(NamedTuple):
    """A model's output and metrics. A metric is None if the test set cannot provide it."""

    rows: DataFrame
    metrics: dict[str, float | None]


def is_held_out() -> Column:
    """Flag a deterministic 20% of movies as the test set, which is scored but never trained on."""
    return col("movie_id") % 5 == 0
