"""Predict one attribute of a movie from its other attributes.

The models are linear. Spark fits them by tree-aggregating small partial sums, in a single pass
for the regressions, and they produce a finite prediction for any movie.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    signum,
    stddev_pop,
    when,
)

from reelmart.ml.evaluation import EvaluationResult, is_held_out
from reelmart.ml.features import FeatureEncoder
from reelmart.plans.staging import MOVIE_KEY
from reelmart.quality.report import RATING_RANGES, on_scale
from reelmart.sources.scratch import checkpoint

# L2 regularization strength, expressed as a number of neutral pseudo-observations. It prevents
# overfitting on rare genres and countries and has little effect on common ones.
PRIOR_SAMPLE_SIZE = 25
# exp(x) stays positive and finite for |x| up to this limit.
MAX_EXPONENT = 700
MAX_ITERATIONS = 1000


def estimate_metacritic(movies: DataFrame) -> EvaluationResult:
    """Add `predicted_score` for every movie and report test MAE against a train-mean baseline."""
    target = "metacritic_score"
    scored = _fit_and_score(
        movies, target, when(on_scale(target), col(target)), _fit_regressor
    )
    scored = scored.withColumn("estimate", _clip_estimate(*RATING_RANGES[target]))
    predictions = scored.select(
        *MOVIE_KEY, target, "split", col("estimate").alias("predicted_score")
    )
    return EvaluationResult(predictions, _compute_absolute_errors(scored))


def estimate_box_office(movies: DataFrame) -> EvaluationResult:
    """Add `predicted_millions` for every movie. The model and its errors are on a log scale."""
    target = "box_office_millions"
    scored = _fit_and_score(movies, target, ln(target), _fit_regressor)
    millions = exp(_clip_estimate(-MAX_EXPONENT, MAX_EXPONENT))
    predictions = scored.select(
        *MOVIE_KEY, target, "split", millions.alias("predicted_millions")
    )
    return EvaluationResult(predictions, _compute_absolute_errors(scored))


def estimate_oscar_chance(movies: DataFrame) -> EvaluationResult:
    """Add `win_probability` for every movie and report ROC AUC on the test set."""
    awards = col("oscars_won")
    scored = _fit_and_score(
        movies, "oscars_won", when(awards >= 0, signum(awards)), _fit_classifier
    )
    test = scored.filter(col("split") == "test")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="estimate")
    has_both_classes = test.agg(F.min("label") < F.max("label")).first()[0]
    predictions = scored.select(
        *MOVIE_KEY,
        col("label").cast("int").alias("won"),
        "split",
        col("estimate").alias("win_probability"),
    )
    return EvaluationResult(
        predictions,
        {"test_auc": evaluator.evaluate(test) if has_both_classes else None},
    )


def _fit_and_score(
    movies: DataFrame,
    target: str,
    label: Column,
    fit_fn: Callable[[FeatureEncoder, DataFrame, float], Column],
) -> DataFrame:
    """Fit a model and add `label`, `split`, `baseline` (the train mean) and `estimate` columns.

    With fewer than two distinct training labels, skip fitting and use the baseline as the estimate.
    """
    split = (
        when(label.isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    examples = checkpoint(
        movies.withColumns({"label": label.cast("double"), "split": split})
    )
    train = examples.filter(col("split") == "train")
    label_stats = train.agg(count("*"), avg("label"), F.min("label") < F.max("label"))
    train_size, label_mean, has_variance = label_stats.first()
    estimate = baseline = lit(label_mean or 0.0)
    if has_variance:
        estimate = fit_fn(
            FeatureEncoder(train, target), train, PRIOR_SAMPLE_SIZE / train_size
        )
    return examples.withColumns({"baseline": baseline, "estimate": estimate})


def _fit_regressor(
    features: FeatureEncoder, train: DataFrame, penalty: float
) -> Column:
    # MLlib divides the penalty by the standard deviation of the labels.
    label_stddev = train.agg(stddev_pop("label")).first()[0]
    estimator = LinearRegression(regParam=penalty * label_stddev, standardization=False)
    model = estimator.fit(features.vectors(train))
    return features.weighted_sum(model.intercept, model.coefficients)


def _fit_classifier(
    features: FeatureEncoder, train: DataFrame, penalty: float
) -> Column:
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(features.vectors(train))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The award model did not converge in {MAX_ITERATIONS} iterations"
        )
    return 1 / (1 + exp(-features.weighted_sum(model.intercept, model.coefficients)))


def _clip_estimate(lower: float, upper: float) -> Column:
    return least(greatest("estimate", lit(lower)), lit(upper))


def _compute_absolute_errors(scored: DataFrame) -> dict[str, float | None]:
    errors = scored.filter(col("split") == "test").agg(
        avg(F.abs(col("estimate") - col("label"))).alias("test_error"),
        avg(F.abs(col("baseline") - col("label"))).alias("baseline_error"),
    )
    return errors.first().asDict()
