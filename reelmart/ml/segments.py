"""K-means segmentation of movies, a learned alternative to the fixed business categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, ln, stddev_pop, when

from reelmart.plans.staging import MOVIE_KEY
from reelmart.quality.report import on_scale
from reelmart.sources.scratch import checkpoint

SEGMENT_COLUMNS = (
    "imdb_rating",
    "rotten_tomatoes_pct",
    "runtime_mins",
    "box_office_millions",
)
MAX_ITERATIONS = 1000


def segment_movies(
    movies: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a 1-based `segment` to movies with valid ratings, runtime and box office, else null.

    Box office is log-transformed, and all four features are standardised to weight them equally.
    """
    has_valid_ratings = on_scale("imdb_rating") & on_scale("rotten_tomatoes_pct")
    has_valid_amounts = (col("runtime_mins") > 0) & (col("box_office_millions") > 0)
    prepared = checkpoint(
        movies.withColumns(
            {
                "eligible": (has_valid_ratings & has_valid_amounts).eqNullSafe(True),
                "box_office_millions": ln("box_office_millions"),
            }
        )
    )
    eligible = prepared.filter("eligible")
    means, stddevs = eligible.agg(
        array(*map(avg, SEGMENT_COLUMNS)), array(*map(stddev_pop, SEGMENT_COLUMNS))
    ).first()
    default_segments = prepared.select(
        *MOVIE_KEY, "eligible", when(col("eligible"), 1).alias("segment")
    )
    if not any(stddevs):
        return default_segments

    scaled = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(SEGMENT_COLUMNS, means, stddevs, strict=True)
    )
    features_df = eligible.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01).fit(
        features_df
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The segments did not settle in {MAX_ITERATIONS} iterations"
        )
    segment = (col("prediction") + 1).alias("segment")
    assigned = model.transform(features_df).select(*MOVIE_KEY, "eligible", segment)
    return assigned.unionByName(default_segments.filter("NOT eligible"))
