"""Data quality metrics per snapshot, for detecting incomplete and duplicated loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lag

from reelmart.history.changes import SNAPSHOT_COLUMN
from reelmart.plans.staging import has_required_keys, deduplicate_movies
from reelmart.quality.report import has_out_of_range_rating


def compute_quality_trend(snapshots: DataFrame) -> DataFrame:
    """Return one row of quality metrics per snapshot, including snapshots with no valid rows."""
    raw_metrics = snapshots.groupBy(SNAPSHOT_COLUMN).agg(
        count("*").alias("raw_rows"),
        count_if(~has_required_keys()).alias("missing_key_rows"),
    )
    columns = ("movie_id", "imdb_rating", "rotten_tomatoes_pct")
    cleaned_by_snapshot = deduplicate_movies(
        snapshots, *columns, within=[SNAPSHOT_COLUMN]
    ).groupBy(SNAPSHOT_COLUMN)
    cleaned_metrics = cleaned_by_snapshot.agg(
        count("*").alias("movies"),
        (count("*") - count_distinct("movie_id")).alias("duplicate_ids"),
        count_if(has_out_of_range_rating()).alias("out_of_range"),
        avg("imdb_rating").alias("avg_rating"),
    )
    metrics = raw_metrics.join(cleaned_metrics, SNAPSHOT_COLUMN, "left")
    movie_count = col("movies")
    # The unpartitioned window is safe because there is only one row per snapshot.
    previous_movie_count = lag(movie_count).over(Window.orderBy(SNAPSHOT_COLUMN))
    return metrics.fillna(0, ["movies", "duplicate_ids", "out_of_range"]).select(
        *raw_metrics.columns,
        (col("raw_rows") - col("missing_key_rows") - movie_count).alias(
            "duplicate_rows"
        ),
        *cleaned_metrics.columns[1:],
        (movie_count - previous_movie_count).alias("movies_change"),
    )
