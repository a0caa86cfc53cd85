"""Queries that replay an input table from `data_dir` through each streaming job in chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.plans.inputs import read_raw
from reelmart.sources.tables import read_table
from reelmart.sources.warehouse import create_temp_warehouse
from reelmart.streaming import corrections, entries, monitors
from reelmart.streaming.base import StreamJob
from reelmart.streaming.replay import load_order_column, replay


def stream_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing lines in file order, exactly once across restarts."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    return replay(
        entries.LineLoader(create_temp_warehouse(spark)), lines_df, col("file_id")
    )


def stream_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the best entry per movie as raw rows arrive out of order."""
    job = entries.BestEntries(create_temp_warehouse(spark))
    return replay(job, read_raw(spark, data_dir), F.hash("rank", "title"))


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late and duplicate corrections into the catalogue as they arrive."""
    return _replay_updates(
        corrections.CatalogueMerger(create_temp_warehouse(spark)), data_dir
    )


def stream_box_office_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain box office totals per decade as corrections update and delete movies."""
    return _replay_updates(
        corrections.LiveDecadeReport(create_temp_warehouse(spark)), data_dir
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections with missing keys, out-of-range ratings or late arrival per hour."""
    return _replay_updates(
        monitors.HourlyQuality(create_temp_warehouse(spark)), data_dir
    )


def stream_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genres, people, countries and languages that appear only in corrections."""
    return _replay_updates(
        monitors.UnknownNames(create_temp_warehouse(spark)), data_dir
    )


def _replay_updates(job: StreamJob, data_dir: str) -> DataFrame:
    spark = job.warehouse.spark
    job.prepare(lambda: read_raw(spark, data_dir))
    return replay(
        job, read_table(spark, data_dir, "movie_updates"), load_order_column()
    )
