"""Snapshot history jobs over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.history import backfill, changes, quality
from reelmart.ingest.loading import build_raw_rows
from reelmart.sources.tables import read_table
from reelmart.sources.warehouse import create_temp_warehouse


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies added, removed or changed between consecutive snapshots."""
    return changes.diff_snapshots(_read_snapshots(spark, data_dir))


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that reloading the raw table from the delivery would add, remove or change."""
    incoming_raw = build_raw_rows(read_table(spark, data_dir, "landing_lines"))
    return changes.compute_reload_impact(
        read_table(spark, data_dir, "movies_raw"), incoming_raw
    )


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 movie dimension."""
    dimension_df = changes.build_scd2_dimension(_read_snapshots(spark, data_dir))
    return create_temp_warehouse(spark).replace("movie_history", dimension_df)


def snapshot_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality metrics for each snapshot."""
    return quality.compute_quality_trend(_read_snapshots(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest rank gains and the ten largest rank drops in each snapshot."""
    return changes.get_top_movers(_read_snapshots(spark, data_dir))


def fact_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table for all snapshots, then rebuild the latest, as a daily run would."""
    snapshots = _read_snapshots(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    backfill.backfill_fact(snapshots, warehouse)
    latest_snapshot_at = snapshots.agg(F.max(changes.SNAPSHOT_COLUMN)).first()[0]
    return backfill.backfill_fact(
        snapshots, warehouse, only=[latest_snapshot_at] if latest_snapshot_at else []
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_snapshots")
