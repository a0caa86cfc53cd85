"""Landing and load queries that read from `data_dir` and write any output to a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.ingest import audit, landing, loading
from reelmart.session import run_concurrently
from reelmart.sources.tables import read_table
from reelmart.sources.warehouse import create_temp_warehouse


def land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the raw table as CSV, overwrite it and read it back. Also write a timestamped copy."""
    raw_df = read_table(spark, data_dir, "movies_raw")
    warehouse = create_temp_warehouse(spark)

    def land_and_overwrite() -> landing.LandedSnapshot:
        landing.land_snapshot(raw_df, warehouse)
        return landing.land_snapshot(raw_df, warehouse)

    jobs = [
        land_and_overwrite,
        lambda: landing.land_snapshot(raw_df, warehouse, keep=True),
    ]
    current_snapshot, _ = run_concurrently(spark, jobs)
    return landing.read_snapshot(spark, current_snapshot.location)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the size of each delivered file against the upload manifest."""
    manifest = read_table(spark, data_dir, "landing_files")
    return audit.audit_delivery(manifest, read_table(spark, data_dir, "landing_lines"))


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate files in the delivery, which cause duplicate rows in the raw table."""
    return audit.find_duplicate_files(read_table(spark, data_dir, "landing_lines"))


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivery, reload the raw table from the landed files and return it."""
    warehouse = create_temp_warehouse(spark)
    landing.land_delivery(read_table(spark, data_dir, "landing_lines"), warehouse)
    loading.reload_raw_table(landing.read_delivery(warehouse), warehouse)
    return loading.read_raw_table(warehouse)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines with their file ID, line number and rejection reason."""
    return loading.quarantine(
        read_table(spark, data_dir, "landing_lines"), create_temp_warehouse(spark)
    )


def load_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, loaded and rejected lines per delivered file."""
    return loading.summarize_files(read_table(spark, data_dir, "landing_lines"))
