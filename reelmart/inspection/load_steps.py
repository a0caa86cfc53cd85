"""Inspect the steps that load CSV lines into the raw table and publish views and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from reelmart.ingest import loading
from reelmart.plans.inputs import read_raw
from reelmart.plans.layers import publish_views
from reelmart.plans.queries import stg_movies_cleaned, stg_movies_enriched
from reelmart.sources.schemas import DATA_COLUMNS, SCHEMAS
from reelmart.sources.tables import read_table
from reelmart.sources.warehouse import create_temp_warehouse


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line with its `fields` array, which is null if the quoting is malformed."""
    return loading.split_lines(_read_landing_lines(spark, data_dir))


def field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with the expected field count as string columns, with null tokens set to null."""
    fields_df = loading.normalize_null_fields(_read_landing_lines(spark, data_dir))
    columns = (
        col("fields")[index].alias(name) for index, name in enumerate(DATA_COLUMNS)
    )
    return fields_df.filter(size("fields") == len(DATA_COLUMNS)).select(
        *loading.LINEAGE_COLUMNS, *columns
    )


def loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed values and lineage columns of the lines that pass validation."""
    return loading.select_valid_rows(
        loading.parse_lines(_read_landing_lines(spark, data_dir))
    )


def stamped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows a load would write, including `loaded_at`, without writing them."""
    return loading.build_raw_rows(_read_landing_lines(spark, data_dir))


def preserved_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an existing raw table after `create_if_absent`, which must leave it unchanged."""
    warehouse = create_temp_warehouse(spark)
    warehouse.replace(loading.RAW_TABLE, read_raw(spark, data_dir))
    warehouse.create_if_absent(loading.RAW_TABLE, SCHEMAS[loading.RAW_TABLE])
    return loading.read_raw_table(warehouse)


def reloaded_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after a full reload has overwritten all of its existing rows."""
    warehouse = create_temp_warehouse(spark)
    warehouse.replace(loading.RAW_TABLE, read_raw(spark, data_dir))
    loading.reload_raw_table(_read_landing_lines(spark, data_dir), warehouse)
    return loading.read_raw_table(warehouse)


def cleaned_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only `stg_movies_cleaned` as a view for ad hoc SQL queries and return the view."""
    view_name = "stg_movies_cleaned"
    return publish_views({view_name: stg_movies_cleaned(spark, data_dir)})[view_name]


def enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store `stg_movies_enriched`, so that repeated looks at it don't clean the raw table again."""
    enriched = stg_movies_enriched(spark, data_dir)
    return create_temp_warehouse(spark).replace("stg_movies_enriched", enriched)


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
