"""Register the warehouse in the Spark catalog so that any session can query it by name.

A target has the schemas `<target>_raw`, `<target>_staging` and `<target>_marts`. Its tables are
external, so publishing moves no data. With a metastore they persist across applications; without
one they are shared by the current application's sessions. A session that has read a table keeps
seeing that version until it runs REFRESH TABLE.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.ingest.loading import RAW_TABLE
from reelmart.plans import layers
from reelmart.plans.marts import MART_TABLES
from reelmart.plans.views import build_staging_view_sql
from reelmart.quality.report import EXPECTED_MOVIE_COUNT
from reelmart.sources.filesystem import qualify_path
from reelmart.sources.schemas import SCHEMAS
from reelmart.sources.tables import create_literal_df
from reelmart.sources.warehouse import Warehouse

LAYERS = ("raw", "staging", "marts")


def publish(
    warehouse: Warehouse, target: str, expected_movies: int = EXPECTED_MOVIE_COUNT
) -> None:
    """Register the raw table, staging views and current mart build in the target's schemas."""
    spark = warehouse.spark
    schemas = _get_schema_names(target)
    build = layers.get_current_build(warehouse)
    for schema in schemas.values():
        location = _quote_location(spark, warehouse.path(f"schemas/{schema}"))
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")

    raw_table = f"{schemas['raw']}.{RAW_TABLE}"
    _register_external_table(
        spark, raw_table, warehouse.location(RAW_TABLE), SCHEMAS[RAW_TABLE]
    )
    for name, query in build_staging_view_sql(
        raw_table, schemas["staging"], expected_movies
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {schemas['staging']}.{name} AS {query}")
    for name, df in layers.read_tables(build, MART_TABLES).items():
        _register_external_table(
            spark, f"{schemas['marts']}.{name}", build.location(name), df.schema
        )


def describe_target(spark: SparkSession, target: str) -> DataFrame:
    """Return (layer, relation, kind, column_names, row_count) for the target's tables and views."""
    relations, records = {}, []
    for layer, schema in _get_schema_names(target).items():
        for table in spark.catalog.listTables(schema):
            if not table.isTemporary:
                relations[table.name] = df = spark.table(f"{schema}.{table.name}")
                kind = "view" if table.tableType == "VIEW" else "table"
                records.append(
                    dict(
                        layer=layer,
                        relation=table.name,
                        kind=kind,
                        column_names=df.columns,
                    )
                )
    schema_ddl = (
        "layer string, relation string, kind string, column_names array<string>"
    )
    catalog_df = create_literal_df(spark, records, schema_ddl)
    return catalog_df.join(layers.count_rows(relations), "relation").select(
        *catalog_df.columns, "row_count"
    )


def _get_schema_names(target: str) -> Mapping[str, str]:
    if not re.fullmatch(r"[A-Za-z]\w*", target, re.ASCII):
        raise ValueError(
            f"A target is named with letters, digits and underscores, not {target!r}"
        )
    return {layer: f"{target}_{layer}" for layer in LAYERS}


def _quote_location(spark: SparkSession, path: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", qualify_path(spark, path)) + "'"


def _register_external_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Create an external table, or update its location in place so readers never see it missing."""
    location = _quote_location(spark, path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    else:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {location}"
        )
