"""Read the input tables and build small DataFrames from in-memory rows."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from reelmart.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or a directory) with its declared schema."""
    if not data_dir:
        raise ValueError(f"No source folder is given for table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str | StructType
) -> DataFrame:
    """Embed a few rows in the plan as a literal. Unlike `createDataFrame`, starts no Python worker."""
    array_type = (
        f"array<struct<{schema}>>" if isinstance(schema, str) else ArrayType(schema)
    )
    literal = from_json(lit(json.dumps(list(rows))), array_type, {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(literal))
