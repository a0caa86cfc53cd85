"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.sources.schemas import SCHEMAS

LOADED_AT = datetime(2025, 3, 1, 6)
DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_dir(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_raw_row(
    rank: int | None, title: str | None, year: int | None = 2000, **overrides: object
) -> dict:
    """Build a raw movie row. Omitted columns are null."""
    return {
        "rank": rank,
        "title": title,
        "year": year,
        "loaded_at": LOADED_AT,
        **overrides,
    }


def update(
    update_id: int, hour: int, rank: int | None, title: str | None, **overrides: object
) -> dict:
    """Build a movie update row whose `changed_at` and `loaded_at` default to the given hour."""
    timestamp = datetime(2025, 3, 2, hour)
    change_metadata = {
        "update_id": update_id,
        "changed_at": timestamp,
        "is_deleted": False,
        "loaded_at": timestamp,
    }
    return make_raw_row(rank, title) | change_metadata | overrides


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is an input table name or a DDL string."""
    struct = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct), struct)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet, empty unless rows are given, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(
    sql: str, data_dir: str, **views: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema and sorted rows. `views` override input tables."""
    with duckdb.connect() as connection:
        parquet_sources = {
            name: f"FROM '{data_dir}/{name}.parquet'"
            for name in SCHEMAS
            if name not in views
        }
        for name, definition in (parquet_sources | views).items():
            connection.execute(f"CREATE TABLE {name} AS {definition}")
        schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema_rows
        ]
        return columns, _sort_rows(connection.sql(sql).fetchall())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, **views: str) -> None:
    """Assert that schema and rows match the SQL. Extra trailing columns must share one run timestamp."""
    columns, expected = run_sql(sql, data_dir, **views)
    n_columns = len(columns)
    assert df.dtypes[:n_columns] == columns
    assert {dtype for _, dtype in df.dtypes[n_columns:]} <= {"timestamp_ntz"}
    actual = collect_sorted(df)
    run_timestamps = {value for row in actual for value in row[n_columns:]}
    assert len(run_timestamps) <= 1 and None not in run_timestamps
    assert_same_rows([row[:n_columns] for row in actual], expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality, tolerating floating-point error from different summation orders."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=floats_last_key)
