"""Load delivered CSV lines by column position, skipping malformed lines.

Each line is parsed independently, so an unclosed quote never affects the next line and large
deliveries load without a shuffle.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    transform,
    when,
)

from reelmart.functions.clock import timestamp_literal
from reelmart.functions.delimited import (
    null_if_token,
    parse_bigint,
    parse_double,
    split_fields,
)
from reelmart.sources.schemas import DATA_COLUMNS, DATA_FIELDS, SCHEMAS, TEXT_LIMITS
from reelmart.sources.sizes import repartition_if_small
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLE = "movies_raw"
QUARANTINE_TABLE = "load_rejects"
LINEAGE_COLUMNS = ("file_id", "line_no")
NUMBER_PARSERS = {"bigint": parse_bigint, "double": parse_double}


def is_data_line() -> Column:
    """Match non-header lines. Line 1 of each file is the header, regardless of its content."""
    return col("line_no") != 1


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each data line into a `fields` array, which is null if the quoting is malformed."""
    data_lines = repartition_if_small(lines.filter(is_data_line()), *LINEAGE_COLUMNS)
    return data_lines.withColumn("fields", split_fields(col("line")))


def normalize_null_fields(lines: DataFrame) -> DataFrame:
    """Split each data line into `fields` and replace null tokens with nulls."""
    return split_lines(lines).withColumn("fields", transform("fields", null_if_token))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed columns and a `fault` column, which is null for valid lines.

    `fault` is a struct of the error `reason` and the `column_name` of the first invalid field.
    """
    errors = [
        _parse_error_when(
            f"NOT array_size(fields) <=> {len(DATA_COLUMNS)}", "bad_shape"
        )
    ]
    for index, name in enumerate(DATA_COLUMNS):
        if name in TEXT_LIMITS:
            errors.append(
                _parse_error_when(
                    f"length({name}) > {TEXT_LIMITS[name]}", "too_long", name
                )
            )
        else:
            parse_failed = f"{name} IS NULL AND get(fields, {index}) IS NOT NULL"
            errors.append(_parse_error_when(parse_failed, "bad_number", name))
    # explode() blocks predicate pushdown. Without it, a filter on `fault` is pushed below the
    # parsing step and splits the line again for every field it references.
    first_error = explode(array(coalesce(*errors))).alias("fault")
    return _add_typed_columns(normalize_null_fields(lines)).select(
        *LINEAGE_COLUMNS, "line", *DATA_COLUMNS, first_error
    )


def _add_typed_columns(lines: DataFrame) -> DataFrame:
    """Add a typed column for each element of `fields`. Unparseable numbers become null."""
    columns = {
        name: expr(f"get(fields, {index})") for index, name in enumerate(DATA_COLUMNS)
    }
    # Parse one array per numeric type to keep the query plan and generated code small.
    for type_name, parser in NUMBER_PARSERS.items():
        names = [
            field.name
            for field in DATA_FIELDS
            if field.dataType.simpleString() == type_name
        ]
        raw_values = array(*(columns[name] for name in names))
        lines = lines.withColumn(f"{type_name}s", transform(raw_values, parser))
        columns |= {
            name: col(f"{type_name}s")[index] for index, name in enumerate(names)
        }
    return lines.withColumns(columns)


def _parse_error_when(
    condition: str, reason: str, column_name: str | None = None
) -> Column:
    column_literal = f"'{column_name}'" if column_name else "NULL"
    return expr(
        f"if({condition}, struct('{reason}' AS reason, {column_literal} AS column_name), NULL)"
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the lineage columns and typed values of the valid lines."""
    return parsed_df.filter(isnull("fault")).select(*LINEAGE_COLUMNS, *DATA_COLUMNS)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return (file_id, line_no, line, reason, column_name) for the rejected lines."""
    return parsed_df.filter(isnotnull("fault")).select(
        *LINEAGE_COLUMNS, "line", "fault.*"
    )


def build_raw_rows(lines: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Convert the valid lines to raw table rows with a `loaded_at` timestamp."""
    return select_valid_rows(parse_lines(lines)).select(
        *DATA_COLUMNS, timestamp_literal(run_time).alias("loaded_at")
    )


def reload_raw_table(
    lines: DataFrame, warehouse: Warehouse, run_time: datetime | None = None
) -> int:
    """Overwrite the raw table with the valid lines and return its row count."""
    warehouse.create_if_absent(RAW_TABLE, SCHEMAS[RAW_TABLE])
    total_records = warehouse.replace(
        RAW_TABLE, build_raw_rows(lines, run_time)
    ).count()
    log.info("%s holds %d records", warehouse.path(RAW_TABLE), total_records)
    return total_records


def read_raw_table(warehouse: Warehouse) -> DataFrame:
    """Read the rows from the last full load and any subsequent streaming appends."""
    reader = warehouse.spark.read.schema(SCHEMAS[RAW_TABLE])
    return reader.parquet(warehouse.location(RAW_TABLE), recursiveFileLookup=True)


def quarantine(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the rejected lines and return them."""
    return warehouse.replace(
        QUARANTINE_TABLE, select_rejected_lines(parse_lines(lines))
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return parsed, loaded and rejected counts, the first error line and a status per file."""
    parse_results = parse_lines(lines).select(
        *LINEAGE_COLUMNS, isnull("fault").alias("loads")
    )
    # Headers are not counted, but including them keeps header-only files in the summary.
    headers = lines.filter(~is_data_line()).select(*LINEAGE_COLUMNS)
    is_valid = col("loads")
    by_file = parse_results.unionByName(headers, allowMissingColumns=True).groupBy(
        "file_id"
    )
    counts = by_file.agg(
        count(is_valid).alias("rows_parsed"),
        count_if(is_valid).alias("rows_loaded"),
        count_if(~is_valid).alias("rows_rejected"),
        F.min(when(~is_valid, col("line_no"))).alias("first_error_line"),
    )
    status = (
        when(col("rows_rejected") == 0, "LOADED")
        .when(col("rows_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return counts.withColumn("status", status)
