"""Read and write the landing zone (`raw/` in the warehouse), which stores unparsed CSV."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from reelmart.functions.clock import in_utc
from reelmart.functions.delimited import null_if_token
from reelmart.ingest.csv_files import scan_csv_lines
from reelmart.ingest.loading import is_data_line
from reelmart.operators.numbering import POSITION_MASK
from reelmart.sources.filesystem import change_suffix, get_size_bytes
from reelmart.sources.schemas import DATA_COLUMNS, DATA_FIELDS
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERY_PATH = "raw/delivery"
DELIVERY_HEADER = ",".join(DATA_COLUMNS)
SNAPSHOT_PATH = "raw/movies"
# Quotes are doubled and nothing else is escaped, so backslashes and NUL characters are literals.
SNAPSHOT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
# Multiline CSV files are not splittable, so each must be small enough for a single task.
SNAPSHOT_ROWS_PER_FILE = 1_000_000


def land_delivery(lines: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the previous delivery in the landing zone and return the input line count.

    Each task writes its partition's data lines, unchanged, to a CSV file with a single header.
    This produces evenly sized files without a shuffle, whether the input is thousands of small
    files or one large file. To preserve the original files, use `upload.upload_folder`.
    """
    observation = Observation()
    output_dir = warehouse.path(DELIVERY_PATH)
    is_first_in_partition = monotonically_increasing_id().bitwiseAND(POSITION_MASK) == 0
    header = when(is_first_in_partition, lit([DELIVERY_HEADER])).otherwise(array())
    data = when(is_data_line(), array("line")).otherwise(array())
    observed_lines = lines.observe(observation, count("*").alias("lines"))
    output_lines = observed_lines.select(concat(header, data).alias("text")).select(
        explode("text")
    )
    writer = output_lines.write.mode("overwrite").option("maxRecordsPerFile", 0)
    writer.text(output_dir, compression="none", lineSep="\n")
    change_suffix(warehouse.spark, output_dir, ".txt", ".csv")
    return observation.get["lines"]


def read_delivery(warehouse: Warehouse) -> DataFrame:
    """Return (file_id, line_no, line) for the landed files in a single scan.

    Headers are written by `land_delivery`, so they can be matched by value without materializing
    the data to count lines. Headers get line number 1. Other lines get higher numbers that
    preserve their order but are not their actual line numbers.
    """
    lines = scan_csv_lines(warehouse.spark, warehouse.path(DELIVERY_PATH))
    line_no = when(col("line") == DELIVERY_HEADER, 1).otherwise(col("place") + 2)
    return lines.select("file_id", line_no.alias("line_no"), "line")


@dataclass(frozen=True)
class LandedSnapshot:
    """Location, timestamp, size and row counts of a snapshot in the landing zone."""

    location: str
    landed_at: datetime
    landed_bytes: int
    source_rows: int
    landed_rows: int

    @property
    def complete(self) -> bool:
        return self.source_rows == self.landed_rows


def land_snapshot(
    raw_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    keep: bool = False,
) -> LandedSnapshot:
    """Write the raw table's data columns as CSV and verify the row count.

    By default, a fixed path is overwritten. With `keep`, the path is suffixed with the run time
    and is never overwritten. A row count mismatch logs a warning instead of raising.
    """
    run_time = in_utc(run_time)
    location = warehouse.path(
        f"{SNAPSHOT_PATH}_{run_time:%Y%m%d_%H%M%S}" if keep else SNAPSHOT_PATH
    )
    observation = Observation()
    observed_df = raw_df.select(*DATA_COLUMNS).observe(
        observation, count("*").alias("rows")
    )
    # Quote all values so that readers do not trim leading or trailing whitespace.
    observed_df.write.options(
        **SNAPSHOT_CSV_OPTIONS, maxRecordsPerFile=SNAPSHOT_ROWS_PER_FILE
    ).csv(
        location,
        mode="errorifexists" if keep else "overwrite",
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    snapshot = LandedSnapshot(
        location,
        run_time,
        get_size_bytes(warehouse.spark, location),
        observation.get["rows"],
        read_snapshot(warehouse.spark, location).count(),
    )
    if snapshot.complete:
        log.info("Landed %s", snapshot)
    else:
        log.warning("The row counts differ for %s", snapshot)
    return snapshot


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read a landed snapshot and cast its columns to the raw table's types."""
    string_schema = ", ".join(f"{name} string" for name in DATA_COLUMNS)
    string_df = spark.read.options(**SNAPSHOT_CSV_OPTIONS).csv(
        location, string_schema, multiLine=True
    )
    return string_df.withColumns(
        {
            field.name: null_if_token(col(field.name)).cast(field.dataType)
            for field in DATA_FIELDS
        }
    )
