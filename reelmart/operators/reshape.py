"""Union and explode operators, which change the row count without aggregating."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    explode,
    explode_outer,
    least,
    lit,
    sequence,
    split,
    stack,
    trim,
)

from reelmart.functions import ColumnOrName
from reelmart.functions.text import split_distinct_names
from reelmart.sources.sizes import get_shuffle_partitions

RANGE_CHUNK_SIZE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_pipe_list(
    df: DataFrame,
    keep_cols: Sequence[ColumnOrName],
    list_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Explode a pipe-delimited list into trimmed elements, keeping empty ones; skip null lists."""
    exploded = df.select(*keep_cols, explode(split(list_col, r"\|")).alias(output_col))
    return exploded.withColumn(output_col, trim(output_col))


def explode_names(
    df: DataFrame,
    keep_cols: Sequence[ColumnOrName],
    list_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Explode a pipe-delimited list into one row per non-empty name, keeping duplicates."""
    return explode_pipe_list(df, keep_cols, list_col, output_col).filter(
        col(output_col) != ""
    )


def explode_lists(
    df: DataFrame,
    keep_cols: Sequence[str],
    list_cols: Mapping[str, str],
    label_col: str,
    output_col: str,
    once: bool = False,
) -> DataFrame:
    """Apply `explode_names` to several columns in one scan; `list_cols` maps labels to columns.

    With `once`, names are deduplicated within each list.
    """
    stack_args = (
        arg for label, column in list_cols.items() for arg in (lit(label), col(column))
    )
    stacked = df.select(
        *keep_cols, stack(lit(len(list_cols)), *stack_args).alias(label_col, "_list")
    )
    if once:
        return stacked.select(
            *keep_cols,
            label_col,
            explode(split_distinct_names("_list")).alias(output_col),
        )
    return explode_names(stacked, [*keep_cols, label_col], "_list", output_col)


def explode_with_total(names: ColumnOrName) -> Column:
    """Explode an array into its elements plus a null, so one `groupBy` also yields the total."""
    return explode_outer(array_prepend(names, lit(None).cast("string")))


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive, dropping empty ranges.

    Long ranges are split into chunks and repartitioned across the cluster before being exploded.
    """
    length = end - start + 1
    short_ranges = df.filter(length.between(1, RANGE_CHUNK_SIZE))
    chunk_start = col("_chunk")
    chunks = (
        df.filter(length > RANGE_CHUNK_SIZE)
        .withColumn("_chunk", explode(sequence(start, end, lit(RANGE_CHUNK_SIZE))))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
    )
    chunk_values = sequence(
        chunk_start, least(chunk_start + (RANGE_CHUNK_SIZE - 1), end)
    )
    return short_ranges.withColumn(
        output_col, explode(sequence(start, end))
    ).unionByName(chunks.withColumn(output_col, explode(chunk_values)).drop("_chunk"))
