"""Global row numbers and running totals without moving the table into a single partition.

The table is range-partitioned, and each partition computes local values and adds an offset for
the preceding partitions. Only one subtotal per partition is collected. Range bounds are sampled,
so the partitioned rows are checkpointed to give both passes and any retries the same partitions.
"""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelmart.functions import ColumnOrName
from reelmart.sources.scratch import checkpoint, spill

# `monotonically_increasing_id` stores the position within the partition in its lower 33 bits.
POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers from `start`, ordered by `order_by`."""
    position = monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    partitioned = checkpoint(
        _range_partition(df, order_by).withColumn("_position", position)
    )
    row_number = (
        _compute_partition_offset(partitioned, lit(1)) + col("_position") + start
    )
    return partitioned.select(row_number.alias(output_col), *df.columns)


def number_within(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number rows from 1 within each value of the low-cardinality string column `group_col`."""
    position = monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    partitioned = spill(
        _range_partition(df, [group_col, *order_by]).withColumn("_position", position)
    )
    partition_stats = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.min("_position"), count("*"))
        .collect()
    )
    offsets, running_counts = {}, Counter()
    for group_value, partition_id, first_position, row_count in sorted(partition_stats):
        offsets[f"{partition_id} {group_value}"] = (
            running_counts[group_value] + 1 - first_position
        )
        running_counts[group_value] += row_count
    offset_map = from_json(lit(json.dumps(offsets)), "map<string, bigint>")
    row_number = col("_position") + offset_map[concat_ws(" ", "_range", group_col)]
    return partitioned.select(row_number.alias(output_col), *df.columns)


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount_col: str, output_col: str
) -> DataFrame:
    """Append the inclusive cumulative sum of the non-null `amount_col`, ordered by `order_by`."""
    partitioned = checkpoint(_range_partition(df, order_by))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _compute_partition_offset(partitioned, col(amount_col)) + F.sum(
        amount_col
    ).over(window)
    return partitioned.select(*df.columns, total.alias(output_col))


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", spark_partition_id())


def _compute_partition_offset(partitioned: DataFrame, amount: Column) -> Column:
    subtotals_df = partitioned.groupBy("_range").agg(F.sum(amount).alias("subtotal"))
    subtotals = dict(subtotals_df.collect())
    preceding_subtotals = (
        subtotals.get(partition_id, 0)
        for partition_id in range(max(subtotals, default=0))
    )
    offsets = lit(json.dumps(list(accumulate(preceding_subtotals, initial=0))))
    return from_json(offsets, f"array<{dict(subtotals_df.dtypes)['subtotal']}>")[
        col("_range")
    ]
