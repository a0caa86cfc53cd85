"""Exact medians for groups of any size.

Spark's `median` holds all of a group's distinct values in one task. This module instead ranks the
values across the cluster and selects the middle positions of each group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import with_running_total
from reelmart.sources.scratch import spill


def exact_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the median per non-null key from a histogram with one row per key and value.

    For an even number of values, the middle two are averaged.
    """
    cumulative = with_running_total(histogram, [*keys, value_col], count_col, "_last")
    last_rank = col("_last")
    first_rank = last_rank - col(count_col) + 1
    midpoints = cumulative.groupBy(*keys).agg(
        (F.min(first_rank) + F.max(last_rank)).alias("_twice_middle")
    )
    covers_midpoint = col("_twice_middle").between(
        2 * first_rank - 1, 2 * last_rank + 1
    )
    middle_values = lookup_join(cumulative, spill(midpoints), keys).filter(
        covers_midpoint
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))
