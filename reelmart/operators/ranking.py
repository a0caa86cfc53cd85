"""Top-k selection and deduplication per group.

Spark plans a filter on `row_number` as a group limit on both sides of the shuffle. Each map
task therefore emits at most `k` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from reelmart.functions import ColumnOrName


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, numbered from 1 in `rank_col`."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= k
    )


def keep_best(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`."""
    # Lead with a hash: Spark's sorter compares an 8-byte prefix first, which strings often share.
    return top_k_per_group(rows, [xxhash64(*keys), *keys], order, 1, "_best").drop(
        "_best"
    )
