"""Joins that tolerate key skew.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle
and nothing downstream reuses the partitioning. These joins don't rely on it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.sources.scratch import spill
from reelmart.sources.sizes import (
    fits_broadcast,
    choose_partition_count,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"
# Sampling only determines which keys are salted. It does not affect the join result.
SKEW_SAMPLE_FRACTION = 0.02
TILES_PER_TASK = 32


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join `rows` to a stored or spilled `lookup_df`.

    The lookup table is broadcast if its files fit the session's broadcast threshold. Otherwise
    both sides are shuffled, and keys with more rows than the per-task average are salted. Detecting
    those keys takes an extra scan of `rows`; if that is expensive, pass a stored DataFrame with the
    same keys as `keys_from`.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    salting = Salting.measure(rows if keys_from is None else keys_from, on)
    return (
        salting.scatter(rows)
        .join(salting.replicate(lookup_df), salting.keys, how)
        .drop(SALT_COLUMN)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], shortest_edge: int = 64
) -> DataFrame:
    """Inner join with keys that are skewed on both sides, where output size dominates the cost.

    Each hot key's cross product is split into equal-sized tiles, many per task, with at least
    `shortest_edge` rows per side. Both inputs are read twice and may share only the key columns.
    """
    on, num_partitions = list(on), get_shuffle_partitions(left.sparkSession)
    max_tiles = TILES_PER_TASK * num_partitions
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        expr("count_if(is_left) l"), expr("count_if(NOT is_left) r")
    )
    tile_edge_sql = f"greatest({shortest_edge}, sqrt(double(l) * r / {max_tiles}))"
    hot_keys = key_counts.filter(f"double(l) * r > {shortest_edge**2}")
    tile_counts = spill(
        hot_keys.selectExpr(
            *on,
            *(
                f"least(ceil({side} / {tile_edge_sql}), {max_tiles}) AS _{side}"
                for side in "lr"
            ),
        )
    )

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_tile_counts = lookup_join(rows, tile_counts, on, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_tile_counts.withColumn(
            salt_col, pmod(xxhash64(*rows.columns), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, expr(f"explode(sequence(0, {replica_col} - 1))")
        )
        # An explicit partition count stops Spark from coalescing partitions with small inputs.
        return replicated.repartition(num_partitions, *on, "_l", "_r")

    left_tiles = assign_tiles(left, "_l", "_r").hint("merge")
    return left_tiles.join(assign_tiles(right, "_r", "_l"), [*on, "_l", "_r"]).drop(
        "_l", "_r"
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins stored `rows` to a lookup table.

    The rows are salted, partitioned, sorted and cached once, so each join shuffles only the
    lookup table. If an executor is lost, Spark recomputes its partitions from the stored rows.
    """
    salting = Salting.measure(rows, on)
    num_partitions = choose_partition_count(rows)
    partitioned = salting.scatter(rows).repartition(num_partitions, *salting.keys)
    partitioned = partitioned.sortWithinPartitions(*salting.keys).persist()

    def join(lookup_df: DataFrame) -> DataFrame:
        replicated = salting.replicate(lookup_df).repartition(
            num_partitions, *salting.keys
        )
        return partitioned.join(replicated.hint("merge"), salting.keys).drop(
            SALT_COLUMN
        )

    try:
        yield join
    finally:
        partitioned.unpersist()


@dataclass(frozen=True)
class Salting:
    """Splits each hot join key into `salts` salted keys."""

    on: Sequence[str]
    key_hash: Column
    hot_hashes: Sequence[int]
    salts: int

    @classmethod
    def measure(cls, rows: DataFrame, on: Sequence[str]) -> "Salting":
        """Detect keys with more rows than the partition average; there are fewer than partitions."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        # Cast so that a lookup key of another type, such as int vs. bigint, gets the same hash.
        key_hash = xxhash64(*(col(key).try_cast(dict(rows.dtypes)[key]) for key in on))
        sample = rows.select(key_hash.alias("key")).sample(SKEW_SAMPLE_FRACTION, seed=0)
        top_keys = (
            sample.rollup("key")
            .count()
            .orderBy(desc("count"), "key")
            .limit(num_partitions + 1)
        )
        counts = dict(top_keys.collect())
        avg_partition_rows = counts.pop(None, 0) / num_partitions
        hot_hashes = [
            key for key, count in counts.items() if count > avg_partition_rows
        ]
        # Use several salts per partition to smooth out uneven hash distribution.
        num_salts = (
            4 * math.ceil(max(counts.values()) / avg_partition_rows)
            if hot_hashes
            else 1
        )
        return cls(on, key_hash, hot_hashes, num_salts)

    @property
    def keys(self) -> list[str]:
        """The columns to join on after salting."""
        return [*self.on, SALT_COLUMN] if self.hot_hashes else list(self.on)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign one salt to each row with a hot key.

        The salt depends on the row's values and partition ID, which spreads even duplicate rows.
        It does not depend on row order, so it is deterministic across task retries. Rows whose
        values may change on retry, such as sums of doubles, must be checkpointed first.
        """
        if not self.hot_hashes:
            return rows
        hashable_cols = (name for name, dtype in rows.dtypes if "map<" not in dtype)
        salt = pmod(F.hash(*hashable_cols, spark_partition_id()), self._salts_of_key())
        return rows.withColumn(SALT_COLUMN, salt)

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row with a hot key once per salt."""
        if not self.hot_hashes:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def _salts_of_key(self) -> Column:
        return when(self.key_hash.isin(*self.hot_hashes), self.salts).otherwise(1)
