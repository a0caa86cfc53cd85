"""Semi and anti joins of large tables against a small, reusable set of keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reelmart.operators.joins import lookup_join
from reelmart.operators.sieve import build_bloom_filter, split_by_bloom_filter
from reelmart.sources.scratch import spill
from reelmart.sources.sizes import fits_broadcast


class KeySet:
    """A stored set of keys.

    If it is too large to broadcast, a Bloom filter keeps most non-matching rows out of the shuffle.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        key_hash = xxhash64(*keys.columns)
        self._sieve = (
            None if fits_broadcast(keys) else spill(build_bloom_filter(keys, key_hash))
        )

    def matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows whose `on` columns match a key in the set (semi join)."""
        candidates = df if self._sieve is None else self._sift(df, on)[0]
        return lookup_join(candidates, self.keys.toDF(*on), on, "left_semi")

    def others(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows whose `on` columns match no key in the set (anti join)."""
        if self._sieve is None:
            return lookup_join(df, self.keys.toDF(*on), on, "left_anti")
        candidates, unmatched = self._sift(df, on)
        return lookup_join(
            candidates, self.keys.toDF(*on), on, "left_anti"
        ).unionByName(unmatched)

    def suspects(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the `matching` rows plus all rows of any false-positive keys, without a shuffle."""
        return self.matching(df, on) if self._sieve is None else self._sift(df, on)[0]

    def _sift(self, df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        key_types = (dtype for _, dtype in self.keys.dtypes)
        cast_keys = (
            col(name).try_cast(dtype) for name, dtype in zip(on, key_types, strict=True)
        )
        return split_by_bloom_filter(df, xxhash64(*cast_keys), self._sieve)
