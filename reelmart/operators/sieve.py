"""Bloom filtering to avoid shuffling rows that can't match a small set of keys.

The filter is broadcast as a table of bounded size. Rows that pass it are still matched exactly,
so a saturated filter increases shuffle volume but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from reelmart.functions import ColumnOrName
from reelmart.operators.ranking import keep_best
from reelmart.sources.sizes import fits_broadcast

SIEVE_WORDS = 1 << 19


def build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of at most `SIEVE_WORDS` words; each key sets two bits in one word."""
    return keys.groupBy(_word(key_hash).alias("_word")).agg(
        bit_or(_build_bit_mask(key_hash)).alias("_set")
    )


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in the filter and those whose key definitely isn't."""
    joined = rows.withColumn("_word", _word(key_hash)).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_contain = (
        col("_set")
        .bitwiseAND(_build_bit_mask(key_hash))
        .eqNullSafe(_build_bit_mask(key_hash))
    )
    return joined.filter(might_contain).select(*rows.columns), joined.filter(
        ~might_contain
    ).select(*rows.columns)


def keep_best_sieved(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate like `keep_best`, optimised for stored rows with few duplicate keys.

    The input is read three times, but only the key hash is shuffled for rows with a unique key.
    """
    if fits_broadcast(rows):
        return keep_best(rows, keys, order)
    key_hash = xxhash64(*keys)
    duplicate_hashes = rows.groupBy(key_hash.alias("key")).count().filter("count > 1")
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows, key_hash, build_bloom_filter(duplicate_hashes, col("key"))
    )
    return keep_best(possible_duplicates, keys, order).unionByName(unique_rows)


def _word(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 12) % SIEVE_WORDS


def _build_bit_mask(key_hash: Column) -> Column:
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (key_hash, shiftright(key_hash, 6))
    )
    return first_bit.bitwiseOR(second_bit)
