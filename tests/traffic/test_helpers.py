import numpy as np
import pytest

from reelmart.functions.hashing import hash_int, hash_long
from reelmart.operators import sieve
from reelmart.operators.key_set import KeySet
from tests.support import create_df, collect_sorted


def test_numpy_hashes_match_spark_xxhash64(spark):
    values = np.array([-(2**63), -1, 0, 1, 2**40, 2**63 - 1])
    df = create_df(spark, zip(values.tolist()), "x bigint")
    hashes = hash_long(values)
    expected = list(zip(values, hashes, hash_int(7, hashes), strict=True))
    assert (
        collect_sorted(df.selectExpr("x", "xxhash64(x)", "xxhash64(x, 7)")) == expected
    )


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_key_set_matches_semi_and_anti_joins(spark, as_if_large, monkeypatch, words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = create_df(spark, zip([*range(200), 7, 8, None, None]), "key int")
    keys_df = create_df(spark, zip([*range(0, 300, 7), 7, None]), "key bigint")
    key_set = KeySet(keys_df)
    assert collect_sorted(key_set.matching(df, ["key"])) == collect_sorted(
        df.join(keys_df, "key", "left_semi")
    )
    assert collect_sorted(key_set.others(df, ["key"])) == collect_sorted(
        df.join(keys_df, "key", "left_anti")
    )
