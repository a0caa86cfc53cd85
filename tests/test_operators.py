"""Test the generic operators against brute-force results, using the large-data code paths."""

import random
import statistics
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, greatest, least, spark_partition_id

from reelmart.operators.components import connected_components, summarize_components
from reelmart.operators.edit_distance import find_pairs_within_two_edits
from reelmart.operators.joins import Salting, lookup_join, repeated_lookups
from reelmart.operators.numbering import number_rows, with_running_total
from reelmart.operators.quantiles import exact_median
from reelmart.operators.reshape import explode_range
from reelmart.operators.set_similarity import find_similar_sets
from reelmart.session import changed_settings
from reelmart.sources.scratch import spill
from reelmart.sources.sizes import fits_broadcast, choose_partition_count
from tests.support import assert_same_rows, create_df, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some keys are null or unmatched."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 1200 END AS key"
    )
    return spark.range(30_000, numPartitions=4).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    """Return a lookup table with a narrower join key type than `skewed` and a duplicate key 0."""
    return spill(spark.range(1001).selectExpr("int(id % 1000) AS key", "-id AS value"))


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    names = [f"{random.Random(n).random()}" for n in range(3000)]
    numbered_df = number_rows(
        create_df(spark, zip(names), "name string"), ["name"], "id", start=5
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() == 8
    assert collect_sorted(numbered_df) == list(enumerate(sorted(names), 5))


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    amounts = [random.Random(n).uniform(-5, 9) for n in range(200)]
    amounts_df = create_df(spark, enumerate(amounts), "n int, amount double")
    totals_df = with_running_total(amounts_df, ["n"], "amount", "total")
    assert_same_rows(
        collect_sorted(totals_df, "n", "total"), enumerate(accumulate(amounts))
    )


def test_medians_are_exact(spark, as_if_large):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(size + 3)) for _ in range(size)]
        for size in range(1, 40)
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        create_df(spark, pairs, "key int, value double").groupBy("key", "value").count()
    )
    medians_df = exact_median(histogram_df, ["key"], "value", "count", "median")
    assert collect_sorted(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, table, as_if_large, how):
    salted_df = lookup_join(skewed, table, ["key"], how)
    assert collect_sorted(salted_df) == collect_sorted(skewed.join(table, "key", how))


def test_salting_spreads_hot_key_across_partitions(skewed, table, as_if_large):
    assert len(Salting.measure(skewed, ["key"]).hot_hashes) == 1
    partition_sizes_df = (
        lookup_join(skewed, table, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 30_000 / 4


def test_only_small_materialized_tables_are_broadcast(spark, table):
    assert fits_broadcast(table)
    assert not fits_broadcast(spark.range(3))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(table)


def test_partition_count_scales_with_size_up_to_shuffle_partitions(
    spark, table, monkeypatch
):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert choose_partition_count(table) == spark.sparkContext.defaultParallelism
        assert choose_partition_count(spark.range(3)) == 1000
        monkeypatch.setattr("reelmart.sources.sizes.BYTES_PER_PARTITION", 1)
        assert choose_partition_count(table) == 1000


def test_repeated_lookups_match_plain_joins(skewed, table):
    with repeated_lookups(skewed, ["key"]) as join:
        for lookup_df in (table, table.filter("key < 5")):
            assert collect_sorted(join(lookup_df)) == collect_sorted(
                skewed.join(lookup_df, "key")
            )


def test_explode_range_handles_any_length(spark):
    bounds = [(5, 4), (7, 7), (-3, 9_996), (1, 10_001), (100, 30_099)]
    ranges_df = create_df(spark, bounds, "first bigint, last bigint")
    exploded_df = explode_range(ranges_df, col("first"), col("last"), "n")
    assert collect_sorted(exploded_df) == sorted(
        (a, b, n) for a, b in bounds for n in range(a, b + 1)
    )


def test_connected_components_of_chain_star_and_isolated_vertex(spark, as_if_large):
    chain = [(n, n + 1) for n in range(150)]
    star = [(n, 1000) for n in range(1001, 3000)]
    edges_df = create_df(
        spark, [*chain, *star, (5000, 5000), (7, 7), (8, 7)], "src int, dst int"
    )
    assert collect_sorted(summarize_components(connected_components(edges_df))) == [
        *((n, 0, 151) for n in range(151)),
        *((n, 1000, 2000) for n in range(1000, 3000)),
        (5000, 5000, 1),
    ]


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("crowded_above", [1, 12, 1000])
def test_edit_distance_pairs_match_brute_force_for_any_bucket_size_threshold(
    spark, crowded_above
):
    rng = random.Random(5)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = ["", "ab", "aaaaaaa", "the return of the é", "the return of the king"]
    rows = [(n, n % 2, apply_random_edits(rng.choice(base_texts))) for n in range(240)]
    texts_df = create_df(spark, rows, "n int, side int, text string")
    pairs_df = find_pairs_within_two_edits(
        texts_df, ["side"], "text", "n", crowded_above
    )
    same_block_pairs = ((a, b) for a, b in combinations(rows, 2) if a[1] == b[1])
    distances = ((a[0], b[0], levenshtein(a[2], b[2])) for a, b in same_block_pairs)
    assert collect_sorted(pairs_df) == [pair for pair in distances if pair[2] <= 2]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(2, 5)])
def test_similar_sets_match_brute_force_jaccard(spark, as_if_large, threshold):
    rng = random.Random(9)
    random_sets = (
        {int(rng.expovariate(0.15)) for _ in range(rng.randrange(3, 14))}
        for _ in range(400)
    )
    sets = sorted({tuple(sorted(items)) for items in random_sets if len(items) >= 3})
    sets_df = create_df(
        spark, [(list(items),) for items in sets * 2], "items array<int>"
    )
    actual_df = find_similar_sets(sets_df, "items", threshold, 3).select(
        least("a", "b"), greatest("a", "b"), "shared", "similarity"
    )
    overlaps = (
        (a, b, len({*a} & {*b}), len({*a, *b})) for a, b in combinations(sets, 2)
    )
    expected = [
        (list(a), list(b), n, n / m)
        for a, b, n, m in overlaps
        if Fraction(n, m) >= threshold
    ]
    assert expected and collect_sorted(actual_df) == expected
