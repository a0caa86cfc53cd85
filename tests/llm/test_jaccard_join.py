from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from reelmart.llm import jaccard_join
from reelmart.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from reelmart.llm.parity_sketch import (
    NUM_BANDS,
    SimilarityConfig,
    compute_blocking_keys,
    passes_hamming_filter,
    build_foldable_sketches,
    build_shingle_sets,
)
from reelmart.llm.tile_matching import compute_consensus_slack
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    build_rows_with_edge_cases,
    reference_tokenize,
)
from tests.support import assert_same_rows, collect_sorted


def build_corpus():
    """Build a corpus of near-duplicates on both sides of the threshold and of band boundaries.

    Also includes a chain of successive edits, a dense cluster and texts with shared boilerplate.
    """
    texts = []
    for size in (4, 9, 14, 20, 35, 67, 130, 260, 700):
        original = generate_text(size, size)
        texts += [
            original,
            original.upper(),
            *(f"{original} {generate_text(0, n)}" for n in (1, 3, 8, 15)),
        ]
        texts += [
            apply_random_edits(original, seed, 1 + seed * size // 300)
            for seed in range(10)
        ]
    edit_chain = [generate_text(1, 200)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 3))
    dense_cluster = [
        apply_random_edits(generate_text(2, 120), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    boilerplate = [
        f"{generate_text(3, 80)} {generate_text(1000 + seed, seed)}"
        for seed in range(40)
    ]
    return [
        *texts,
        *edit_chain,
        *dense_cluster,
        *boilerplate,
        generate_text(4, 9000),
        apply_random_edits(generate_text(4, 9000), 0, 90),
    ]


def get_shingles(text, shingle_size):
    words = reference_tokenize(text, lower=True)
    return {
        tuple(words[pos : pos + shingle_size])
        for pos in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_exact_similar_pairs(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.words) for text in texts]
    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= similarity.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def brute_force_clusters(rows, similarity):
    edges = find_exact_similar_pairs([text for _, text in rows], similarity)
    components = [{i} for i in range(len(rows))]
    for a, b in edges:
        if components[a] is not components[b]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (
            doc_id,
            len(get_shingles(text, similarity.words)),
            min({rows[member][0] for member in component} - {None}, default=None),
            degree,
        )
        for (doc_id, text), component, degree in zip(rows, components, degrees)
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(), SimilarityConfig(1, 50)]
)
def test_candidate_filters_have_no_false_negatives(similarity):
    texts = build_corpus()
    shingle_sets = build_shingle_sets(pa.array(texts), similarity.words)
    similar_pairs = find_exact_similar_pairs(texts, similarity)
    keys, offsets = compute_blocking_keys(shingle_sets, similarity)
    keys_by_doc = np.split(keys, offsets[1:-1])
    for a, b in similar_pairs:
        band = (int(max(shingle_sets.sizes[[a, b]])) - 1).bit_length()
        shared_keys = np.intersect1d(keys_by_doc[a], keys_by_doc[b])
        assert np.count_nonzero(
            shared_keys % NUM_BANDS == band
        ) > similarity.spare_blocks(band)
    sketches = build_foldable_sketches(shingle_sets, similarity)
    assert passes_hamming_filter(
        sketches, shingle_sets.sizes, *np.transpose(similar_pairs), similarity
    ).all()


def test_hamming_filter_rejects_unrelated_texts():
    shingle_sets = build_shingle_sets(
        pa.array([generate_text(seed, 200) for seed in range(30)]), 5
    )
    sketches = build_foldable_sketches(shingle_sets, SimilarityConfig())
    assert not passes_hamming_filter(
        sketches, shingle_sets.sizes, *np.triu_indices(30, 1), SimilarityConfig()
    ).any()


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(), SimilarityConfig(1, 50)]
)
@pytest.mark.parametrize("voters", [0, 1, 2, 15])
def test_consensus_bound_has_no_false_positives(similarity, voters):
    texts = [
        apply_random_edits(generate_text(2, 200), seed, 1 + seed * seed // 40)
        for seed in range(60)
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), similarity.words)
    slack = compute_consensus_slack(shingle_sets, np.arange(voters), similarity)
    accepted_pairs = {
        (a, b) for a, b in combinations(range(60), 2) if slack[a] + slack[b] >= 0
    }
    similar_pairs = set(find_exact_similar_pairs(texts, similarity))
    assert accepted_pairs <= similar_pairs
    assert voters < 15 or len(accepted_pairs) > 0.8 * len(similar_pairs)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_tile_pairs = jaccard_join._tile_pairs

    def spy_tile_pairs(*args):
        tiles_df = original_tile_pairs(*args)
        pair_counts_df = tiles_df.groupBy(*jaccard_join.CELL_KEY).agg(
            expr("count_if(tile = low) * count_if(tile = high) AS pairs")
        )
        pair_counts.extend(
            num_pairs for (num_pairs,) in collect_sorted(pair_counts_df, "pairs")
        )
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tile_pairs", spy_tile_pairs)
    # Every variant matches the original, but those with long suffixes don't match each other.
    original = generate_text(2, 300)
    variants = [
        f"{original} {generate_text(100 + n, 50 if n % 2 else 5)}" for n in range(1500)
    ]
    rows = list(
        enumerate(
            [
                *variants,
                original,
                f"{original} {generate_text(3, 110)}",
                generate_text(4, 300),
            ]
        )
    )
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert collect_sorted(deduplicated_df, "doc_id") == [(0,), (1501,), (1502,)]
    assert sum(pair_counts) < 50 * len(variants)


def test_components_and_degrees_match_brute_force(spark):
    rows = build_rows_with_edge_cases(build_corpus())
    similarity = SimilarityConfig(3, 90)
    components_df = find_jaccard_components(
        create_documents_df(spark, rows, "id", "vertex", "digest"), similarity
    )
    assert_same_rows(
        collect_sorted(components_df), brute_force_clusters(rows, similarity)
    )


def test_components_match_brute_force_with_tiling_and_skewed_duplicates(
    spark, as_if_large
):
    rows = build_rows_with_edge_cases(build_corpus() + [generate_text(2, 120)] * 180)
    components_df = find_jaccard_components(
        create_documents_df(spark, rows), tile_shingles=15_000
    )
    assert_same_rows(
        collect_sorted(components_df), brute_force_clusters(rows, SimilarityConfig())
    )


def test_keeps_one_row_per_cluster_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("reelmart.llm.jaccard_join.MAX_BROADCAST_ROWS", 0)
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected_rows = [
        (3, text),
        (4, other_text),
        (7, None),
        (7, None),
        (8, ""),
        (None, generate_text(3, 9)),
    ]
    duplicate_rows = [(3, text), (4, f"{text} more"), (5, text), (None, other_text)]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, expected_rows + duplicate_rows, "id", "row")
    )
    assert_same_rows(
        collect_sorted(deduplicated_df),
        [(*row, "extra", "extra") for row in expected_rows],
    )


def test_handles_empty_input(spark):
    assert collect_sorted(find_jaccard_components(create_documents_df(spark, []))) == []
