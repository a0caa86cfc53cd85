import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from reelmart.llm.suffix_array import sort_suffixes
from tests.llm.support import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    reference_tokenize,
)
from tests.support import assert_same_rows, create_df, collect_sorted

BENCHMARK_ITEMS = [
    *(
        (item_id, generate_text(100 + item_id, 10 + 3 * item_id))
        for item_id in range(12)
    ),
    (12, "Two, words!"),
    (13, "a " * 20),
    (14, None),
    (15, "?!"),
    (16, generate_text(105, 25)),
    (16, generate_text(7, 30, vocabulary=2)),
    (None, generate_text(99, 15)),
]
TEXTS = [
    *(
        f"{generate_text(n, 30 * n)} {BENCHMARK_ITEMS[n][1].upper().replace(' ', ', ')} end"
        for n in range(12)
    ),
    *(
        f"{generate_text(1, 40)} {' '.join(BENCHMARK_ITEMS[9][1].split()[4 : 4 + n])}"
        for n in (12, 13, 14)
    ),
    *(generate_text(seed, 2000, vocabulary=2) for seed in range(3)),
    f"{BENCHMARK_ITEMS[10][1]} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[10][1]} {generate_text(99, 15)}",
    f"{generate_text(3, 40_000)} {BENCHMARK_ITEMS[11][1]}",
]


def words(text):
    return reference_tokenize(text, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(text):
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item)) for item_id, item in BENCHMARK_ITEMS if words(item)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        }
        for pos in range(len(doc_words)):
            if tuple(doc_words[pos : pos + ngram_size]) in ngrams:
                matched_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_words),
        len(matched_positions),
        item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=120))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 2**20 + 1]
    expected = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(),
        ContaminationConfig(shard_bytes=3000, benchmark_block_bytes=1000),
    ],
)
def test_contamination_matches_brute_force_regardless_of_sharding(spark, search):
    rows = build_rows_with_edge_cases(TEXTS)
    result_df = find_contamination(
        create_documents_df(spark, rows, "row", "matches"),
        create_benchmark_df(spark),
        search,
    )
    assert_same_rows(
        collect_sorted(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        [(doc_id, *brute_force_contamination(text)) for doc_id, text in rows],
    )


def test_reports_maximal_match_once(spark):
    passage = " ".join(BENCHMARK_ITEMS[9][1].split()[4:24])
    result_df = find_contamination(
        create_documents_df(spark, [(1, f"p q r {passage} s")]),
        create_benchmark_df(spark),
    )
    assert [tuple(match) for match in result_df.first().matches] == [(3, 20, "9", 4)]


def test_matches_do_not_cross_document_boundaries(spark):
    item_words = BENCHMARK_ITEMS[2][1].split()
    docs_df = create_documents_df(
        spark, [(1, " ".join(item_words[:8])), (2, " ".join(item_words[8:]))]
    )
    result_df = find_contamination(
        docs_df.coalesce(1).sortWithinPartitions("doc_id"), create_benchmark_df(spark)
    )
    assert collect_sorted(result_df, "n_hit") == [(0,), (0,)]


def test_finds_longest_match_per_suffix_across_shards(spark):
    texts = [generate_text(seed, 150, vocabulary=4) for seed in range(8)]
    item_words = words(generate_text(50, 30, vocabulary=5))
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    benchmark_df = create_benchmark_df(spark, [(1, " ".join(item_words))])
    match_lengths = dict.fromkeys(range(len(item_words)), 0)
    matches_df = longest_matches(
        docs_df, benchmark_df, ContaminationConfig(shard_bytes=1)
    )
    for _, item_start, length, doc_id, doc_start in collect_sorted(matches_df):
        assert (
            words(texts[doc_id])[doc_start : doc_start + length]
            == item_words[item_start : item_start + length]
        )
        match_lengths[item_start] = length
    for item_start, length in match_lengths.items():
        extended_match = " ".join(item_words[item_start : item_start + length + 1])
        assert item_start + length == len(item_words) or not any(
            extended_match in text for text in texts
        )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (n, f"{generate_text(1, n - 13)} {BENCHMARK_ITEMS[1][1]}") for n in (260, 261)
    ] + [(0, None)]
    clean_df = drop_contaminated(
        create_documents_df(spark, rows, "contaminated"), create_benchmark_df(spark)
    )
    assert collect_sorted(clean_df, "doc_id", "contaminated") == [
        (0, "extra"),
        (261, "extra"),
    ]


def test_handles_empty_inputs(spark):
    assert (
        collect_sorted(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark)
            )
        )
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert collect_sorted(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
