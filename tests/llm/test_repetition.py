from collections import Counter

import pytest

from reelmart.llm.repetition import (
    RepetitionRules,
    drop_repetitive_documents,
    compute_repetition_metrics,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    reference_tokenize,
)
from tests.support import assert_same_rows, collect_sorted

RULES = RepetitionRules()


def brute_force_repetition_stats(text):
    words = reference_tokenize(text)
    n_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if reference_tokenize(line)]
    duplicate_lines = [line for pos, line in enumerate(lines) if line in lines[:pos]]
    line_coverage = sum(map(len, duplicate_lines)) / max(sum(map(len, lines)), 1)

    def get_ngrams(n):
        return [tuple(words[pos : pos + n]) for pos in range(len(words) - n + 1)]

    def compute_coverage(n):
        first_positions, covered_positions = {}, set()
        for pos, ngram in enumerate(get_ngrams(n)):
            if first_positions.setdefault(ngram, pos) != pos:
                covered_positions.update(range(pos, pos + n))
        return sum(len(words[pos]) for pos in covered_positions) / max(n_chars, 1)

    trigram_counts = Counter(get_ngrams(3))
    n_repeated_words = len(
        {
            pos + i
            for pos, ngram in enumerate(get_ngrams(3))
            if trigram_counts[ngram] > 1
            for i in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    ngram_coverage = {n: compute_coverage(n) for n in RULES.max_ngram_coverage}
    within_limits = all(
        ngram_coverage[n] <= limit for n, limit in RULES.max_ngram_coverage.items()
    )
    is_kept = (
        not base_failed and within_limits and line_coverage <= RULES.max_line_coverage
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = len(words), n_chars, n_symbols, len(duplicate_lines), n_repeated_words
    return *counts, base_failed, is_kept, line_coverage, *ngram_coverage.values()


def test_all_metrics_match_brute_force(spark):
    texts = [
        generate_text(seed, 40 + 7 * seed, vocabulary=2 + seed) for seed in range(40)
    ]
    rows = build_rows_with_edge_cases(
        [*texts, generate_text(1, 60_000), "\n".join([generate_text(2, 9)] * 20)]
    )
    metrics_df = compute_repetition_metrics(
        create_documents_df(spark, rows, "found", "kept", "n_words")
    )
    assert_same_rows(
        collect_sorted(metrics_df),
        [(doc_id, *brute_force_repetition_stats(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("text", "base_failed", "kept"),
    [
        (generate_text(1, 49), True, False),
        (generate_text(1, 50), False, True),
        (
            " ".join(
                [generate_text(1, 25), generate_text(2, 50), generate_text(1, 25)]
            ),
            False,
            False,
        ),
        (
            " ".join(
                [generate_text(1, 25), generate_text(2, 49), generate_text(1, 25)]
            ),
            True,
            False,
        ),
        (
            "\n".join([generate_text(1, 60), *["a-very-long-line-" * 4] * 3]),
            False,
            False,
        ),
    ],
    ids=[
        "too short",
        "long enough",
        "repeated passage",
        "over half repeated",
        "repeated lines",
    ],
)
def test_filter_flags_at_threshold_boundaries(spark, text, base_failed, kept):
    metrics_df = compute_repetition_metrics(create_documents_df(spark, [(1, text)]))
    assert collect_sorted(metrics_df, "base_failed", "kept") == [(base_failed, kept)]


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    valid_text = generate_text(1, 80)
    docs_df = create_documents_df(
        spark, [(1, valid_text), (1, valid_text), (2, None), (3, "a b " * 50)], "kept"
    )
    assert (
        collect_sorted(drop_repetitive_documents(docs_df))
        == [(1, valid_text, "extra")] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted(
        compute_repetition_metrics(create_documents_df(spark, rows)), "kept"
    ) == [(False,)] * len(rows)
