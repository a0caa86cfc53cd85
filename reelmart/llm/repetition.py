"""Quality filtering by repetition coverage: the fraction of a text in duplicate n-grams and lines.

Each text is evaluated independently, so there is no shuffle. A single rolling hash is extended word
by word across all n-gram sizes. An n-gram can only repeat if its prefix does, so each size sorts
only the positions that were still duplicates at the previous size.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from reelmart.llm import arrays
from reelmart.llm.tasks import apply_text_udf
from reelmart.llm.words import WHITESPACE, TokenizedTexts, split_words, to_utf8_bytes

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 3
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to pass the repetition filter.

    A text needs at least `min_words` words, with at most `max_repeat_percent` of them in trigrams
    that occur more than once. `max_ngram_coverage` maps each n to the maximum fraction of word
    characters in repeats of an earlier n-gram; `max_line_coverage` is the equivalent for lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.35, 5: 0.25, 7: 0.22, 10: 0.20}
    )
    max_line_coverage: float = 0.20


def compute_repetition_metrics(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return counts, coverage ratios and the filter result for each (doc_id, text) row.

    Words are split on ASCII whitespace, and characters are counted as code points. Null or empty
    text has all-zero metrics and fails the minimum word count. Duplicate rows and null IDs are
    processed normally, long texts are not truncated, and other columns are ignored.
    """
    return docs.select("doc_id", _build_metrics_column(rules).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_repetitive_documents(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `compute_repetition_metrics` marks as `kept`, with all input columns."""
    return docs.filter(_build_metrics_column(rules)["kept"])


def _build_metrics_column(rules: RepetitionRules) -> Column:
    coverage_fields = "".join(
        f", coverage_{n} double" for n in sorted(rules.max_ngram_coverage)
    )
    return apply_text_udf(
        partial(_compute_batch_metrics, rules),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        f"base_failed boolean, kept boolean, line_coverage double{coverage_fields}",
    )


def _compute_batch_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    word_chars = arrays.row_sums(lengths, words.bounds)
    n_dup_lines, line_coverage = _measure_duplicate_lines(texts)

    passes_coverage = line_coverage <= rules.max_line_coverage
    coverages = {}
    for n, starts, is_first in _find_repeated_ngrams(
        words, {BASE_WINDOW, *rules.max_ngram_coverage}
    ):
        if n == BASE_WINDOW:
            n_repeat_words = arrays.row_sums(
                _build_coverage_mask(starts, n, len(lengths)), words.bounds
            )
        if n in rules.max_ngram_coverage:
            covered_chars = lengths * _build_coverage_mask(
                starts[~is_first], n, len(lengths)
            )
            coverage = arrays.row_sums(covered_chars, words.bounds) / np.maximum(
                word_chars, 1
            )
            coverages[f"coverage_{n}"] = coverage
            passes_coverage &= coverage <= rules.max_ngram_coverage[n]

    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * words.counts
    base_failed = (words.counts < rules.min_words) | too_repetitive
    return arrays.struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=_count_symbols(texts),
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=passes_coverage & ~base_failed,
        line_coverage=line_coverage,
        **coverages,
    )


def _find_repeated_ngrams(
    words: TokenizedTexts, ngram_sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, first-occurrence mask) for n-grams repeated within a text."""
    text_ids = arrays.row_indices(words.bounds)
    # Salt each word's hash with its text index so that n-grams never match across texts.
    word_hashes = arrays.splitmix64(text_ids * len(words.vocabulary) + words.ids)
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    prefix_length = 1
    for n in sorted(ngram_sizes):
        in_bounds = starts + n <= words.bounds[text_ids[starts] + 1]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        for offset in range(prefix_length, n):
            hashes = hashes * HASH_BASE + word_hashes[starts + offset]
        prefix_length, order = n, np.argsort(hashes)
        order = order[arrays.has_adjacent_duplicate(arrays.is_run_start(hashes[order]))]
        starts, hashes = starts[order], hashes[order]
        is_group_start = arrays.is_run_start(hashes)
        first_starts = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
        yield n, starts, starts == first_starts[np.cumsum(is_group_start) - 1]


def _build_coverage_mask(starts: np.ndarray, n: int, num_words: int) -> np.ndarray:
    covered = np.zeros(num_words, bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered


def _measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate line count and character coverage, ignoring blank lines."""
    lines = split_words(texts, b"\n")
    has_word = (
        pc.binary_length(
            pc.ascii_trim(lines.vocabulary, WHITESPACE.decode())
        ).to_numpy()
        > 0
    )
    lengths = (pc.utf8_length(lines.vocabulary).to_numpy() * has_word)[lines.ids]
    keys = arrays.row_indices(lines.bounds) * len(lines.vocabulary) + lines.ids
    is_duplicate = lengths > 0
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    total_chars = np.maximum(arrays.row_sums(lengths, lines.bounds), 1)
    coverage = arrays.row_sums(lengths * is_duplicate, lines.bounds) / total_chars
    return arrays.row_sums(is_duplicate, lines.bounds), coverage


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, bounds = to_utf8_bytes(texts)
    is_symbol = np.frombuffer(
        data.translate(bytes(byte in SYMBOLS for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol), bounds))
