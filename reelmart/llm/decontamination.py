"""Detect benchmark passages in training text with suffix arrays and drop contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is broadcast in size-limited blocks, each of which requires one pass over the corpus.

A word is a run of digits, ASCII letters (lowercased) and non-ASCII characters. Positions are
zero-based, and both positions and lengths are measured in words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, octet_length, struct

from reelmart.llm import arrays
from reelmart.llm.suffix_array import NO_WORD, SuffixArray
from reelmart.llm.tasks import (
    SLICE_BYTES,
    WorkerCache,
    apply_text_udf,
    iter_text_slices,
)
from reelmart.llm.words import TokenizedTexts, lookup_word_indices, split_words
from reelmart.operators.numbering import with_running_total
from reelmart.sources.scratch import spill

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
MATCHES_TYPE = (
    "array<struct<start bigint, length bigint, item_id string, item_start bigint>>"
)
LONGEST_MATCH_SCHEMA = (
    "item_id string, item_start bigint, length bigint, doc_id bigint, start bigint"
)
OCCURRENCES_PER_BATCH = 1 << 20
ITEM_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds, plus shard and block sizes that never affect what is flagged.

    A match must span at least `window` words, or the whole item if it is shorter. A document is
    contaminated if matches cover at least `percent` percent of its words.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = SLICE_BYTES
    benchmark_block_bytes: int = 8 * 1024**2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, longest_match, matches, contaminated) per row.

    `matches` lists every maximal exact match against a benchmark (item_id, text) row, and `n_hit`
    counts the words covered by any match. Null and empty texts have no words and match nothing.
    Duplicate documents each get their own row. `item_ids` is deduplicated and excludes null ids,
    though their matches still count. Texts are searched in full, and other columns are ignored.
    """
    results_df = _search_all_blocks(
        docs_df.select("doc_id", "text"), benchmark_df, search
    )
    return results_df.select("row.doc_id", *results_df.columns[1:])


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    return (
        _search_all_blocks(docs_df, benchmark_df, search)
        .filter("NOT contaminated")
        .select("row.*")
    )


def longest_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each item suffix's longest match as (item_id, item_start, length, doc_id, start).

    All shards are searched, and only one location is reported for ties. Suffixes whose first word
    does not occur in the corpus are omitted.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text")
    best_match = F.min(
        struct((-col("length")).alias("shortness"), "doc_id", "start")
    ).alias("best")
    block_dfs = [
        spill(
            texts_df.mapInArrow(
                partial(_find_longest_match_per_shard, shared_items, search),
                LONGEST_MATCH_SCHEMA,
            )
            .groupBy("item_id", "item_start")
            .agg(best_match)
        )
        for shared_items in _iter_benchmark_blocks(benchmark_df, search)
    ]
    return reduce(DataFrame.union, block_dfs).selectExpr(
        "item_id",
        "item_start",
        "-best.shortness AS length",
        "best.doc_id",
        "best.start",
    )


class _BenchmarkIndex:
    """A tokenized benchmark block, with lookup arrays that hold one entry per item suffix."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = table["item_id"].combine_chunks()
        self._words = split_words(
            table["text"].combine_chunks(), SEPARATORS, lower=True
        )
        self.item = arrays.row_indices(self._words.bounds)
        self.starts = np.arange(len(self.item)) + self.item
        self.item_start = np.arange(len(self.item)) - self._words.bounds[self.item]
        self.needed = np.minimum(self._words.counts, window)[self.item]

    def spelled_like(self, shard: TokenizedTexts) -> np.ndarray:
        """Encode all items with the shard's vocabulary, ending each with a `NO_WORD` sentinel."""
        word_ids = lookup_word_indices(shard.vocabulary, self._words.vocabulary)[
            self._words.ids
        ]
        return np.insert(word_ids, self._words.bounds[1:], NO_WORD)


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, search: ContaminationConfig
) -> Iterator[WorkerCache[_BenchmarkIndex]]:
    """Yield one or more blocks, each exceeding the size limit by at most its first item."""
    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "nvl(text, '') AS text"
    ).distinct()
    items_df = items_df.withColumn("bytes", octet_length("text") + ITEM_OVERHEAD_BYTES)
    total_bytes = items_df.agg(F.sum("bytes")).first()[0] or 0
    block_bytes = search.benchmark_block_bytes
    block_dfs = [items_df]
    if total_bytes > block_bytes:
        offsets_df = with_running_total(items_df, ["item_id", "text"], "bytes", "end")
        end_offset = col("end")
        block_dfs = [
            offsets_df.filter(end_offset.between(start + 1, start + block_bytes))
            for start in range(0, total_bytes, block_bytes)
        ]
    for block_df in block_dfs:
        table = block_df.select("item_id", "text").toArrow()
        yield WorkerCache(
            benchmark_df.sparkSession, _BenchmarkIndex, table, search.window
        )


def _search_all_blocks(
    docs_df: DataFrame, benchmark_df: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Return each document's input columns in a `row` struct, followed by its match results."""
    matches_df = docs_df.select(
        struct("*").alias("row"), array().cast(MATCHES_TYPE).alias("matches")
    )
    for block_index, shared_items in enumerate(
        _iter_benchmark_blocks(benchmark_df, search)
    ):
        search_shard = partial(_find_maximal_matches, shared_items)
        block_matches = apply_text_udf(
            search_shard, f"n_words bigint, matches {MATCHES_TYPE}", search.shard_bytes
        )
        # Materialize the rows between blocks so that a worker holds only one block in memory.
        input_df = (spill(matches_df) if block_index else matches_df).withColumn(
            "text", col("row.text")
        )
        matches_df = input_df.withColumn("new", block_matches).selectExpr(
            "row", "new.n_words", "concat(matches, new.matches) AS matches"
        )
    covered_words_sql = """aggregate(sort_array(matches), named_struct('words', 0L, 'reach', 0L), (seen, m) ->
        named_struct(
            'words', seen.words + greatest(0, m.start + m.length - greatest(m.start, seen.reach)),
            'reach', greatest(seen.reach, m.start + m.length))).words"""
    return matches_df.selectExpr(
        "row",
        "n_words",
        f"{covered_words_sql} AS n_hit",
        "sort_array(array_distinct(array_compact(matches.item_id))) AS item_ids",
        "nvl(array_max(matches.length), 0) AS longest_match",
        "sort_array(matches) AS matches",
    ).withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {search.percent} * n_words")
    )


def _find_maximal_matches(
    shared_items: WorkerCache[_BenchmarkIndex], texts: pa.Array
) -> pa.StructArray:
    items = shared_items.get()
    words = split_words(texts, SEPARATORS, lower=True)
    index = SuffixArray(words)
    query = items.spelled_like(words)
    match_lengths, _ = index.longest_matches(query, items.starts)
    matched_suffixes = np.flatnonzero(match_lengths >= items.needed)
    first_ranks, counts = index.occurrences(
        query, items.starts[matched_suffixes], items.needed[matched_suffixes]
    )

    pair_batches = [np.empty((2, 0), np.int64)]
    for batch_slice in arrays.slice_by_weight(counts, OCCURRENCES_PER_BATCH):
        suffixes = np.repeat(matched_suffixes[batch_slice], counts[batch_slice])
        positions = index.suffixes[
            arrays.concat_ranges(first_ranks[batch_slice], counts[batch_slice])
        ]
        # If the preceding words also match, this is only a suffix of a longer match.
        is_left_maximal = (
            query[items.starts[suffixes] - 1] != index.symbols[positions - 1]
        )
        pair_batches.append(
            np.stack([suffixes[is_left_maximal], positions[is_left_maximal]])
        )
    pairs = np.concatenate(pair_batches, axis=1)
    suffixes, positions = pairs[:, np.argsort(pairs[1])]

    text_indices, starts = index.locate(positions)
    matches = arrays.struct_array(
        start=starts,
        length=index.shared_length(query, items.starts[suffixes], positions),
        item_id=items.ids.take(items.item[suffixes]),
        item_start=items.item_start[suffixes],
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return arrays.struct_array(
        n_words=words.counts, matches=arrays.list_array(matches, offsets)
    )


def _find_longest_match_per_shard(
    shared_items: WorkerCache[_BenchmarkIndex],
    search: ContaminationConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    items = shared_items.get()
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"], search.shard_bytes):
            words = split_words(texts, SEPARATORS, lower=True)
            index = SuffixArray(words)
            match_lengths, positions = index.longest_matches(
                items.spelled_like(words), items.starts
            )
            matched_suffixes = np.flatnonzero(match_lengths)
            text_indices, starts = index.locate(positions[matched_suffixes])
            yield pa.record_batch(
                {
                    "item_id": items.ids.take(items.item[matched_suffixes]),
                    "item_start": items.item_start[matched_suffixes],
                    "length": match_lengths[matched_suffixes],
                    "doc_id": doc_ids.take(text_indices),
                    "start": starts,
                }
            )
            doc_ids = doc_ids[len(texts) :]
