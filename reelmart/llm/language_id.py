"""Language identification using word frequencies with character n-gram backoff.

A word found in any language profile is scored by its negative log frequency in each language.
Out-of-vocabulary words use the mean cost of their known character n-grams, at the longest length
with a match. A word or n-gram missing from a language incurs a fixed penalty. The language with the
lowest cost is predicted.

Words are lower-cased runs of Unicode letters and marks. Training uses all text, and n-gram counts
are derived from the table of distinct words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10

from reelmart.llm import arrays
from reelmart.llm.tasks import WorkerCache, apply_text_udf, iter_text_slices
from reelmart.llm.words import (
    TokenizedTexts,
    lookup_word_indices,
    split_words,
    strings_from_offsets,
    to_utf8_bytes,
)
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import Scratch

UNDETERMINED = "und"
ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
WHOLE_WORD_LENGTH = 0
# Extra log10 cost of an unseen feature over the rarest known feature of the same length.
UNSEEN_FEATURE_PENALTY = 0.5


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in descending frequency order and their (length, feature, lang, cost) table.

    Whole-word features have length 0.
    """

    languages: list[str]
    costs: pa.Table


def fit_language_profiles(
    docs: DataFrame, longest_ngram: int = 4, max_entries: int = 4_000_000
) -> LanguageProfiles:
    """Fit profiles on the full text of all (text, lang) rows with a non-null language.

    A feature is kept if its relative frequency is at least (number of tables / `max_entries`), with
    one table per language and length. This bounds the model size; rarer words use n-gram backoff.
    """
    labelled = docs.select("text", "lang").filter("lang IS NOT NULL")
    with Scratch(docs.sparkSession) as scratch:
        partial_word_counts = labelled.mapInArrow(
            _count_words, "lang string, feature string, n bigint"
        )
        word_counts = scratch.spill(
            partial_word_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        )
        partial_ngram_counts = word_counts.mapInArrow(
            lambda batches: _count_ngrams(batches, longest_ngram),
            "lang string, feature string, n bigint, length bigint",
        )
        ngram_counts = partial_ngram_counts.groupBy("lang", "feature", "length").agg(
            F.sum("n").alias("n")
        )
        counts = scratch.spill(ngram_counts).unionByName(
            word_counts.withColumn("length", lit(WHOLE_WORD_LENGTH))
        )
        totals, num_tables = scratch.spill_and_count(
            counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
        )
        frequency = col("n") / col("total")
        frequent = lookup_join(counts, totals, ["lang", "length"]).filter(
            frequency >= num_tables / max_entries
        )
        costs = frequent.select(
            "length", "feature", "lang", (-log10(frequency)).alias("cost")
        ).toArrow()
    doc_counts = labelled.groupBy("lang").count().collect()
    return LanguageProfiles(
        [lang for _, lang in sorted((-n, lang) for lang, n in doc_counts)], costs
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each row, based only on its full `text`.

    `score` is the predicted language's per-word likelihood, normalized over all languages. Null
    texts and texts without letters get `und` with score 0, as does every text if the profiles are
    empty. Ties go to the more frequent language. Duplicate rows and null ids are preserved, and
    other columns are ignored.
    """
    classifier = WorkerCache(
        docs.sparkSession, _LanguageClassifier, profiles.languages, profiles.costs
    )
    prediction = apply_text_udf(
        lambda texts: classifier.get().identify(texts), "lang_pred string, score double"
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII non-letters first, so the slower Unicode rules run once per distinct token."""
    coarse = split_words(texts, ASCII_NON_LETTERS, lower=True)
    vocabulary = coarse.vocabulary
    has_non_letters = pc.invert(pc.utf8_is_alpha(vocabulary))
    cleaned = pc.replace_substring_regex(
        vocabulary.filter(has_non_letters), r"(^\pM|[^\pL\pM])\PL*", " "
    )
    fine = split_words(
        pc.utf8_lower(pc.replace_with_mask(vocabulary, has_non_letters, cleaned))
    )
    words_per_token = fine.counts[coarse.ids]
    ids = fine.ids[arrays.concat_ranges(fine.bounds[coarse.ids], words_per_token)]
    return TokenizedTexts(
        fine.vocabulary, ids, arrays.lengths_to_offsets(words_per_token)[coarse.bounds]
    )


def _character_ngrams(words: pa.Array, length: int) -> TokenizedTexts:
    """Return the character n-grams of each word, padded with a space on both sides."""
    space, separator = (pa.scalar(text, words.type) for text in (" ", ""))
    data, byte_offsets = to_utf8_bytes(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    utf8_bytes = np.frombuffer(data, np.uint8)
    char_offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    word_offsets = np.searchsorted(char_offsets, byte_offsets)
    counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    starts = arrays.concat_ranges(word_offsets[:-1], counts)
    byte_lengths = char_offsets[starts + length] - char_offsets[starts]
    packed = utf8_bytes[
        arrays.concat_ranges(char_offsets[starts], byte_lengths)
    ].tobytes()
    encoded = strings_from_offsets(
        packed, arrays.lengths_to_offsets(byte_lengths)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        arrays.lengths_to_offsets(counts),
    )


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_features(
    lang: pa.Scalar, features: TokenizedTexts, weights: np.ndarray | None = None
) -> pa.RecordBatch:
    counts = np.bincount(features.ids, weights).astype(np.int64)
    vocabulary = features.vocabulary.cast(pa.string())
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(counts)), "feature": vocabulary, "n": counts}
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _group_by_language(batches):
        for texts in iter_text_slices(rows["text"]):
            yield _count_features(lang, _split_letter_words(texts))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    for lang, rows in _group_by_language(batches):
        for length in range(1, max_length + 1):
            ngrams = _character_ngrams(rows["feature"], length)
            counts = _count_features(
                lang, ngrams, np.repeat(rows["n"].to_numpy(), ngrams.counts)
            )
            yield counts.append_column("length", pa.repeat(length, len(counts)))


class _FeatureTable:
    """Sparse table of same-length features, storing savings: the unseen-feature cost minus the cost."""

    def __init__(self, costs: pa.Table, languages: pa.Array):
        costs = costs.sort_by("feature")
        encoded = costs["feature"].combine_chunks().dictionary_encode()
        self._features = encoded.dictionary
        self._bounds = arrays.lengths_to_offsets(
            np.bincount(encoded.indices.to_numpy())
        )
        self._language = lookup_word_indices(languages, costs["lang"].combine_chunks())
        cost = costs["cost"].to_numpy()
        self._saving = cost.max(initial=0) + UNSEEN_FEATURE_PENALTY - cost
        self._width = len(languages)

    def look_up(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of features known in any language and a (languages, features) savings matrix."""
        indices = lookup_word_indices(self._features, features)
        known_positions = np.flatnonzero(indices >= 0)
        entry_counts = np.diff(self._bounds)[indices[known_positions]]
        entries = arrays.concat_ranges(
            self._bounds[indices[known_positions]], entry_counts
        )
        savings = np.zeros((self._width, len(features)), np.float32)
        savings[self._language[entries], np.repeat(known_positions, entry_counts)] = (
            self._saving[entries]
        )
        return indices >= 0, savings


class _LanguageClassifier:
    def __init__(self, languages: list[str], costs: pa.Table):
        self._languages = pa.array(languages, pa.string())
        lengths = {WHOLE_WORD_LENGTH, *costs["length"].unique().to_pylist()}
        self._ngrams = {
            length: _FeatureTable(
                costs.filter(pc.field("length") == length), self._languages
            )
            for length in sorted(lengths, reverse=True)
        }
        self._words = self._ngrams.pop(WHOLE_WORD_LENGTH)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text."""
        if not len(self._languages):
            undetermined = pa.repeat(UNDETERMINED, len(texts))
            return arrays.struct_array(
                lang_pred=undetermined, score=np.zeros(len(texts))
            )
        words = _split_letter_words(texts)
        mean_savings = _sum_savings_per_text(
            self._savings(words.vocabulary), words
        ) / np.maximum(words.counts, 1)
        predictions = self._languages.take(mean_savings.argmax(axis=0))
        has_letter = words.counts > 0
        return arrays.struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=has_letter
            / (10 ** (mean_savings - mean_savings.max(axis=0))).sum(axis=0),
        )

    def _savings(self, vocabulary: pa.Array) -> np.ndarray:
        is_known, savings = self._words.look_up(vocabulary)
        unscored = np.flatnonzero(~is_known)
        for length, table in self._ngrams.items():
            ngrams = _character_ngrams(vocabulary.take(unscored), length)
            is_known, ngram_savings = table.look_up(ngrams.vocabulary)
            hits = arrays.row_sums(is_known[ngrams.ids], ngrams.bounds)
            savings[:, unscored] = _sum_savings_per_text(
                ngram_savings, ngrams
            ) / np.maximum(hits, 1)
            unscored = unscored[hits == 0]
        return savings


def _sum_savings_per_text(savings: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    return np.stack(
        [arrays.row_sums(row[tokens.ids], tokens.bounds) for row in savings]
    )
