"""Train a GRU language model on a corpus and use it to score full documents.

Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. The
network predicts the most frequent words plus a single rare-word class. That class's probability is
split using exact word counts, so the model is a distribution over all words, including unseen ones.

Training runs for one epoch, split into a few rounds. In each round, every task trains on its
partition from the same initial parameters, and the results are averaged. Only the counts of
frequent words are broadcast; the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    when,
    xxhash64,
)

from reelmart.llm import arrays
from reelmart.llm.gru import END, Architecture, Trainer, log_likelihoods
from reelmart.llm.tasks import WorkerCache, apply_text_udf, iter_text_slices
from reelmart.llm.words import (
    TokenizedTexts,
    lookup_word_indices,
    split_word_strings,
    split_words,
)
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import Scratch, spill

FIRST_WORD_ID = END + 1
# Words are never empty, so the empty string can represent the end token in the word counts.
END_TOKEN = ""
SLICE_BYTES = 8 * 1024**2
# Score several slices at once, so their few long texts are batched in the final time steps.
SCORING_SLICE_BYTES = 8 * SLICE_BYTES
# Parameter averaging points, in sixteenths of the corpus; more frequent early in training.
AVERAGING_SCHEDULE = (1, 3, 8, 16)
NUM_PARAMETER_CHUNKS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its corpus statistics.

    `counts` holds (word, n) for all words. `frequent` holds those with n >= `least_frequent`, sorted
    by descending count.
    """

    architecture: Architecture
    parameters: np.ndarray
    counts: DataFrame
    frequent: pa.Table
    least_frequent: int
    texts: int
    tokens: int
    distinct: int


def train_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    max_broadcast_words: int = 1 << 22,
) -> LanguageModel:
    """Train on the full `text` of every row, treating nulls as empty and including duplicate rows.

    A word is frequent if its relative frequency is at least 1 / `max_broadcast_words`, which caps
    the number of frequent words at that value. Empty input yields a model with an empty vocabulary.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, n bigint"
    )
    counts = spill(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    is_end = col("word") == END_TOKEN
    summary = counts.agg(F.sum(when(is_end, col("n"))), F.sum("n"), count("*")).first()
    num_texts, num_tokens, num_distinct = (value or 0 for value in summary)
    min_count = -(-num_tokens // max_broadcast_words)
    frequent = counts.filter(~is_end & (col("n") >= min_count)).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])

    vocabulary = frequent[: architecture.words - FIRST_WORD_ID]
    unigram_counts = np.append(num_texts, vocabulary["n"].to_numpy())
    parameters = architecture.initial_parameters(
        unigram_counts, rare=num_tokens - unigram_counts.sum()
    )
    shard = pmod(xxhash64("text"), lit(AVERAGING_SCHEDULE[-1]))
    for start, end in zip((0, *AVERAGING_SCHEDULE), AVERAGING_SCHEDULE):
        learning_rate = architecture.learning_rate * (
            1 - start / AVERAGING_SCHEDULE[-1]
        )
        round_texts = docs.select("text").filter(shard.between(start, end - 1))
        parameters = _train_and_average(
            round_texts, vocabulary["word"], architecture, parameters, learning_rate
        )
    return LanguageModel(
        architecture,
        parameters,
        counts,
        frequent,
        min_count,
        num_texts,
        num_tokens,
        num_distinct,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for each (doc_id, text) row.

    `score` is the model's log10 probability of the full text, and `base_score` is the equivalent
    for a unigram baseline with add-0.5 smoothing. A null or empty text contains only the end token.
    Duplicate rows and null ids are scored normally, and other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = model.frequent[: model.architecture.words - FIRST_WORD_ID]
    scorer_factory = partial(_Scorer, model.architecture)
    scorer = WorkerCache(spark, scorer_factory, model.parameters, model.frequent)
    partial_scores = apply_text_udf(
        lambda texts: scorer.get().score(texts),
        "n_tokens long, n_known long, n_rare long, common_logs double, rare_logs double, "
        "infrequent array<struct<word string, times long>>, network double",
        SCORING_SLICE_BYTES,
    )
    # Smoothed counts of all tokens and of those in the network's rare-word class.
    total_mass = model.tokens + 0.5 * (model.distinct + 1)
    common_mass = (pc.sum(vocabulary["n"]).as_py() or 0) + 0.5 * len(vocabulary)
    rare_mass = total_mass - common_mass - (model.texts + 0.5 if model.texts else 0)

    with Scratch(spark) as scratch:
        with_row_ids = docs.select(
            "doc_id", "text", monotonically_increasing_id().alias("row_id")
        )
        with_sums = with_row_ids.withColumn("sums", partial_scores)
        rows = scratch.spill(with_sums.select("row_id", "doc_id", "sums.*"))
        joined = rows.drop("infrequent").join(
            _aggregate_infrequent_words(rows, model), "row_id", "left"
        )
        rare_logs = col("rare_logs") + nvl("more_logs", lit(0.0))
        log_count_sum = col("common_logs") + rare_logs + math.log10(model.texts + 0.5)
        score = col("network") + rare_logs - col("n_rare") * math.log10(rare_mass)
        scored = joined.select(
            "doc_id",
            "n_tokens",
            (expr("n_known + nvl(more_known, 0)") + int(model.texts > 0)).alias(
                "n_known"
            ),
            (log_count_sum - col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
        return spill(scored)


def _aggregate_infrequent_words(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (row_id, more_logs, more_known), aggregated over words whose counts were not broadcast."""
    occurrences = rows.select("row_id", inline("infrequent"))
    counts = model.counts.filter(col("n") < model.least_frequent)
    return (
        lookup_join(occurrences, counts.hint("shuffle_hash"), ["word"], "left")
        .groupBy("row_id")
        .agg(
            expr("sum(times * log10(nvl(n, 0) + 0.5d)) AS more_logs"),
            expr("sum(if(n > 0, times, 0)) AS more_known"),
        )
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from iter_text_slices(batch["text"], SLICE_BYTES)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_slices(batches):
        words = split_words(texts, lower=True)
        vocabulary = words.vocabulary.cast(pa.string())
        yield pa.record_batch({"word": vocabulary, "n": np.bincount(words.ids)})
        yield pa.record_batch({"word": [END_TOKEN], "n": [len(texts)]})


def _build_token_ids(
    ranks: np.ndarray, offsets: np.ndarray, rare_id: int
) -> np.ndarray:
    """Map word frequency ranks (-1 if unranked) to token ids, appending `END` to each text."""
    ids = np.where(ranks < 0, rare_id, np.minimum(ranks + FIRST_WORD_ID, rare_id))
    return np.insert(ids, offsets[1:], END)


def _train_and_average(
    texts: DataFrame,
    vocabulary: pa.ChunkedArray,
    architecture: Architecture,
    parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train one network per partition and average the parameters, weighted by token count."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.to_pylist(), parameters)
    )
    schema = "piece bigint, tokens bigint, parameters array<float>"

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = pa.array(broadcast_state.value[0], pa.string())
        num_tokens = 0
        trainer = Trainer(architecture, broadcast_state.value[1], learning_rate)
        for text_slice in _iter_text_slices(batches):
            words, offsets = split_word_strings(text_slice, lower=True)
            token_ids = _build_token_ids(
                lookup_word_indices(known_words, words), offsets, architecture.words
            )
            trainer.learn(token_ids)
            num_tokens += len(token_ids)
        if num_tokens:
            for chunk_id, values in enumerate(
                np.array_split(trainer.parameters, NUM_PARAMETER_CHUNKS)
            ):
                yield _build_parameter_chunk(chunk_id, num_tokens, values)

    def average_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, num_tokens = 0.0, 0
        for batch in batches:
            token_counts = batch["tokens"].to_numpy()
            weighted_sum += token_counts @ batch[
                "parameters"
            ].flatten().to_numpy().reshape(len(batch), -1)
            chunk_id = batch["piece"][0].as_py()
            num_tokens = num_tokens + int(token_counts.sum())
        yield _build_parameter_chunk(chunk_id, num_tokens, weighted_sum / num_tokens)

    averaged = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("piece")
        .applyInArrow(average_chunk, schema)
        .toArrow()
    )
    broadcast_state.unpersist()
    if not len(averaged):
        return parameters
    return pc.list_flatten(averaged.sort_by("piece")["parameters"]).to_numpy()


def _build_parameter_chunk(
    chunk_id: int, num_tokens: int, values: np.ndarray
) -> pa.RecordBatch:
    parameters = arrays.list_array(
        values.astype(np.float32), np.array([0, len(values)])
    )
    return pa.record_batch(
        {"piece": [chunk_id], "tokens": [num_tokens], "parameters": parameters}
    )


class _Scorer:
    """Computes the score terms that depend only on the network and the frequent-word counts."""

    def __init__(
        self, architecture: Architecture, parameters: np.ndarray, frequent: pa.Table
    ):
        self._weights = architecture.unpack(parameters)
        self._limit = architecture.words
        self._frequent = frequent["word"].combine_chunks()
        # The trailing zero is indexed by rank -1: infrequent words, which the join scores later.
        self._logs = np.append(np.log10(frequent["n"].to_numpy() + 0.5), 0.0)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return the partial sums and infrequent words for each text."""
        token_ids, sums = zip(*map(self._count, iter_text_slices(texts, SLICE_BYTES)))
        batch = pa.concat_batches(sums)
        offsets = arrays.lengths_to_offsets(batch["n_tokens"].to_numpy())
        network_scores = log_likelihoods(
            self._weights, np.concatenate(token_ids), offsets
        ) / math.log(10)
        return batch.append_column(
            "network", pa.array(network_scores)
        ).to_struct_array()

    def _count(self, texts: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        words = split_words(texts, lower=True)
        ranks = lookup_word_indices(self._frequent, words.vocabulary)
        is_rare = (ranks < 0) | (ranks + FIRST_WORD_ID >= self._limit)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return arrays.row_sums(word_values[words.ids], words.bounds)

        sums = arrays.struct_array(
            n_tokens=words.counts + 1,
            n_known=sum_per_text(ranks >= 0),
            n_rare=sum_per_text(is_rare),
            common_logs=sum_per_text(self._logs[ranks] * ~is_rare),
            rare_logs=sum_per_text(self._logs[ranks] * is_rare),
            infrequent=_count_words_per_text(words, ranks < 0),
        )
        token_ids = _build_token_ids(ranks[words.ids], words.bounds, self._limit)
        return token_ids, pa.RecordBatch.from_struct_array(sums)


def _count_words_per_text(
    words: TokenizedTexts, vocab_mask: np.ndarray
) -> pa.ListArray:
    token_mask = vocab_mask[words.ids]
    vocab_size = max(len(words.vocabulary), 1)
    keys = (
        arrays.row_indices(words.bounds)[token_mask] * vocab_size
        + words.ids[token_mask]
    )
    keys, counts = np.unique(keys, return_counts=True)
    word_strings = words.vocabulary.take(keys % vocab_size).cast(pa.string())
    offsets = np.searchsorted(keys, np.arange(len(words.bounds)) * vocab_size)
    return arrays.list_array(
        arrays.struct_array(word=word_strings, times=counts), offsets
    )
