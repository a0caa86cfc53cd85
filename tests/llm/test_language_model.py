import math
from collections import Counter

import numpy as np
import pytest

from reelmart.llm import gru, queries
from reelmart.llm.language_model import score_documents, train_language_model
from tests.llm.support import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    reference_tokenize,
)
from tests.support import assert_same_rows, collect_sorted, get_sample_dir

TINY_ARCHITECTURE = gru.Architecture(
    hidden=6, classes=3, words_per_class=4, lanes=8, window=5
)


def random_parameters():
    size = len(TINY_ARCHITECTURE.initial_parameters(np.ones(2), rare=1))
    return np.random.default_rng(1).normal(0, 0.5, size)


def reference_log_likelihood(weights, tokens):
    """Compute the log-likelihood token by token using the standard GRU equations."""
    total = 0.0
    state = np.zeros(TINY_ARCHITECTURE.hidden)
    prev_token = gru.END
    for token in tokens:
        x = np.split(
            weights.from_input @ weights.embedding[prev_token]
            + weights.gate_bias[:, 0],
            3,
        )
        h = np.split(weights.from_state @ state, 3)
        update, reset = (1 / (1 + np.exp(-x[gate] - h[gate])) for gate in (0, 1))
        state = update * state + (1 - update) * np.tanh(x[2] + reset * h[2])
        class_idx, word_idx = divmod(token, TINY_ARCHITECTURE.words_per_class)
        word_layers = (
            [(weights.to_word[class_idx], word_idx)]
            if token < TINY_ARCHITECTURE.words
            else []
        )
        for layer, target in [(weights.to_class, class_idx), *word_layers]:
            exp_logits = np.exp(layer @ np.append(state, 1))
            total += math.log(exp_logits[target] / exp_logits.sum())
        prev_token = token
    return total


def test_hidden_state_persists_across_windows_and_resets_between_texts(monkeypatch):
    monkeypatch.setattr(gru, "TOKENS_PER_SCORING_WINDOW", 16)
    weights = TINY_ARCHITECTURE.unpack(random_parameters())
    rng = np.random.default_rng(2)
    texts = [[*rng.integers(1, 13, size), gru.END] for size in (0, 70, 3, 9, 0, 200, 9)]
    actual = gru.log_likelihoods(
        weights, np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, text) for text in texts]
    )


def test_log_likelihood_is_numerically_stable_for_extreme_logits():
    weights = TINY_ARCHITECTURE.unpack(random_parameters().astype(np.float32))
    tokens = [5, 12, gru.END]
    weights.to_class[:, -1] += [-200, 150, 0, 0]
    actual = gru.log_likelihoods(weights, np.array(tokens), np.array([0, 3]))
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, tokens)], rel=1e-5
    )


def test_gradients_match_finite_differences():
    parameters = random_parameters()
    texts = [[3, 7, 0], [11, 0], [5, 5, 12, 0]]
    inputs = np.array([[0, 3, 7, 0, 11], [0, 5, 5, 12, 0]]).T
    targets = np.array([[3, 7, 0, 11, 0], [5, 5, 12, 0, -1]]).T
    gradients = np.zeros_like(parameters)
    state = np.zeros((TINY_ARCHITECTURE.hidden, 2))
    gru.backpropagate(
        TINY_ARCHITECTURE.unpack(parameters),
        TINY_ARCHITECTURE.unpack(gradients),
        inputs,
        targets,
        state,
    )

    def loss(flat_params):
        return -sum(
            reference_log_likelihood(TINY_ARCHITECTURE.unpack(flat_params), text)
            for text in texts
        )

    perturbations = 1e-6 * np.eye(len(parameters))
    numeric_gradients = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradients == pytest.approx(numeric_gradients, abs=1e-6)


def test_gru_learns_long_range_dependency():
    texts = np.array([[2, 4, 4, 5, 0], [3, 4, 4, 6, 0]])
    trainer = gru.Trainer(
        TINY_ARCHITECTURE,
        TINY_ARCHITECTURE.initial_parameters(np.ones(12), rare=1),
        rate=0.03,
    )
    trainer.learn(texts[np.random.default_rng(0).integers(0, 2, 2403)].ravel())
    weights = TINY_ARCHITECTURE.unpack(trainer.parameters)
    scores = gru.log_likelihoods(weights, texts.ravel(), np.array([0, 5, 10]))
    assert np.exp(scores).sum() > 0.9


@pytest.mark.parametrize("max_broadcast_words", [300, 10**7])
def test_base_scores_match_brute_force(spark, as_if_large, max_broadcast_words):
    rows = build_rows_with_edge_cases(
        [generate_text(seed, 30 * seed, vocabulary=3 + seed**2) for seed in range(20)]
    )
    train_rows = rows[::2]
    counts = Counter(
        word
        for _, text in train_rows
        for word in [*reference_tokenize(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [
            counts[word] for word in [*reference_tokenize(text, lower=True), None]
        ]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )

    architecture = gru.Architecture(hidden=4, classes=2, words_per_class=4)
    model = train_language_model(
        create_documents_df(spark, train_rows, "word"),
        architecture,
        max_broadcast_words,
    )
    scored_df = score_documents(
        create_documents_df(spark, rows, "score", "row_id"), model
    )
    assert_same_rows(
        collect_sorted(scored_df, "doc_id", "n_tokens", "n_known", "base_score"),
        expected,
    )
    assert all(-math.inf < score < 0 for (score,) in collect_sorted(scored_df, "score"))


def test_rare_and_unseen_words_split_probability_by_smoothed_count(spark):
    architecture = gru.Architecture(hidden=4, classes=1, words_per_class=2)
    model = train_language_model(
        create_documents_df(spark, [(1, "a a a b b c")]), architecture
    )
    scored_df = score_documents(
        create_documents_df(spark, list(enumerate(["b", "c", "unseen"]))), model
    )
    rare_log_probs = gru.log_likelihoods(
        architecture.unpack(model.parameters), np.array([2, 0]), np.array([0, 2])
    )
    shares = [
        10**score / math.exp(rare_log_probs[0])
        for _, score in collect_sorted(scored_df, "doc_id", "score")
    ]
    assert shares == pytest.approx([2.5 / 4.5, 1.5 / 4.5, 0.5 / 4.5], rel=1e-4)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored_df = queries.language_model_scores(spark, get_sample_dir("sf0.01")).filter(
        "held_out"
    )
    gain_per_token = scored_df.selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    ).first()[0]
    assert gain_per_token > 0.1


def test_handles_empty_input(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert collect_sorted(score_documents(create_documents_df(spark, []), model)) == []
    scored_df = score_documents(
        create_documents_df(spark, [(1, "a b"), (2, None)]), model
    )
    actual = collect_sorted(scored_df, "n_tokens", "n_known", "base_score")
    assert_same_rows(actual, [(1, 0, 0.0), (3, 0, 0.0)])
