"""A word-level GRU language model with a class-factored softmax, implemented in NumPy.

Word i belongs to class i // words_per_class, and P(word) = P(class) * P(word | class), so each
token needs two small softmaxes instead of one over the full vocabulary. The id after the last word
is the out-of-vocabulary (OOV) id; it is by far the most frequent and has its own class. Sequences
are batched into parallel lanes. Hidden states have shape (features, lanes), which keeps each gate
contiguous in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import e, log2, prod
from typing import NamedTuple, Self

import numpy as np

# End-of-sequence token, also the input used to predict the first word of the next text.
END = 0
TOKENS_PER_SCORING_WINDOW = 8192
TOKENS_PER_SOFTMAX = 1536
LOG2_E, SAFE_EXPONENT = log2(e), 60
# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
MOMENTUM, SMOOTHING, EPSILON = 0.9, 0.99, 1e-7


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters, including the batch size (`lanes`) and BPTT length (`window`)."""

    hidden: int = 24
    classes: int = 64
    words_per_class: int = 64
    lanes: int = 384
    window: int = 16
    learning_rate: float = 0.01

    @property
    def words(self) -> int:
        """The vocabulary size, which is also the OOV id."""
        return self.classes * self.words_per_class

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each `Weights` field. The last column of each output layer is its bias."""
        gate_rows = 3 * self.hidden
        return [
            (self.words + 1, self.hidden),
            (gate_rows, self.hidden),
            (gate_rows, self.hidden),
            (gate_rows, 1),
            (self.classes + 1, self.hidden + 1),
            (self.classes, self.words_per_class, self.hidden + 1),
        ]

    def unpack(self, flat_params: np.ndarray) -> "Weights":
        """Split a flat parameter vector into `Weights` views without copying."""
        split_indices = np.cumsum([prod(shape) for shape in self.shapes])[:-1]
        return Weights(
            *map(np.reshape, np.split(flat_params, split_indices), self.shapes)
        )

    def initial_parameters(
        self, counts: np.ndarray, rare: int, seed: int = 0
    ) -> np.ndarray:
        """Initialize a unigram model from the first ids' `counts` and the OOV count `rare`."""
        flat_params = np.zeros(sum(map(prod, self.shapes)), np.float32)
        weights = self.unpack(flat_params)
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.3, weights.embedding.shape)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        weights.gate_bias[: self.hidden] = 1
        smoothed_counts = np.pad(
            counts + 0.5, (0, self.words - len(counts)), constant_values=1e-6
        )
        counts_by_class = smoothed_counts.reshape(self.classes, -1)
        weights.to_class[:, -1] = np.log(
            [*counts_by_class.sum(axis=1), rare + 0.5] / smoothed_counts.sum()
        )
        weights.to_word[..., -1] = np.log(
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        )
        return flat_params


class Weights(NamedTuple):
    """Model weights or their gradients. Gate rows are ordered update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_word: np.ndarray


def log_likelihoods(
    weights: Weights, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood (natural log) of each text. Every text must end with `END`.

    Each text gets its own lane, longest first, and its hidden state carries across windows.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    inputs = np.roll(tokens, 1)
    totals = np.zeros(len(order))
    state = np.zeros((weights.from_state.shape[1], len(order)), weights.embedding.dtype)
    window_start = 0
    while n_lanes := np.count_nonzero(lengths > window_start):
        n_steps = min(
            max(TOKENS_PER_SCORING_WINDOW // n_lanes, 1),
            lengths[n_lanes // 2] - window_start,
        )
        timesteps = window_start + np.arange(n_steps)[:, None]
        token_indices = np.minimum(starts[:n_lanes] + timesteps, len(tokens) - 1)
        layer = _GRULayer(
            weights, inputs[token_indices], state[:, :n_lanes], learns=False
        )
        targets = np.where(timesteps < lengths[:n_lanes], tokens[token_indices], -1)
        for positions, softmax in _HierarchicalSoftmax.in_portions(
            weights, layer.features, targets
        ):
            totals[:n_lanes] += np.bincount(
                positions % n_lanes, softmax.log_probabilities(), n_lanes
            )
        state = layer.state
        window_start = window_start + n_steps
    return totals[np.argsort(order)]


def backpropagate(
    weights: Weights,
    grads: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Accumulate the gradient of one window's summed loss into `grads` and return the final state.

    `inputs` and `targets` have shape (steps, lanes). Negative targets mark padding.
    """
    layer = _GRULayer(weights, inputs, state, learns=True)
    d_states = np.zeros((targets.size, len(state)), state.dtype)
    for positions, softmax in _HierarchicalSoftmax.in_portions(
        weights, layer.features, targets
    ):
        d_states[positions] = softmax.backward(grads)
    layer.backward(grads, d_states.reshape(*targets.shape, -1))
    return layer.state


class Trainer:
    """Trains with Adam and truncated BPTT: hidden states carry across windows, gradients do not."""

    def __init__(self, architecture: Architecture, parameters: np.ndarray, rate: float):
        self.parameters = parameters.copy()
        self._architecture = architecture
        self._rate = rate
        self._updates = 0
        self._slope, self._mean, self._square = np.zeros(
            (3, len(parameters)), np.float32
        )

    def learn(self, tokens: np.ndarray) -> None:
        """Run one training pass over `END`-terminated texts, split into equal-length lanes."""
        architecture = self._architecture
        weights = architecture.unpack(self.parameters)
        grads = architecture.unpack(self._slope)
        n_lanes = min(architecture.lanes, -(-len(tokens) // architecture.window))
        padding = 0, -len(tokens) % n_lanes
        inputs = np.pad(np.roll(tokens, 1), padding).reshape(n_lanes, -1).T.copy()
        targets = (
            np.pad(tokens, padding, constant_values=-1).reshape(n_lanes, -1).T.copy()
        )
        state = np.zeros((architecture.hidden, n_lanes), np.float32)
        for start in range(0, len(inputs), architecture.window):
            window = slice(start, start + architecture.window)
            self._slope[:] = 0
            state = backpropagate(
                weights, grads, inputs[window], targets[window], state
            )
            self._step(n_lanes * architecture.window)

    def _step(self, tokens: int) -> None:
        self._updates += 1
        # Moments are stored as unnormalized decaying sums and rescaled once at the end.
        grad = self._slope
        grad *= 1 / tokens
        # Prevent the moments of unused words from decaying into subnormal floats, which are slow.
        grad += 1e-15
        self._mean *= MOMENTUM
        self._mean += grad
        self._square *= SMOOTHING
        self._square += np.square(grad, out=grad)
        mean_scale = (1 - MOMENTUM) / (1 - MOMENTUM**self._updates)
        rms_scale = ((1 - SMOOTHING) / (1 - SMOOTHING**self._updates)) ** 0.5
        step = np.sqrt(self._square, out=grad)
        step += EPSILON / (1 - SMOOTHING) ** 0.5
        np.divide(self._mean, step, out=step)
        step *= self._rate * mean_scale / rms_scale
        self.parameters -= step


class _GRULayer:
    """Forward pass over one window, caching activations for backpropagation if `learns` is set.

    `features` has shape (steps, lanes, hidden + 1) and holds each hidden state followed by a
    constant 1 for the bias. `state` is the final hidden state.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray, learns: bool
    ):
        hidden_size = len(state)
        self._weights = weights
        self._inputs = inputs
        self._steps = []
        self._embedded = np.ones((*inputs.shape, hidden_size + 1), state.dtype)
        self._embedded[..., :-1] = weights.embedding.take(inputs, axis=0)
        self.features = np.empty_like(self._embedded)
        self.features[..., -1] = 1
        # sigmoid(x) is (1 + tanh(x / 2)) / 2, and halving the weights is cheaper than halving x.
        gate_scale = np.repeat([0.5, 0.5, 1], hidden_size).astype(state.dtype)[:, None]
        input_weights = gate_scale * np.hstack([weights.from_input, weights.gate_bias])
        recurrent_weights = gate_scale * weights.from_state

        for embeddings, carry_mask, features in zip(
            self._embedded, inputs != END, self.features
        ):
            prev_state = state * carry_mask.astype(state.dtype)
            gates = input_weights @ embeddings.T
            recurrent = recurrent_weights @ prev_state
            sigmoid_gates = gates[: 2 * hidden_size]
            candidate = gates[2 * hidden_size :]
            sigmoid_gates += recurrent[: 2 * hidden_size]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += (
                reset_term := sigmoid_gates[hidden_size:] * recurrent[2 * hidden_size :]
            )
            np.tanh(candidate, out=candidate)
            update_term = prev_state - candidate
            update_term *= sigmoid_gates[:hidden_size]
            state = update_term + candidate
            features[:, :-1] = state.T
            if learns:
                self._steps.append(
                    (prev_state, gates, reset_term, update_term, carry_mask)
                )
        self.state = state

    def backward(self, grads: Weights, d_outputs: np.ndarray) -> None:
        """Backpropagate through the window into `grads`, given the loss gradient at each state."""
        weights, (hidden_size, n_lanes) = self._weights, self.state.shape
        d_state = np.zeros_like(self.state)
        d_gates = np.empty((3 * hidden_size, n_lanes), self.state.dtype)
        d_update, d_reset, d_candidate = d_gates.reshape(3, hidden_size, n_lanes)
        d_input_weights = 0
        d_embeddings = np.empty(
            (len(self._steps), hidden_size, n_lanes), self.state.dtype
        )
        for step in reversed(range(len(self._steps))):
            prev_state, gates, reset_term, update_term, carry_mask = self._steps.pop()
            update, reset, candidate = gates.reshape(3, hidden_size, n_lanes)
            d_state += d_outputs[step].T
            d_carry = d_state * update
            d_state -= d_carry
            np.multiply(d_state, update_term, out=d_update)
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            d_recurrent = d_candidate * reset
            np.multiply(d_candidate - d_recurrent, reset_term, out=d_reset)
            d_input_weights += d_gates @ self._embedded[step]
            np.matmul(weights.from_input.T, d_gates, out=d_embeddings[step])
            d_candidate[:] = d_recurrent
            grads.from_state[:] += d_gates @ prev_state.T
            d_state = weights.from_state.T @ d_gates
            d_state += d_carry
            d_state *= carry_mask.astype(d_state.dtype)
        grads.from_input[:] += d_input_weights[:, :-1]
        grads.gate_bias[:] += d_input_weights[:, -1:]
        flat_indices = (
            self._inputs[:, None, :].astype(np.int64) * hidden_size
            + np.arange(hidden_size)[:, None]
        )
        np.add.at(
            grads.embedding.reshape(-1), flat_indices.ravel(), d_embeddings.ravel()
        )


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for a batch of tokens sorted by target class."""

    def __init__(self, weights: Weights, features: np.ndarray, targets: np.ndarray):
        self._weights, self._features = weights, features
        class_ids, within_class_ids = np.divmod(targets, weights.to_word.shape[1])
        class_offsets = np.searchsorted(
            class_ids, np.arange(len(weights.to_word) + 1)
        ).tolist()
        self._runs = [
            (c, slice(start, end))
            for c, (start, end) in enumerate(pairwise(class_offsets))
            if start < end
        ]
        self._named = n_in_vocab = class_offsets[-1]

        # Use base-2 logits because exp2 is cheaper than exp.
        scaled_features = features.T.copy()
        scaled_features *= LOG2_E
        word_logits = np.empty((weights.to_word.shape[1], n_in_vocab), features.dtype)
        for class_id, class_slice in self._runs:
            np.matmul(
                weights.to_word[class_id],
                scaled_features[:, class_slice],
                out=word_logits[:, class_slice],
            )
        self._of_word = _Softmax(word_logits, within_class_ids[:n_in_vocab])
        self._of_class = _Softmax(weights.to_class @ scaled_features, class_ids)

    @classmethod
    def in_portions(
        cls, weights: Weights, features: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Self]]:
        """Yield (flat positions, softmax) in batches that fit the CPU cache, skipping padding."""
        targets, features = targets.ravel(), features.reshape(targets.size, -1)
        class_ids = (targets // weights.to_word.shape[1]).astype(np.int16)
        order = np.argsort(class_ids, kind="stable")[np.count_nonzero(targets < 0) :]
        for start in range(0, len(order), TOKENS_PER_SOFTMAX):
            positions = order[start : start + TOKENS_PER_SOFTMAX]
            yield positions, cls(
                weights, features.take(positions, axis=0), targets[positions]
            )

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each target."""
        log_probs = self._of_class.log_probabilities()
        log_probs[: self._named] += self._of_word.log_probabilities()
        return log_probs

    def backward(self, grads: Weights) -> np.ndarray:
        """Accumulate output layer gradients and return the loss gradient at each hidden state."""
        d_class_logits = self._of_class.slopes()
        d_word_logits = self._of_word.slopes()
        grads.to_class[:] += d_class_logits @ self._features
        d_states = d_class_logits.T @ self._weights.to_class[:, :-1]
        d_word_states = np.empty_like(d_states[: self._named])
        word_weights = self._weights.to_word[..., :-1]
        for class_id, class_slice in self._runs:
            d_logits = d_word_logits[:, class_slice]
            weight_grad = grads.to_word[class_id]
            weight_grad += d_logits @ self._features[class_slice]
            np.matmul(
                d_logits.T, word_weights[class_id], out=d_word_states[class_slice]
            )
        d_states[: self._named] += d_word_states
        return d_states


class _Softmax:
    """Softmax cross-entropy over base-2 logits of shape (labels, tokens). Overwrites `logits`."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        # Hidden states lie in [-1, 1], so logits rarely need shifting for numerical stability.
        if (
            logits.max(initial=0) > SAFE_EXPONENT
            or logits[0].min(initial=0) < -SAFE_EXPONENT
        ):
            logits -= logits.max(axis=0)
        self._right = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
        self._right_logits = logits.take(self._right)
        self._odds = np.exp2(logits, out=logits)
        self._totals = np.ones(len(logits), logits.dtype) @ self._odds

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        return self._right_logits / LOG2_E - np.log(self._totals)

    def slopes(self) -> np.ndarray:
        """Return the loss gradient w.r.t. the base-e logits. Works in place, so call only once."""
        self._odds *= 1 / self._totals
        self._odds.reshape(-1)[self._right] -= 1
        return self._odds
