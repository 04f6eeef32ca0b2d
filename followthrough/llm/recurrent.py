"""Per-task NumPy implementation of the language model: a GRU with a class-factored softmax.

The cell follows Cho et al. (2014). The output layer follows Mikolov et al. (2011): it predicts a token's class and
then the token within the class, which costs about the square root of a full softmax. Token 0 (EOS) ends a document
and is also the first input of the next one, which starts from a zero hidden state.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from followthrough.llm.ragged import Ragged, sizes_to_offsets, spans

EOS_TOKEN = 0
# Backpropagation through time is truncated to this many tokens. The hidden state carries over between windows.
WINDOW = 16
MAX_LANES = 512
MIN_UPDATES = 32
TOKENS_PER_SCORING_WINDOW = 8192


class Weights(NamedTuple):
    """Named views into the flat parameter vector that tasks exchange and the optimizer updates."""

    embeddings: np.ndarray
    from_input: np.ndarray
    input_bias: np.ndarray
    to_gates: np.ndarray
    to_proposal: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_token: np.ndarray
    token_bias: np.ndarray


class Network(NamedTuple):
    """The network architecture. Class `c` covers the token IDs in `[class_bounds[c], class_bounds[c + 1])`."""

    hidden: int
    class_bounds: np.ndarray

    def _shapes(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        num_classes = len(self.class_bounds) - 1
        vocab_size = int(self.class_bounds[-1])
        cell_shapes = [
            (vocab_size, hidden),
            (3, hidden, hidden),
            (3, 1, hidden),
            (2, hidden, hidden),
            (hidden, hidden),
        ]
        return [
            *cell_shapes,
            (num_classes, hidden),
            (num_classes, 1),
            (vocab_size, hidden),
            (vocab_size, 1),
        ]

    def unflatten(self, vector: np.ndarray) -> Weights:
        """Split a flat weight or gradient vector into named views."""
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self._shapes()])[:-1]
        )
        return Weights(*map(np.reshape, parts, self._shapes()))

    def initial(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize random recurrent weights and an output layer that predicts the unigram distribution."""
        params = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self.unflatten(params)
        rng = np.random.default_rng(seed)
        for matrix in (
            weights.embeddings,
            weights.from_input,
            weights.to_gates,
            weights.to_proposal,
        ):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        # Initial update gates range from near 0 to 0.5, so the units retain state over different timescales.
        weights.input_bias[0] = np.linspace(-3, 0, self.hidden)
        class_frequencies = np.add.reduceat(frequencies, self.class_bounds[:-1])
        weights.class_bias[:, 0] = np.log(class_frequencies / class_frequencies.sum())
        weights.token_bias[:, 0] = np.log(
            frequencies / np.repeat(class_frequencies, np.diff(self.class_bounds))
        )
        return params

    def log_probabilities(self, params: np.ndarray, documents: Ragged) -> np.ndarray:
        """Return the natural log-probability of each token, given all preceding tokens in its document.

        Documents are processed as one batch, longest first, so the active ones are always the first rows of the state.
        """
        weights = self.unflatten(params)
        sizes = documents.sizes
        num_active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        starts = documents.offsets[np.argsort(-sizes, kind="stable")]
        indices = starts[spans(np.zeros_like(num_active), num_active)] + np.repeat(
            np.arange(len(num_active)), num_active
        )
        targets = documents.values[indices]
        bounds = sizes_to_offsets(num_active)
        inputs = np.concatenate(
            [
                np.full(len(sizes), EOS_TOKEN),
                documents.values[indices[len(sizes) :] - 1],
            ]
        )

        input_proj = weights.embeddings @ weights.from_input + weights.input_bias
        state = np.zeros((len(sizes), self.hidden), params.dtype)
        log_probs = np.empty(len(indices))
        window_states, window_start = [], 0
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            state = _gru_step(
                weights,
                input_proj.take(inputs[start:end], axis=1),
                state[: end - start],
            )[0]
            window_states.append(state)
            if end - window_start >= TOKENS_PER_SCORING_WINDOW or end == len(indices):
                window = slice(window_start, end)
                log_probs[indices[window]] = self._output(
                    weights, np.concatenate(window_states), targets[window]
                )[0]
                window_states, window_start = [], end
        return log_probs

    def train(
        self, params: np.ndarray, streams: Iterable[np.ndarray], learning_rate: float
    ) -> tuple[np.ndarray, int]:
        """Train for one epoch on streams of whole documents with Adam. Return the new weights and the token count.

        Each stream is split into a batch of parallel sequences, and each update uses the next window of all of them.
        """
        # An unpickled array has its own copy of its dtype, which puts `np.add.at` on a much slower path.
        params = params.astype(np.float32)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        num_tokens = num_updates = 0
        for stream in streams:
            batch_size = min(max(len(stream) // (WINDOW * MIN_UPDATES), 1), MAX_LANES)
            shape = (batch_size, math.ceil(len(stream) / batch_size))
            inputs = np.resize(np.roll(stream, 1), shape).T
            targets = np.resize(stream, shape).T
            state = np.zeros((batch_size, self.hidden), params.dtype)
            for start in range(0, len(targets), WINDOW):
                window = slice(start, start + WINDOW)
                gradient, state, _ = self.gradient(
                    params, inputs[window], targets[window], state
                )
                num_updates += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                step_size = (
                    learning_rate
                    * math.sqrt(1 - 0.99**num_updates)
                    / (1 - 0.9**num_updates)
                )
                params -= step_size * first_moment / (np.sqrt(second_moment) + 0.1)
            num_tokens += len(stream)
        return params, num_tokens

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Backpropagate through one window of shape (time, batch). Return the gradient, final state and loss."""
        gradient = np.zeros_like(params)
        weights = self.unflatten(params)
        grads = self.unflatten(gradient)
        embedded = weights.embeddings.take(inputs.ravel(), axis=0)
        input_proj = (embedded @ weights.from_input + weights.input_bias).reshape(
            3, *inputs.shape, self.hidden
        )
        doc_starts = [np.flatnonzero(tokens == EOS_TOKEN) for tokens in inputs]

        activations = []
        for t in range(len(inputs)):
            prev_state = state.copy()
            prev_state[doc_starts[t]] = 0
            state, gates, candidate, gated_state = _gru_step(
                weights, input_proj[:, t], prev_state
            )
            activations.append((state, prev_state, gated_state, gates, candidate))
        states, prev_states, gated_states = (
            np.concatenate([step[i] for step in activations]) for i in range(3)
        )
        log_probs, d_output = self._output(weights, states, targets.ravel(), grads)

        d_input_proj, d_state = np.empty_like(input_proj), 0
        w_gates_t = weights.to_gates.transpose(0, 2, 1).copy()
        w_candidate_t = weights.to_proposal.T.copy()
        for t in reversed(range(len(inputs))):
            _, prev_state, gated_state, (update, reset), candidate = activations[t]
            d_state = (
                d_state + d_output[t * len(prev_state) : (t + 1) * len(prev_state)]
            )
            d_candidate = d_state * update
            d_input_proj[2, t] = d_candidate * (1 - candidate * candidate)
            d_gated_state = d_input_proj[2, t] @ w_candidate_t
            d_input_proj[0, t] = d_candidate * (candidate - prev_state) * (1 - update)
            d_input_proj[1, t] = d_gated_state * gated_state * (1 - reset)
            d_state_via_update, d_state_via_reset = d_input_proj[:2, t] @ w_gates_t
            d_state = (
                d_state
                - d_candidate
                + d_gated_state * reset
                + d_state_via_update
                + d_state_via_reset
            )
            d_state[doc_starts[t]] = 0

        d_input_proj = d_input_proj.reshape(3, -1, self.hidden)
        grads.to_gates[:] = prev_states.T @ d_input_proj[:2]
        grads.to_proposal[:] = gated_states.T @ d_input_proj[2]
        grads.from_input[:] = embedded.T @ d_input_proj
        grads.input_bias[:] = np.ones((1, inputs.size), params.dtype) @ d_input_proj
        d_embedded = sum(
            d_proj @ matrix.T
            for d_proj, matrix in zip(d_input_proj, weights.from_input, strict=True)
        )
        flat_indices = np.add.outer(
            inputs.ravel() * self.hidden, np.arange(self.hidden)
        )
        np.add.at(grads.embeddings.ravel(), flat_indices.ravel(), d_embedded.ravel())
        return gradient, state, -log_probs.sum()

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log-probabilities. Given `grads`, fill it and also return the loss gradient w.r.t. `states`."""
        classes = np.repeat(
            np.arange(len(self.class_bounds) - 1, dtype=np.int16),
            np.diff(self.class_bounds),
        )[targets]
        order = np.argsort(classes, kind="stable")
        bounds = sizes_to_offsets(np.bincount(classes)).tolist()
        states = states.take(order, axis=0)
        targets = targets[order]
        class_grads = grads and (grads.to_class, grads.class_bias)
        log_probs, d_states = _softmax(
            weights.to_class, weights.class_bias, states, classes[order], class_grads
        )
        for rows, vocab_slice in zip(
            _slices(bounds), _slices(self.class_bounds.tolist()), strict=False
        ):
            if rows.stop > rows.start and vocab_slice.stop - vocab_slice.start > 1:
                token_grads = grads and (
                    grads.to_token[vocab_slice],
                    grads.token_bias[vocab_slice],
                )
                layer = weights.to_token[vocab_slice], weights.token_bias[vocab_slice]
                token_log_probs, d_rows = _softmax(
                    *layer, states[rows], targets[rows] - vocab_slice.start, token_grads
                )
                log_probs[rows] += token_log_probs
                if grads:
                    d_states[rows] += d_rows
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], grads and d_states.take(inverse_order, axis=0)


def _slices(bounds: list[int]) -> Iterable[slice]:
    return map(slice, bounds, bounds[1:])


def _gru_step(
    weights: Weights, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next state, plus the update and reset gates, candidate and reset-gated state for backpropagation."""
    gates = state @ weights.to_gates
    gates += input_proj[:2]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    gated_state = gates[1] * state
    candidate = np.tanh(gated_state @ weights.to_proposal + input_proj[2])
    return state + gates[0] * (candidate - state), gates, candidate, gated_state


def _softmax(
    matrix: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grads: tuple[np.ndarray, ...] | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute each state's target log-probability and, given `grads`, the negative log-likelihood gradients."""
    scores = matrix @ states.T
    scores += bias
    scores -= scores.max(axis=0)
    flat_scores = scores.ravel()
    target_indices = targets * np.intp(len(targets)) + np.arange(len(targets))
    target_logits = flat_scores[target_indices]
    sum_exp = np.ones(len(scores), scores.dtype) @ np.exp(scores, out=scores)
    if grads is None:
        return target_logits - np.log(sum_exp), None
    scores *= 1 / sum_exp
    flat_scores[target_indices] -= 1
    np.matmul(scores, states, out=grads[0])
    np.matmul(scores, np.ones((len(targets), 1), scores.dtype), out=grads[1])
    return target_logits - np.log(sum_exp), scores.T @ matrix
