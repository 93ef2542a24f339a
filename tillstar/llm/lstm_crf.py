"""A NumPy implementation of a bidirectional LSTM with a linear-chain CRF (Lample et al., 2016) and its gradients.

Gates and cell states use clipping instead of sigmoid and tanh activations. This makes the model cheap enough to run
on every character of a corpus, and bounded cell states let it handle longer windows than it was trained on.

Arrays have the time step as their first axis and the window as their last. Tag 0 is the outside (O) tag.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np

from tillstar.llm.learning import Weights, init_weights

WINDOW_BATCH_SIZE = 1000


@dataclass(frozen=True)
class LstmCrf:
    """A BiLSTM-CRF sequence tagger.

    The ``lstm`` weights map the hidden state, the input and a bias term to the input, forget and output gates and
    the candidate cell state.
    """

    weights: Weights

    @classmethod
    def initial(
        cls,
        embedding: np.ndarray,
        hidden_size: int,
        num_tags: int,
        rng: np.random.Generator,
    ) -> Self:
        """Initialise a model that predicts the outside tag at every position."""
        input_size = hidden_size + len(embedding) + 1
        lstm = init_weights(rng, 2, 4 * hidden_size, input_size, fan_in=input_size)
        lstm[:, : 3 * hidden_size] /= 4
        lstm[:, :, -1] = np.repeat([0.5, 0.7, 0.7, 0.0], hidden_size)
        output = np.zeros((2, num_tags, hidden_size), np.float32)
        bias = np.where(np.arange(num_tags) == 0, 0, -2).astype(np.float32)[:, None]
        transitions = np.zeros((num_tags, num_tags), np.float32)
        return cls(
            {
                "embedding": embedding,
                "lstm": lstm,
                "output": output,
                "bias": bias,
                "transitions": transitions,
            }
        )

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window."""
        transitions = self.weights["transitions"]
        tags = np.zeros_like(symbols, np.uint8)
        # Skip Viterbi where no tag's transition gain can offset its lower emission score: the best path is all outside.
        max_gains = np.maximum(transitions.max(axis=0) - transitions[0, 0], 0)
        max_gains += np.maximum(transitions[:, 0] - transitions[0, 0], 0)
        pending_windows, pending_emissions = [], []
        for offset in range(0, symbols.shape[1], WINDOW_BATCH_SIZE):
            emissions = self.emissions(symbols[:, offset : offset + WINDOW_BATCH_SIZE])
            margins = reduce(
                np.maximum,
                (step_scores[1:] - step_scores[0] for step_scores in emissions),
            )
            to_decode = np.flatnonzero((margins + max_gains[1:, None] >= 0).any(axis=0))
            pending_windows += (offset + to_decode).tolist()
            pending_emissions.append(emissions.take(to_decode, axis=2))
            if (
                len(pending_windows) >= WINDOW_BATCH_SIZE
                or offset + WINDOW_BATCH_SIZE >= symbols.shape[1]
            ):
                tags[:, pending_windows] = viterbi(
                    np.concatenate(pending_emissions, axis=2), transitions
                )
                pending_windows, pending_emissions = [], []
        return tags

    def emissions(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute the emission score of each tag at each time step.

        If ``tape`` is given, append the activations needed for backpropagation to it, one direction after the other.
        """
        symbols = symbols.astype(np.intp, order="C")
        output = self.weights["output"]
        scores = np.empty(
            (len(symbols), output.shape[1], symbols.shape[1]), output.dtype
        )
        bias = self.weights["bias"].repeat(symbols.shape[1], axis=1)
        for step_scores, state in zip(
            scores, self._read(0, symbols, tape), strict=True
        ):
            np.add(output[0] @ state, bias, out=step_scores)
        for step_scores, state in zip(
            scores[::-1], self._read(1, symbols[::-1], tape), strict=True
        ):
            step_scores += output[1] @ state
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean negative log-likelihood of ``tags`` per window and its gradient for each weight."""
        tape = []
        lstm = self.weights["lstm"]
        output = self.weights["output"]
        loss, d_emissions, d_transitions = crf_loss(
            self.emissions(symbols, tape), self.weights["transitions"], tags
        )
        inputs, gates, cells, states = (
            np.stack(np.split(np.stack(values), 2), axis=1) for values in zip(*tape)
        )

        hidden_size = output.shape[2]
        d_outputs = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_gates = _backprop_through_time(
            output.mT @ d_outputs, lstm[:, :, :hidden_size], gates, cells
        )
        d_inputs = lstm[:, :, hidden_size:-1].mT @ d_gates
        d_inputs = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        vocab_size = self.weights["embedding"].shape[1]
        return loss, {
            "embedding": np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), vocab_size)
                    for row in d_inputs
                ]
            ),
            "lstm": (d_gates @ inputs.mT).sum(axis=0),
            "output": (d_outputs @ states.mT).sum(axis=0),
            "bias": d_emissions.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions,
        }

    def _read(
        self, direction: int, symbols: np.ndarray, tape: list | None
    ) -> Iterator[np.ndarray]:
        """Yield the hidden state after each time step. Buffers are reused across steps so they stay in CPU cache."""
        lstm = self.weights["lstm"][direction]
        embedding = self.weights["embedding"]
        num_windows = symbols.shape[1]
        hidden_size, (minus_one, zero, one) = len(lstm) // 4, np.array(
            [-1, 0, 1], lstm.dtype
        )
        inputs, gates, cell = (
            np.zeros((size, num_windows), lstm.dtype)
            for size in (lstm.shape[1], len(lstm), hidden_size)
        )
        state, embedded, inputs[-1] = inputs[:hidden_size], inputs[hidden_size:-1], 1
        sigmoid_gates, (in_gate, forget_gate, out_gate, candidate) = gates[
            : 3 * hidden_size
        ], np.split(gates, 4)
        for step_symbols in symbols:
            embedding.take(step_symbols, axis=1, out=embedded, mode="wrap")
            np.matmul(lstm, inputs, out=gates)
            sigmoid_gates.clip(zero, one, out=sigmoid_gates)
            candidate.clip(minus_one, one, out=candidate)
            cell *= forget_gate
            cell += in_gate * candidate
            cell.clip(minus_one, one, out=cell)
            if tape is not None:
                tape.append((inputs.copy(), gates.copy(), cell.copy(), out_gate * cell))
            yield np.multiply(out_gate, cell, out=state)


def _backprop_through_time(
    d_states: np.ndarray,
    recurrent_weights: np.ndarray,
    gates: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Return the gradients with respect to the gate pre-activations (the values before clipping)."""
    in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    unclipped = np.concatenate(
        [
            *[(gate > 0) & (gate < 1) for gate in (in_gate, forget_gate, out_gate)],
            abs(candidate) < 1,
        ],
        2,
    )
    d_gates = (
        np.concatenate([candidate, prev_cells, cells, in_gate], axis=2) * unclipped
    )
    d_state = np.zeros_like(cells[0])
    d_cell = np.zeros_like(cells[0])
    for step in reversed(range(len(gates))):
        d_state += d_states[step]
        d_cell = (d_cell + d_state * out_gate[step]) * (abs(cells[step]) < 1)
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        d_state = recurrent_weights.mT @ d_gates[step]
        d_cell = d_cell * forget_gate[step]
    return d_gates


def crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean negative log-likelihood and its gradients for ``emissions`` and ``transitions``.

    Uses the scaled forward-backward algorithm.
    """
    num_steps, num_tags, num_windows = emissions.shape
    scores = (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty((num_steps, 1, num_windows))
    for step in range(num_steps):
        unscaled = (
            exp_scores[step] * (exp_transitions.T @ forward[step - 1])
            if step
            else exp_scores[0]
        )
        scales[step] = unscaled.sum(axis=0)
        forward[step] = unscaled / scales[step]
    exp_scores /= scales
    for step in reversed(range(1, num_steps)):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(np.float64)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    gradients = (forward * backward - one_hot, expected_counts - observed_counts)
    return loss / num_windows, *[
        (gradient / num_windows).astype(emissions.dtype) for gradient in gradients
    ]


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    best_scores = emissions.copy()
    for step in range(1, len(best_scores)):
        best_scores[step] += (
            best_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.intp)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for step in reversed(range(1, len(best_scores))):
        tags[step - 1] = (best_scores[step - 1] + transitions[:, tags[step]]).argmax(
            axis=0
        )
    return tags
