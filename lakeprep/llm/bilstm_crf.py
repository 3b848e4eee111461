"""A small bidirectional LSTM with a linear-chain CRF on top, in NumPy.

Symbols and tags have shape (time, batch). The batch axis is always last, so each time step takes a
few vectorised operations on long rows. Both directions are computed in the same step.
"""

from typing import NamedTuple

import numpy as np


class BiLstmCrf(NamedTuple):
    """BiLSTM-CRF model parameters.

    ``cell`` maps the input, the hidden state and a constant 1 (for the bias) to the input, forget
    and output gates and the candidate cell state.
    """

    embedding: np.ndarray
    cell: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transition: np.ndarray

    @classmethod
    def untrained(
        cls, symbols: int, tags: int, inputs: int, hidden: int
    ) -> "BiLstmCrf":
        normal = np.random.default_rng(0).normal
        cell = normal(0, 0.15, (2, 4 * hidden, inputs + hidden + 1))
        cell[:, hidden : 2 * hidden, -1] = 0.5
        params = (
            normal(0, 0.7, (inputs, symbols)),
            cell,
            normal(0, 0.3, (2, tags, hidden)),
        )
        params += np.eye(tags, 1), 2 * np.eye(tags) - 2
        return cls(*(param.astype(np.float32) for param in params))

    def scores(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return emission scores of shape (time, tag, batch).

        If given, ``cache`` collects each step's activations for backpropagation.
        """
        (n_steps, batch_size), input_size, hidden_size = (
            symbols.shape,
            len(self.embedding),
            self.emission.shape[2],
        )
        state = np.zeros((2, input_size + hidden_size + 1, batch_size), self.cell.dtype)
        state[:, -1] = 1
        cell_state = np.zeros_like(state[:, input_size:-1])
        scores = np.tile(self.bias, (n_steps, 1, batch_size))
        for fwd_step, bwd_step in zip(range(n_steps), reversed(range(n_steps))):
            self.embedding.take(
                symbols[fwd_step], axis=1, out=state[0, :input_size], mode="clip"
            )
            self.embedding.take(
                symbols[bwd_step], axis=1, out=state[1, :input_size], mode="clip"
            )
            gates = (self.cell @ state).reshape(2, 4, hidden_size, batch_size)
            np.tanh(gates, out=gates)
            gates[:, :3] *= 0.5
            gates[:, :3] += 0.5
            prev_cell_state = cell_state
            cell_state = gates[:, 1] * cell_state + gates[:, 0] * gates[:, 3]
            cell_tanh = np.tanh(cell_state)
            if cache is not None:
                cache.append((state.copy(), gates, prev_cell_state, cell_tanh))
            logits = self.emission @ np.multiply(
                gates[:, 2], cell_tanh, out=state[:, input_size:-1]
            )
            scores[fwd_step] += logits[0]
            scores[bwd_step] += logits[1]
        return scores

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequences using Viterbi decoding."""
        best_scores = self.scores(symbols)
        for step in range(1, len(best_scores)):
            best_scores[step] += (
                best_scores[step - 1][:, None] + self.transition[:, :, None]
            ).max(axis=0)
        path = [best_scores[-1].argmax(axis=0)]
        for step_scores in best_scores[-2::-1]:
            path.append(
                (step_scores + self.transition.take(path[-1], axis=1)).argmax(axis=0)
            )
        return np.array(path[::-1], np.int8)

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed tag and transition counts using forward-backward."""
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
        exp_transition = np.exp(self.transition, dtype=float)
        alpha, beta = exp_scores.copy(), exp_scores.copy()
        for step in range(1, len(scores)):
            alpha[step] *= exp_transition.T @ alpha[step - 1]
            alpha[step] /= alpha[step].sum(axis=0)
            beta[-step - 1] *= exp_transition @ beta[-step]
            beta[-step - 1] /= beta[-step - 1].sum(axis=0)

        expected = alpha.copy()
        expected[:-1] *= exp_transition @ beta[1:]
        totals = expected.sum(axis=1, keepdims=True)
        observed = np.eye(len(exp_transition))[tags].transpose(0, 2, 1)
        expected_pairs = exp_transition * ((alpha / totals)[:-1] @ beta[1:].mT).sum(
            axis=0
        )
        return expected / totals - observed, expected_pairs - (
            observed[:-1] @ observed[1:].mT
        ).sum(axis=0)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> "BiLstmCrf":
        """Compute gradients of the negative log-likelihood by backpropagation through time."""
        cache = []
        input_size = len(self.embedding)
        batch_size = symbols.shape[1]
        grad_scores, grad_transition = self._crf_gradients(
            self.scores(symbols, cache), tags
        )
        grad_logits = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(
            self.cell.dtype
        )
        grad_cell = np.zeros_like(self.cell)
        grad_emission = np.zeros_like(self.emission)
        grad_input = np.zeros((input_size, *symbols.shape))
        grad_hidden = grad_cell_state = 0
        for step in reversed(range(len(symbols))):
            state, gates, prev_cell_state, cell_tanh = cache[step]
            input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
            grad_emission += grad_logits[step] @ (output_gate * cell_tanh).mT
            grad_hidden = grad_hidden + self.emission.mT @ grad_logits[step]
            grad_cell_state = grad_cell_state + grad_hidden * output_gate * (
                1 - cell_tanh**2
            )

            grad_gates = 2 * gates * (1 - gates)
            grad_gates[:, 0] *= grad_cell_state * candidate
            grad_gates[:, 1] *= grad_cell_state * prev_cell_state
            grad_gates[:, 2] *= grad_hidden * cell_tanh
            grad_gates[:, 3] = grad_cell_state * input_gate * (1 - candidate**2)
            grad_gates = grad_gates.reshape(2, -1, batch_size)
            grad_cell += grad_gates @ state.mT
            grad_state = self.cell.mT @ grad_gates
            grad_input[:, step] += grad_state[0, :input_size]
            grad_input[:, -step - 1] += grad_state[1, :input_size]
            grad_hidden = grad_state[:, input_size:-1]
            grad_cell_state = grad_cell_state * forget_gate

        vocab_size = self.embedding.shape[1]
        grad_embedding = np.stack(
            [np.bincount(symbols.ravel(), x.ravel(), vocab_size) for x in grad_input]
        )
        grad_bias = grad_scores.sum(axis=(0, 2))[:, None]
        return BiLstmCrf(
            grad_embedding, grad_cell, grad_emission, grad_bias, grad_transition
        )
