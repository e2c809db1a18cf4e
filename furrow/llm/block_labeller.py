"""A bidirectional LSTM that labels each block of a page (based on Leonhardt, Anand and Khosla, WWW 2020).

Block vectors pass through a dense layer, then a forward and a backward LSTM. Each
block's label is predicted from its embedding and both hidden states, so it can depend
on the whole page. Pages are batched as packed sequences, longest first, without padding.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from furrow.llm.learning import optimise_with_adam, sigmoid
from furrow.llm.ragged import lengths_to_offsets, offsets_to_segment_ids

_EMBEDDING_DIM = 48
_HIDDEN_DIM = 16
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-5


class BlockLabeller:
    def __init__(self, features: int, seed: int):
        self._random = np.random.default_rng(seed)
        shapes = {
            "dense": (features, _EMBEDDING_DIM),
            "input": (2, _EMBEDDING_DIM, 4 * _HIDDEN_DIM),
            "recurrent": (2, _HIDDEN_DIM, 4 * _HIDDEN_DIM),
            "output": (_EMBEDDING_DIM + 2 * _HIDDEN_DIM,),
            "dense_bias": (_EMBEDDING_DIM,),
            "gate_bias": (2, 1, 4 * _HIDDEN_DIM),
            "output_bias": (1,),
        }
        self.weights = {
            name: self._random.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        _compute_lstm_gates(self.weights["gate_bias"])[1][...] = 1

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(
            vectors @ self.weights["dense"] + self.weights["dense_bias"], 0
        )

    def logits(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each block's log-odds of being main text. ``lengths`` holds the number of blocks per page."""
        order, steps = _build_bidirectional_schedule(lengths)
        return self._read_out(embeddings, self._recur(embeddings[order], steps), order)[
            1
        ]

    def train(
        self,
        pages: Sequence[tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        droppable: int,
    ) -> None:
        """Train on per-page vectors and labels, zeroing the last ``droppable`` features in a quarter of each batch."""

        def compute_batch_gradients() -> dict[str, np.ndarray]:
            vectors, labels = zip(
                *(
                    pages[page]
                    for page in self._random.integers(len(pages), size=_PAGES_PER_STEP)
                )
            )
            lengths = np.array([len(page) for page in labels])
            vectors = np.concatenate(vectors)
            vectors[: lengths[: _PAGES_PER_STEP // 4].sum(), -droppable:] = 0
            return self.gradients(vectors, lengths, np.concatenate(labels))

        optimise_with_adam(
            self.weights, compute_batch_gradients, num_steps, _LEARNING_RATE
        )

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients with weight decay. Blocks with a negative label only provide context."""
        order, steps = _build_bidirectional_schedule(lengths)
        embeddings, cache = self.embed(vectors), []
        inputs = embeddings[order]
        readout_inputs, logits = self._read_out(
            embeddings, self._recur(inputs, steps, cache), order
        )

        d_logits = np.where(
            labels < 0, 0, (sigmoid(logits) - labels) / len(labels)
        ).astype(vectors.dtype)
        d_embeddings, *d_states = np.split(
            np.outer(d_logits, self.weights["output"]),
            [-2 * _HIDDEN_DIM, -_HIDDEN_DIM],
            axis=1,
        )
        d_gates = self._recur_back(
            np.stack([d[rows] for d, rows in zip(d_states, order)]), steps, cache
        )
        for rows, d_inputs in zip(order, d_gates @ self.weights["input"].mT):
            d_embeddings[rows] += d_inputs
        d_embeddings *= embeddings > 0
        gradients = {
            "dense": vectors.T @ d_embeddings,
            "input": inputs.mT @ d_gates,
            "recurrent": np.concatenate([state for state, *_ in cache], axis=1).mT
            @ d_gates,
            "output": d_logits @ readout_inputs,
            "dense_bias": d_embeddings.sum(axis=0),
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return {
            name: gradient + _WEIGHT_DECAY * self.weights[name]
            for name, gradient in gradients.items()
        }

    def _recur(
        self, inputs: np.ndarray, steps: list[slice], cache: list | None = None
    ) -> np.ndarray:
        """Return the LSTM hidden states, with direction on axis 0. ``cache`` collects activations for backpropagation."""
        states = np.empty((*inputs.shape[:2], _HIDDEN_DIM), inputs.dtype)
        state = cell = np.zeros_like(states[:, steps[0]])
        for step in steps:
            state, cell = (
                values[:, : step.stop - step.start] for values in (state, cell)
            )
            activations = (
                inputs[:, step] @ self.weights["input"]
                + state @ self.weights["recurrent"]
            )
            activations = sigmoid(activations + self.weights["gate_bias"])
            input_gate, forget_gate, output_gate, candidate = _compute_lstm_gates(
                activations
            )
            new_cell = forget_gate * cell + input_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(new_cell)
            if cache is not None:
                cache.append((state, cell, activations, tanh_cell))
            state, cell = output_gate * tanh_cell, new_cell
            states[:, step] = state
        return states

    def _recur_back(
        self, d_states: np.ndarray, steps: list[slice], cache: list
    ) -> np.ndarray:
        d_gates = np.empty((*d_states.shape[:2], 4 * _HIDDEN_DIM), d_states.dtype)
        d_state_next, d_cell_next = np.zeros(
            (2, *d_states[:, steps[0]].shape), d_states.dtype
        )
        for step, (_, cell, activations, tanh_cell) in zip(
            reversed(steps), reversed(cache)
        ):
            active_pages = slice(step.stop - step.start)
            input_gate, forget_gate, output_gate, candidate = _compute_lstm_gates(
                activations
            )
            d_state = d_states[:, step] + d_state_next[:, active_pages]
            d_cell = (
                d_state * output_gate * (1 - tanh_cell**2)
                + d_cell_next[:, active_pages]
            )
            d_activations = [
                d_cell * (2 * candidate - 1),
                d_cell * cell,
                d_state * tanh_cell,
                2 * d_cell * input_gate,
            ]
            d_gates[:, step] = (
                np.concatenate(d_activations, axis=2) * activations * (1 - activations)
            )
            d_state_next[:, active_pages] = (
                d_gates[:, step] @ self.weights["recurrent"].mT
            )
            d_cell_next[:, active_pages] = d_cell * forget_gate
        return d_gates

    def _read_out(
        self, embeddings: np.ndarray, states: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unpacked_states = np.empty_like(states)
        unpacked_states[[[0], [1]], order] = states
        readout_inputs = np.hstack([embeddings, *unpacked_states])
        return (
            readout_inputs,
            readout_inputs @ self.weights["output"] + self.weights["output_bias"],
        )


def _compute_lstm_gates(values: np.ndarray) -> list[np.ndarray]:
    """Split into input, forget and output gates and the cell candidate, a sigmoid that callers rescale to a tanh."""
    return [
        values[..., start : start + _HIDDEN_DIM]
        for start in range(0, 4 * _HIDDEN_DIM, _HIDDEN_DIM)
    ]


def _build_bidirectional_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[slice]]:
    """Return the packed block order for each direction, and the slice of that order for each time step."""
    page_offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    step_ids = offsets_to_segment_ids(step_offsets)
    page_ids = longest_first[np.arange(step_offsets[-1]) - step_offsets[step_ids]]
    order = np.stack(
        [page_offsets[page_ids] + step_ids, page_offsets[page_ids + 1] - 1 - step_ids]
    )
    return order, [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
