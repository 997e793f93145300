"""A bidirectional GRU that classifies every byte of a window.

Hidden state arrays have shape (time, direction, window, unit). The backward direction is fed the
reversed bytes, so a single loop over time steps computes both directions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAD = 256

_UPDATE, _RESET, _CANDIDATE = range(3)


class TrainingConfig(NamedTuple):
    units: int = 12
    steps: int = 400
    batch: int = 48
    rate: float = 0.04
    seed: int = 0


class ByteGru(NamedTuple):
    """Model weights: per-gate byte embeddings, recurrent weights and the output projection."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> "ByteGru":
        inputs = rng.normal(0, 0.1, (3, 2, PAD + 1, units))
        # Bias the update gate toward retaining state. Saturate it so padding leaves state unchanged.
        inputs[_UPDATE] += np.linspace(0, 3, units)
        inputs[_UPDATE, :, PAD] = 1_000
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        outputs = rng.normal(0, 1 / np.sqrt(units), (2, num_labels, units))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ByteGru":
        """Train with Adam and class-balanced sampling. Each window has one zero-based label."""
        rng = np.random.default_rng(config.seed)
        label_counts = np.bincount(labels)
        model = cls.random(config.units, len(label_counts), rng)
        moments = [np.zeros((2, *weights.shape), np.float32) for weights in model]
        sample_weights = 1 / label_counts[labels]
        batches = rng.choice(
            len(labels),
            (config.steps, config.batch),
            p=sample_weights / sample_weights.sum(),
        )
        for step, batch in enumerate(batches, 1):
            grads = model.gradients(windows[batch], labels[batch])
            clip_divisor = max(1, np.linalg.norm([np.linalg.norm(g) for g in grads]))
            learning_rate = (
                config.rate * (1 - (step - 1) / config.steps) * (1 - 0.99**step) ** 0.5
            )
            for weights, grad, (first_moment, second_moment) in zip(
                model, grads, moments
            ):
                first_moment += 0.1 * (grad / clip_divisor - first_moment)
                second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
                weights -= (
                    learning_rate
                    / (1 - 0.9**step)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-7)
                )
        return model

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (position, label, window). Padded positions are 0."""
        logits = [
            self.outputs @ state.mT
            for state, *_ in self._run(_stack_bidirectional(windows))
        ]
        return _softmax(np.stack(logits)) * (windows.T != PAD)[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _stack_bidirectional(windows)
        is_byte = (windows.T != PAD)[:, None]
        states, update, reset, candidate, recurrent_proj = map(
            np.stack, zip(*self._run(input_ids))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        grad_logits = _softmax(self.outputs @ states.mT)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= is_byte / is_byte.sum()
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_logits.mT @ self.outputs

        # Local derivatives of the new state w.r.t. each gate's input, independent of later steps.
        grad_candidate = (1 - update) * (1 - candidate**2)
        grad_update = (prev_states - candidate) * update * (1 - update)
        grad_reset = grad_candidate * recurrent_proj * reset * (1 - reset)
        grad_gates = np.stack([grad_update, grad_reset, grad_candidate * reset], axis=1)
        grad_state = 0
        for t in reversed(range(len(input_ids))):
            grad_state = grad_state + grad_from_outputs[t]
            grad_gates[t] *= grad_state
            grad_candidate[t] *= grad_state
            grad_state = grad_state * update[t] + (
                grad_gates[t] @ self.recurrent.mT
            ).sum(axis=0)
        grad_recurrent = (prev_states[:, None].mT @ grad_gates).sum(axis=0)

        grad_gates[:, _CANDIDATE] = grad_candidate
        grad_inputs = np.zeros_like(self.inputs)
        units = states.shape[-1]
        flat_indices = (input_ids[..., None] * units + np.arange(units)).ravel()
        for gate, grad_embeddings in enumerate(grad_inputs):
            np.add.at(
                grad_embeddings.ravel(), flat_indices, grad_gates[:, gate].ravel()
            )
        return ByteGru(grad_inputs, grad_recurrent, (grad_logits @ states).sum(axis=0))

    def _run(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's state, both gates, the candidate and its recurrent projection."""
        embeddings = self.inputs.reshape(3, -1, self.inputs.shape[-1])
        state = np.zeros((*input_ids.shape[1:], embeddings.shape[-1]), embeddings.dtype)
        for step_ids in input_ids:
            input_proj = embeddings.take(step_ids, axis=1)
            recurrent_proj = state @ self.recurrent
            gates = input_proj[:_CANDIDATE]
            gates += recurrent_proj[:_CANDIDATE]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = np.tanh(
                input_proj[_CANDIDATE] + gates[_RESET] * recurrent_proj[_CANDIDATE]
            )
            state = candidate + gates[_UPDATE] * (state - candidate)
            yield state, *gates, candidate, recurrent_proj[_CANDIDATE]


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + PAD + 1], axis=1)


def _softmax(directional_logits: np.ndarray) -> np.ndarray:
    logits = directional_logits[:, 0] + directional_logits[::-1, 1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
