"""A bidirectional GRU for per-byte classification, trained by backpropagation through time.

Both directions are computed together, with arrays laid out as (gate, direction, window, unit). Gates and candidate
states use the softsign activation, which has a similar shape to sigmoid and tanh at a quarter of the cost.
"""

from dataclasses import dataclass

import numpy as np

from tablewash.llm.logistic import softmax

PAD = 256
"""Padding token for positions before and after a text."""

_VOCAB_SIZE = PAD + 1


def _softsign(values: np.ndarray) -> np.ndarray:
    divisors = np.abs(values)
    divisors += 1
    return np.divide(values, divisors, out=divisors)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input embedding indices for each time step and direction."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


@dataclass(frozen=True)
class BiGru:
    """Bidirectional GRU weights. Input windows are token arrays of shape (position, window)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        units: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "BiGru":
        shapes = [
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, num_classes, units),
            (num_classes, 1),
        ]
        scales = [0.1, units**-0.5, units**-0.5, 0]
        return cls(
            *(
                rng.normal(0, scale, shape).astype(dtype)
                for scale, shape in zip(scales, shapes, strict=True)
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def _run(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states by direction and step, starting with the zero state.

        If ``cache`` is given, the activations needed for the backward pass are appended to it.
        """
        states = np.zeros(
            (2, len(input_ids) + 1, input_ids.shape[2], self.inputs.shape[2]),
            self.inputs.dtype,
        )
        for step, step_ids in enumerate(input_ids):
            state = states[:, step]
            preactivations = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            preactivations[:2] += hidden_proj[:2]
            gates = _softsign(preactivations[:2])
            gates += 1
            gates *= 0.5
            update, reset = gates
            preactivations[2] += reset * hidden_proj[2]
            candidate = _softsign(preactivations[2])
            np.add(state, update * (candidate - state), out=states[:, step + 1])
            if cache is not None:
                cache.append((gates, hidden_proj[2], candidate))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, steps, batch_size, units = states.shape
        logits = (
            self.output @ states.reshape(2, -1, units).transpose(0, 2, 1)
        ).reshape(2, -1, steps, batch_size)
        return softmax(logits[0, :, 1:] + logits[1, :, :0:-1] + self.bias[:, None])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (class, position, window)."""
        return self._classify(self._run(_bidirectional_indices(windows)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradient for each of ``parameters``, giving every byte its window's label."""
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._run(input_ids, cache)
        num_classes, units = self.output.shape[1:]
        d_logits = (
            self._classify(states)
            - (labels == np.arange(num_classes)[:, None])[:, None]
        )
        d_logits *= (windows != PAD) / max(1, np.count_nonzero(windows != PAD))
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, num_classes, -1)
        d_state_from_output = (d_logits.transpose(0, 2, 1) @ self.output).reshape(
            states[:, 1:].shape
        )

        d_embedded, d_hidden_proj = np.empty(
            (2, 3, *d_state_from_output.shape), states.dtype
        )
        recurrent_transposed = self.recurrent.transpose(0, 1, 3, 2).copy()
        d_state = 0
        for step, (gates, hidden_proj, candidate) in reversed(list(enumerate(cache))):
            update, reset = gates
            d_state = d_state + d_state_from_output[:, step]
            d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
            d_gates = np.stack(
                [d_state * (candidate - states[:, step]), d_candidate * hidden_proj]
            )
            d_embedded[:2, :, step] = d_hidden_proj[:2, :, step] = (
                d_gates * 2 * np.minimum(gates, 1 - gates) ** 2
            )
            d_embedded[2, :, step], d_hidden_proj[2, :, step] = (
                d_candidate,
                d_candidate * reset,
            )
            d_state = d_state * (1 - update) + (
                d_hidden_proj[:, :, step] @ recurrent_transposed
            ).sum(axis=0)

        flat_indices = (
            input_ids.transpose(1, 0, 2)[..., None] * units + np.arange(units)
        ).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
                for d_gate in d_embedded
            ]
        )
        d_recurrent = states[:, :-1].reshape(2, -1, units).transpose(
            0, 2, 1
        ) @ d_hidden_proj.reshape(3, 2, -1, units)
        d_output = d_logits @ states[:, 1:].reshape(2, -1, units)
        return [
            d_inputs.reshape(self.inputs.shape),
            d_recurrent,
            d_output,
            d_logits[0].sum(axis=1, keepdims=True),
        ]
