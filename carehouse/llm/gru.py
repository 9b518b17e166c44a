"""A bidirectional GRU that labels every byte of a window, trained by backpropagation through time.

See Cho et al., "Learning phrase representations using RNN encoder-decoder for statistical machine translation",
2014. A batch is a byte matrix with one column per window, so each time step is vectorised across windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. This byte leaves the hidden state unchanged and never occurs in UTF-8.
PADDING = 0xFF

_KEEP, _RESET, _PROPOSAL = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_MAX_GRADIENT_NORM = 1.0


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class ByteGru:
    """GRU weights, indexed by direction, then gate or label, then input and output unit."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        labels: int,
        hidden: int,
        random: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        inputs = random.normal(0, 0.3, (2, 3, 256, hidden))
        inputs[:, _KEEP] += np.linspace(-1, 1.5, hidden)
        inputs[:, _KEEP, PADDING] = 1000
        recurrent = random.normal(0, 0.5 * hidden**-0.5, (2, 3, hidden, hidden))
        outputs = random.normal(0, 0.1, (2, labels, hidden))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros((labels, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by position, label and window, with 0 at padded positions."""
        return self._read_out(
            windows,
            [
                self._run(direction, windows[order])
                for direction, order in enumerate(_DIRECTIONS)
            ],
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute the gradient of the mean per-byte cross-entropy, using each window's label for all its bytes."""
        traces = [
            list(self._run(direction, windows[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        d_logits = self._read_out(windows, traces)
        d_logits[:, labels, np.arange(len(labels))] -= windows != PADDING
        d_logits /= max(np.count_nonzero(windows != PADDING), 1)
        gradients = [
            self._back(i, windows[order], traces[i], d_logits[order])
            for i, order in enumerate(_DIRECTIONS)
        ]
        return ByteGru(
            *map(np.stack, zip(*gradients)), d_logits.sum(axis=(0, 2))[:, None]
        )

    def _run(self, direction: int, windows: np.ndarray) -> Iterator[_Step]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
        for step_bytes in windows:
            gates = inputs.take(step_bytes, axis=1)
            hidden_projection = state @ recurrent
            sigmoid_gates = gates[:_PROPOSAL]
            candidate = gates[_PROPOSAL]
            # Compute the sigmoid via tanh, which is much faster.
            sigmoid_gates += hidden_projection[:_PROPOSAL]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[_RESET] * hidden_projection[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            previous_state, state = state, state - candidate
            state *= gates[_KEEP]
            state += candidate
            yield _Step(previous_state, gates, hidden_projection[_PROPOSAL], state)

    def _read_out(self, windows: np.ndarray, traces: list) -> np.ndarray:
        scores = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for outputs, order, trace in zip(self.outputs, _DIRECTIONS, traces):
            for step_scores, step in zip(scores[order], trace):
                step_scores += outputs @ step.state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores

    def _back(
        self,
        direction: int,
        windows: np.ndarray,
        trace: list[_Step],
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through time and accumulate the weight gradients for one direction."""
        d_recurrent = np.zeros_like(self.recurrent[direction])
        d_outputs = np.zeros_like(self.outputs[direction])
        d_state = np.zeros_like(trace[0].state)
        d_gates = []
        for step, d_step_logits in zip(reversed(trace), d_logits[::-1]):
            update, reset, candidate = step.gates
            d_outputs += d_step_logits @ step.state
            d_state += d_step_logits.T @ self.outputs[direction]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (step.previous - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * step.recalled * 2 * reset * (1 - reset)
            d_gates.append((d_update, d_reset, d_candidate))
            d_projection = np.array([d_update, d_reset, d_candidate * reset])
            d_recurrent += step.previous.T @ d_projection
            d_state = d_state * update + (
                d_projection @ self.recurrent[direction].transpose(0, 2, 1)
            ).sum(axis=0)

        d_gates_by_unit = (
            np.array(d_gates[::-1]).transpose(1, 3, 0, 2).reshape(3, -1, windows.size)
        )
        d_inputs = [
            [np.bincount(windows.ravel(), unit, 256) for unit in gate]
            for gate in d_gates_by_unit
        ]
        return (
            np.array(d_inputs, d_outputs.dtype).transpose(0, 2, 1),
            d_recurrent,
            d_outputs,
        )


def train(
    network: ByteGru,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Run `steps` Adam updates with gradient clipping and a learning rate that decays linearly to zero."""
    weights = astuple(network)
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        gradients = astuple(ByteGru(*weights).gradient(*next_batch()))
        norm = np.sqrt(sum(np.sum(gradient**2) for gradient in gradients))
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient /= max(norm / _MAX_GRADIENT_NORM, 1)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return ByteGru(*weights)
