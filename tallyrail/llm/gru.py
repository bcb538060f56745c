"""NumPy implementation of a bidirectional GRU for byte-level sequence labeling.

Inputs are token ID arrays of shape (time, batch). Each token is a byte value or
``PADDING_ID``, which leaves the hidden state unchanged. The three gates are stored in the
order update, reset, candidate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING_ID = 256
_GATE_SATURATION_LOGIT = 30.0


class DirectionWeights(NamedTuple):
    """Input, recurrent and output projection weights for one direction of the GRU."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


class BidirectionalGRU(NamedTuple):
    forward: DirectionWeights
    backward: DirectionWeights
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.forward, *self.backward, self.bias]


class _TimeStep(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    hidden_size: int,
    num_classes: int,
    rng: np.random.Generator,
    dtype: type = np.float32,
) -> BidirectionalGRU:
    """Initialize a network with small random weights and update gates biased toward retaining state."""

    def init_direction() -> DirectionWeights:
        shapes = (
            (3, PADDING_ID + 1, hidden_size),
            (3, hidden_size, hidden_size),
            (hidden_size, num_classes),
        )
        weights = DirectionWeights(
            *(
                rng.normal(0, 0.5 / hidden_size**0.5, shape).astype(dtype)
                for shape in shapes
            )
        )
        weights.inputs[0] += 1
        weights.inputs[0, PADDING_ID] = _GATE_SATURATION_LOGIT
        return weights

    return BidirectionalGRU(
        init_direction(), init_direction(), np.zeros(num_classes, dtype)
    )


def predict_position_probabilities(
    network: BidirectionalGRU, token_ids: np.ndarray
) -> np.ndarray:
    """Return per-position class probabilities of shape (time, class, batch), with 0 at padded positions."""
    logits = np.zeros(
        (len(token_ids), len(network.bias), token_ids.shape[1]), network.bias.dtype
    )
    for direction, order in _get_directions(network):
        for step_logits, step in zip(
            logits[order], _forward_pass(direction, token_ids[order])
        ):
            step_logits += direction.output.T @ step.state.T
    return _softmax(logits, network.bias, token_ids)


def compute_loss_and_gradients(
    network: BidirectionalGRU, token_ids: np.ndarray, labels: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the mean cross-entropy of non-padding positions against their sequence label, and its gradients."""
    directions = _get_directions(network)
    steps_by_direction = [
        list(_forward_pass(direction, token_ids[order]))
        for direction, order in directions
    ]
    unrolled = [_TimeStep(*map(np.stack, zip(*steps))) for steps in steps_by_direction]
    logits = sum(
        (steps.state @ direction.output)[order]
        for (direction, order), steps in zip(directions, unrolled)
    )
    grad_logits = _softmax(
        logits.transpose(0, 2, 1), network.bias, token_ids
    ).transpose(0, 2, 1)
    valid_mask = token_ids != PADDING_ID
    batch_indices = np.arange(len(labels))
    loss = -np.log(grad_logits[:, batch_indices, labels][valid_mask] + 1e-30).mean()
    grad_logits[:, batch_indices, labels] -= valid_mask
    grad_logits /= valid_mask.sum()
    gradients = [
        gradient
        for (direction, order), steps in zip(directions, unrolled)
        for gradient in _backprop_through_time(
            direction, token_ids[order], steps, grad_logits[order]
        )
    ]
    return float(loss), [*gradients, grad_logits.sum(axis=(0, 1))]


def train(
    network: BidirectionalGRU,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train the network in place using Adam, gradient clipping and a learning rate that decays to zero."""
    weights = network.weights()
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step, (token_ids, labels) in zip(range(1, num_steps + 1), batches):
        gradients = compute_loss_and_gradients(network, token_ids, labels)[1]
        clip_scale = 1 / max(
            1.0, sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (num_steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * gradient) - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _get_directions(network: BidirectionalGRU) -> list[tuple[DirectionWeights, slice]]:
    return [(network.forward, slice(None)), (network.backward, slice(None, None, -1))]


def _forward_pass(
    direction: DirectionWeights, token_ids: np.ndarray
) -> Iterator[_TimeStep]:
    state = np.zeros(
        (token_ids.shape[1], direction.recurrent.shape[1]), direction.recurrent.dtype
    )
    for step_tokens in token_ids:
        input_proj = direction.inputs.take(step_tokens, axis=1)
        recurrent_proj = state @ direction.recurrent
        # The gates use (tanh(x) + 1) / 2, which equals sigmoid(2x) and is much faster to compute.
        gates = input_proj[:2]
        gates += recurrent_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = input_proj[2]
        candidate += gates[1] * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[0]
        state += candidate
        yield _TimeStep(
            prev_state, gates[0], gates[1], recurrent_proj[2], candidate, state
        )


def _softmax(logits: np.ndarray, bias: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    logits += bias[:, None]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (token_ids != PADDING_ID)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits


def _backprop_through_time(
    direction: DirectionWeights,
    token_ids: np.ndarray,
    steps: _TimeStep,
    grad_logits: np.ndarray,
) -> DirectionWeights:
    """Compute the weight gradients for one direction from its stacked time steps and the logit gradients."""
    candidate_deriv = (1 - steps.update) * (1 - np.square(steps.candidate))
    update_deriv = (
        (steps.previous - steps.candidate) * 2 * steps.update * (1 - steps.update)
    )
    reset_deriv = candidate_deriv * steps.recalled * 2 * steps.reset * (1 - steps.reset)
    recurrent_proj_deriv = np.stack(
        [update_deriv, reset_deriv, candidate_deriv * steps.reset]
    )

    grad_states = grad_logits @ direction.output.T
    recurrent_transposed = direction.recurrent.transpose(0, 2, 1).copy()
    for t in range(len(token_ids) - 1, 0, -1):
        grad_via_gates = (
            (grad_states[t] * recurrent_proj_deriv[:, t]) @ recurrent_transposed
        ).sum(axis=0)
        grad_states[t - 1] += grad_states[t] * steps.update[t] + grad_via_gates

    hidden_size = grad_states.shape[-1]
    grad_input_proj = (
        grad_states * np.stack([update_deriv, reset_deriv, candidate_deriv])
    ).reshape(3, -1)
    flat_indices = (
        token_ids.astype(np.intp)[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    grad_input_weights = np.stack(
        [
            np.bincount(flat_indices, grad, (PADDING_ID + 1) * hidden_size)
            for grad in grad_input_proj
        ]
    )
    return DirectionWeights(
        grad_input_weights.reshape(direction.inputs.shape).astype(grad_logits.dtype),
        steps.previous.reshape(-1, hidden_size).T
        @ (grad_states * recurrent_proj_deriv).reshape(3, -1, hidden_size),
        steps.state.reshape(-1, hidden_size).T
        @ grad_logits.reshape(-1, grad_logits.shape[-1]),
    )
