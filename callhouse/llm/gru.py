"""A NumPy bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014), and Kocmi and
Bojar, "LanideNN: Multilingual Language Identification on Character Window" (2017). Windows are
arrays of shape (steps, batch). Shorter ones are right-padded with `PAD`, whose zero embedding
leaves the zero state unchanged, so the backward direction effectively starts at the last real byte.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """Model parameters. Each direction has update gate, reset gate and candidate weights."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Network:
    """Initialize the weights, biasing the update gates towards keeping the previous state."""
    embeddings = rng.normal(0, 0.5, (2, 3, PAD + 1, hidden_size))
    embeddings[:, 0] -= 1
    embeddings[:, :, PAD] = 0
    recurrent_weights = rng.normal(
        0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
    )
    params = (
        embeddings,
        recurrent_weights,
        rng.normal(0, 0.1, (2, num_labels, hidden_size)),
        np.zeros((num_labels, 1)),
    )
    return Network(*(param.astype(np.float32) for param in params))


def predict_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities for every position, with shape (steps, labels, batch)."""
    return _output_probabilities(
        network,
        windows,
        [_run_direction(network, direction, windows) for direction in (0, 1)],
    )


def train(
    network: Network, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]
) -> Network:
    """Train a copy of the network with Adam on (windows, window labels, learning rate) batches."""
    network = Network(*(param.copy() for param in network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (windows, labels, lr) in enumerate(batches, 1):
        grads = compute_gradients(network, windows, labels)
        clip_scale = 1 / max(1, sum((grad**2).sum() for grad in grads) ** 0.5)
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * ((clip_scale * grad) ** 2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute mean cross-entropy gradients by backpropagation through time, ignoring padding."""
    activations = [
        list(_run_direction(network, direction, windows)) for direction in (0, 1)
    ]
    grad_logits = _output_probabilities(network, windows, activations)
    valid_mask = windows != PAD
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    grad_logits *= valid_mask[:, None] / valid_mask.sum()

    grads = Network(*(np.zeros_like(param) for param in network))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    for direction, order in enumerate(DIRECTIONS):
        cache = _Step(*map(np.stack, zip(*activations[direction])))
        grads.outputs[direction] = (grad_logits[order] @ cache.state).sum(axis=0)
        grad_output = grad_logits[order].transpose(0, 2, 1) @ network.outputs[direction]
        grad_inputs, grad_hidden_proj = _backprop_through_time(
            cache, grad_output, network.recurrent[direction]
        )
        grads.recurrent[direction] = (
            cache.before.transpose(0, 2, 1)[:, None] @ grad_hidden_proj
        ).sum(axis=0)
        grad_embeddings = grads.inputs[direction]
        flat_idx = (
            np.arange(grad_embeddings.size)
            .reshape(grad_embeddings.shape)
            .take(windows[order], axis=1)
        )
        np.add.at(
            grad_embeddings.ravel(),
            flat_idx.ravel(),
            grad_inputs.swapaxes(0, 1).ravel(),
        )
    grads.inputs[:, :, PAD] = 0
    return grads


def _run_direction(
    network: Network, direction: int, windows: np.ndarray
) -> Iterator[_Step]:
    """Run the GRU over the windows in one direction, yielding each step's activations."""
    embeddings = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for tokens in windows[DIRECTIONS[direction]]:
        inputs = embeddings.take(tokens, axis=1)
        hidden_proj = state @ recurrent_weights
        gates, candidate = inputs[:2], inputs[2]
        gates += hidden_proj[:2]
        _sigmoid_in_place(gates)
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[0]
        state += prev_state
        yield _Step(prev_state, gates, hidden_proj[2], candidate, state)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _output_probabilities(
    network: Network, windows: np.ndarray, activations: list[Iterable[_Step]]
) -> np.ndarray:
    scores = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for output_weights, order, steps in zip(network.outputs, DIRECTIONS, activations):
        for step_scores, step in zip(scores[order], steps):
            step_scores += output_weights @ step.state.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _backprop_through_time(
    cache: _Step, grad_output: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-step gradients for the three input terms and the three hidden projections."""
    update = cache.gates[:, 0]
    reset = cache.gates[:, 1]
    d_update = (cache.candidate - cache.before) * update * (1 - update)
    d_candidate = update * (1 - cache.candidate**2)
    d_reset = d_candidate * cache.recalled * reset * (1 - reset)
    grad_inputs = np.stack([d_update, d_reset, d_candidate], axis=1)
    grad_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

    grad_next = 0
    weights_t = recurrent_weights.transpose(0, 2, 1).copy()
    for step in reversed(range(len(update))):
        grad_state = grad_output[step] + grad_next
        grad_inputs[step] *= grad_state
        grad_hidden_proj[step] *= grad_state
        grad_next = grad_state * (1 - update[step]) + (
            grad_hidden_proj[step] @ weights_t
        ).sum(axis=0)
    return grad_inputs, grad_hidden_proj
