"""A small BiLSTM-CRF sequence tagger in NumPy (Lample et al., 2016, with coupled input and forget gates).

Batches are arrays of shape (time, batch). The batch is the last axis of every array, so each time step is a few
operations on long contiguous rows. Tag 0 is the "outside" tag.
"""

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(
    vocab_size: int,
    num_tags: int,
    rng: np.random.Generator,
    width: int = 8,
    hidden: int = 12,
) -> Weights:
    """Initialize random weights with embedding size ``width`` and ``hidden`` units per direction."""
    weights = {
        "embedding": rng.normal(0, 0.1, (width, vocab_size)),
        "gates": rng.normal(
            0, (hidden + width) ** -0.5, (2, 3 * hidden, hidden + width + 1)
        ),
        "output": rng.normal(0, 0.1, (2, num_tags, hidden)),
        "bias": np.eye(num_tags, 1) * 2,
        "transitions": np.zeros((num_tags, num_tags)),
    }
    weights["gates"][:, :hidden, -1] = np.linspace(-0.5, 1.5, hidden)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_emissions(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Compute the emission score of every tag, with shape (time, tag, batch)."""
    embedded = _embed(weights, codes)
    scores = np.empty(
        (len(codes), len(weights["bias"]), codes.shape[1]), embedded.dtype
    )
    scores[:] = weights["bias"]
    for order, gate_weights, output_weights in zip(
        _DIRECTIONS, weights["gates"], weights["output"]
    ):
        for score, (state, *_) in zip(
            scores[order], _lstm_forward_steps(gate_weights, embedded[order])
        ):
            score += output_weights @ state
    return scores


def is_all_outside(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Flag the sequences whose best path has only outside tags. This is the common case, so no paths are stored."""
    best_scores = scores[0]
    outside_score = scores[0, 0]
    batch_transitions = transitions[:, :, None].repeat(scores.shape[2], axis=2)
    buffer = np.empty_like(batch_transitions)
    for score in scores[1:]:
        best_scores = score + np.add(
            best_scores[:, None], batch_transitions, out=buffer
        ).max(axis=0)
        outside_score = score[0] + (outside_score + transitions[0, 0])
    return best_scores.max(axis=0) <= outside_score


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequences, with shape (time, batch)."""
    best_scores = scores.copy()
    for t in range(1, len(best_scores)):
        best_scores[t] += (best_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = [best_scores[-1].argmax(axis=0)]
    for prev_scores in best_scores[-2::-1]:
        tags.append((prev_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.array(tags[::-1])


def compute_posteriors(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return tag marginals of shape (time, tag, batch) and expected transition counts."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for t in range(1, len(exp_scores)):
        forward[t] *= exp_transitions.T @ forward[t - 1]
        normalizer = forward[t].sum(axis=0)
        forward[t] /= normalizer
        exp_scores[t] /= normalizer
    for t in range(len(exp_scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])
    counts = exp_transitions * np.tensordot(
        forward[:-1], exp_scores[1:] * backward[1:], ((0, 2), (0, 2))
    )
    return (forward * backward).astype(scores.dtype), counts.astype(scores.dtype)


def compute_gradients(weights: Weights, codes: np.ndarray, tags: np.ndarray) -> Weights:
    """Compute the gradient of the negative log-likelihood of ``tags``, summed over the batch."""
    embedded, (_, num_tags, hidden) = _embed(weights, codes), weights["output"].shape
    caches = [
        [
            np.array(values)
            for values in zip(*_lstm_forward_steps(gate_weights, embedded[order]))
        ]
        for order, gate_weights in zip(_DIRECTIONS, weights["gates"])
    ]
    scores = (
        weights["bias"]
        + weights["output"][0] @ caches[0][0]
        + weights["output"][1] @ caches[1][0][::-1]
    )
    grad_scores, expected_counts = compute_posteriors(scores, weights["transitions"])
    grad_scores -= tags[:, None] == np.arange(num_tags)[:, None]

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    observed_counts = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags**2
    )
    grads["transitions"][:] = expected_counts - observed_counts.reshape(
        expected_counts.shape
    )
    grads["bias"][:, 0] = grad_scores.sum(axis=(0, 2))
    grad_embedded = np.zeros_like(embedded)
    for direction, (order, (states, *cache)) in enumerate(zip(_DIRECTIONS, caches)):
        gate_weights = weights["gates"][direction]
        grad_gates = _backprop_through_time(
            gate_weights, weights["output"][direction].T @ grad_scores[order], *cache
        )
        inputs = np.concatenate(
            [_shift_one_step(states), embedded[order], np.ones_like(states[:, :1])],
            axis=1,
        )
        grads["output"][direction] = (grad_scores[order] @ states.mT).sum(axis=0)
        grads["gates"][direction] = (grad_gates @ inputs.mT).sum(axis=0)
        grad_embedded[order] += gate_weights[:, hidden:-1].T @ grad_gates
    for row, position_grads in zip(grads["embedding"], grad_embedded.swapaxes(0, 1)):
        row[:] = np.bincount(codes.ravel(), position_grads.ravel(), len(row))
    return grads


def train(
    weights: Weights,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float = 0.05,
) -> None:
    """Update the weights in place with Adam on ``steps`` batches of codes and tags, with learning rate decay."""
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step, (codes, tags) in zip(range(1, steps + 1), batches):
        step_size = (
            lr
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.98**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(weights, codes, tags).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.02 * (gradient**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-3)
            )


def _embed(weights: Weights, codes: np.ndarray) -> np.ndarray:
    return weights["embedding"].take(codes, axis=1, mode="clip").swapaxes(0, 1)


def _shift_one_step(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(values[:1]), values[:-1]])


def _lstm_forward_steps(
    gate_weights: np.ndarray, embedded: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run one LSTM direction, yielding the hidden state, cell state, its tanh and the activations at each step.

    The activations are the forget gate, output gate and candidate cell state, stacked in that order.
    """
    hidden = len(gate_weights) // 3
    inputs = np.ones((gate_weights.shape[1], embedded.shape[2]), gate_weights.dtype)
    state = cell = np.zeros_like(inputs[:hidden])
    for embedding in embedded:
        inputs[:hidden], inputs[hidden:-1] = state, embedding
        activations = gate_weights @ inputs
        np.tanh(activations, out=activations)
        # (1 + tanh(x)) / 2 equals sigmoid(2x), and tanh is much faster in NumPy.
        activations[: 2 * hidden] += 1
        activations[: 2 * hidden] *= 0.5
        forget_gate, output_gate, candidate = activations.reshape(3, hidden, -1)
        cell = cell - candidate
        cell *= forget_gate
        cell += candidate
        cell_tanh = np.tanh(cell)
        state = output_gate * cell_tanh
        yield state, cell, cell_tanh, activations


def _backprop_through_time(
    gate_weights: np.ndarray,
    grad_states: np.ndarray,
    cells: np.ndarray,
    cell_tanh: np.ndarray,
    activations: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the gate pre-activations, given the output layer's gradient for each hidden state."""
    forget_gate, output_gate, candidate = np.split(activations, 3, axis=1)
    dstate_dcell = output_gate * (1 - cell_tanh**2)
    local_grads = (
        (_shift_one_step(cells) - candidate) * 2 * forget_gate * (1 - forget_gate),
        cell_tanh * 2 * output_gate * (1 - output_gate),
        (1 - forget_gate) * (1 - candidate**2),
    )
    grad_gates = np.concatenate(local_grads, axis=1)
    recurrent_weights = gate_weights[:, : cells.shape[1]].T
    grad_state_next = grad_cell_next = 0
    for t in reversed(range(len(cells))):
        grad_state = grad_states[t] + grad_state_next
        grad_cell = grad_state * dstate_dcell[t] + grad_cell_next
        grad_gates[t] *= np.concatenate([grad_cell, grad_state, grad_cell])
        grad_state_next = recurrent_weights @ grad_gates[t]
        grad_cell_next = grad_cell * forget_gate[t]
    return grad_gates
