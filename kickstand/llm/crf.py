"""Batched forward-backward algorithm for linear-chain CRFs.

`scores` has one row per position and one column per label, `bounds` splits the rows into
sequences, and transitions[a, b] is the score of a transition from label a to label b.
"""

import numpy as np

from kickstand.llm.arrays import lengths_to_bounds, concat_ranges

_LANE = 64


def compute_marginals(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given the full sequence."""
    forward, emissions, backward = _forward_backward(
        scores, bounds, np.exp(transitions)
    )
    return _normalize_rows(forward * emissions * backward)


def compute_gradients(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the labels' log-likelihood with respect to `scores` and `transitions`."""
    transition_weights = np.exp(transitions)
    forward, emissions, backward = _forward_backward(scores, bounds, transition_weights)
    one_hot = np.eye(len(transition_weights), dtype=scores.dtype)[labels]
    next_positions = np.setdiff1d(np.arange(len(scores)), bounds)
    left = (forward * emissions)[next_positions - 1]
    right = (emissions * backward)[next_positions]
    normalizer = ((left @ transition_weights) * right).sum(axis=1, keepdims=True)
    expected_counts = transition_weights * ((left / normalizer).T @ right)
    observed_counts = one_hot[next_positions - 1].T @ one_hot[next_positions]
    return (
        one_hot - _normalize_rows(forward * emissions * backward),
        observed_counts - expected_counts,
    )


def _forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transition_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    emissions = np.exp(scores - np.ascontiguousarray(scores.T).max(axis=0)[:, None])
    backward = _compute_forward_messages(
        emissions[::-1], bounds[-1] - bounds[::-1], transition_weights.T
    )[::-1]
    return (
        _compute_forward_messages(emissions, bounds, transition_weights),
        emissions,
        backward,
    )


def _compute_forward_messages(
    emissions: np.ndarray, bounds: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Compute each position's forward message: its label distribution given all earlier positions.

    Sequences are split into fixed-length lanes and vectorized across lanes to avoid long loops.
    Each lane passes its final message to the next, which is recomputed if its incoming message
    changed. The influence of the initial message decays quickly, so two passes usually suffice.
    """
    n_labels = len(transition_weights)
    lengths = np.diff(bounds)
    lane_bounds = lengths_to_bounds(-(-lengths // _LANE))
    n_lanes = lane_bounds[-1]
    padded_indices = concat_ranges(lane_bounds[:-1] * _LANE, lengths)
    source_indices = np.zeros(n_lanes * _LANE, np.int64)
    source_indices[padded_indices] = np.arange(len(emissions))
    lane_emissions = emissions.take(source_indices, axis=0).reshape(
        n_lanes, _LANE, n_labels
    )
    is_continuation = np.ones(n_lanes + 1, bool)
    is_continuation[lane_bounds] = False

    messages = np.empty_like(lane_emissions)
    incoming = np.full((n_labels, n_lanes), 1 / n_labels, emissions.dtype)
    stale = np.arange(n_lanes)
    while len(stale):
        steps = lane_emissions[stale].transpose(1, 2, 0).copy()
        message = incoming[:, stale]
        for step in steps:
            weighted = message * step
            step[:] = message
            message = transition_weights.T @ weighted
            message /= message.sum(axis=0)
        messages[stale] = steps.transpose(2, 0, 1)
        next_lanes = (stale + 1)[is_continuation[stale + 1]]
        message = message[:, is_continuation[stale + 1]]
        stale = next_lanes[
            ~np.isclose(incoming[:, next_lanes], message, atol=0).all(axis=0)
        ]
        incoming[:, next_lanes] = message
    return messages.reshape(-1, n_labels).take(padded_indices, axis=0)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones((weights.shape[1], 1), weights.dtype))
