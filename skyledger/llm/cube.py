"""The cube method of balanced sampling (Deville and Tillé, 2004), for one block of documents.

Each document has an inclusion probability. The flight phase runs a random walk on the probabilities
along directions that preserve the expected document and word counts, until all but two are 0 or 1.
Every step has mean zero, so each document's overall inclusion probability is unchanged. The landing
phase rounds the last two.
"""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9
_CAREFUL_MOVES = 64


def find_fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    sizes: np.ndarray, probs: np.ndarray, max_fractional: int, rng: np.random.Generator
) -> None:
    """Resolve probabilities to 0 or 1 in place until at most ``max(max_fractional, 2)`` remain.

    The largest documents are resolved first, while many others can still compensate for them, and
    again at the end, so that small ones remain. In between, cheaper steps resolve most of the block.
    """
    _run_flight_largest_first(
        sizes,
        probs,
        max(max_fractional, len(find_fractional_indices(probs)) - _CAREFUL_MOVES),
        rng,
    )
    _run_flight_in_triples(sizes, probs, max(max_fractional, _CAREFUL_MOVES), rng)
    _run_flight_largest_first(sizes, probs, max_fractional, rng)


def _run_flight_in_triples(
    sizes: np.ndarray, probs: np.ndarray, max_fractional: int, rng: np.random.Generator
) -> None:
    while len(pending := find_fractional_indices(probs)) > max_fractional:
        num_triples = max(
            1, min(len(pending) // 3, (len(pending) - max_fractional) // 2)
        )
        triples = pending[: 3 * num_triples].reshape(-1, 3)
        # The cross product is orthogonal to both constraints, but is zero if the sizes are equal.
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _step_to_boundary(probs[triples], directions, rng)


def _run_flight_largest_first(
    sizes: np.ndarray, probs: np.ndarray, max_fractional: int, rng: np.random.Generator
) -> None:
    """Step along the largest document's axis, projected onto the null space of the constraints.

    The projection is weighted so that probabilities close to 0 or 1 change the least.
    """
    while len(pending := find_fractional_indices(probs)) > max(max_fractional, 2):
        pending_sizes = sizes[pending]
        weights = np.sqrt(probs[pending] * (1 - probs[pending]))
        constraint_basis, _ = np.linalg.qr(
            np.column_stack([weights, weights * pending_sizes])
        )
        is_movable = (constraint_basis**2).sum(axis=1) < 1 - 1e-6
        largest_idx = np.argmax(np.where(is_movable, pending_sizes, -1))
        direction = -constraint_basis @ constraint_basis[largest_idx]
        direction[largest_idx] += 1
        probs[pending] = _step_to_boundary(
            probs[pending][None], (weights * direction)[None], rng
        )[0]


def run_landing_phase(sizes: np.ndarray, probs: np.ndarray) -> None:
    """Round the remaining probabilities in place, minimizing the change in total word count."""
    pending = find_fractional_indices(probs)
    roundings = np.array(list(product((0.0, 1.0), repeat=len(pending))))
    error = roundings - probs[pending]
    best_idx = np.lexsort([abs(error.sum(axis=1)), abs(error @ sizes[pending])])[0]
    probs[pending] = roundings[best_idx]


def _step_to_boundary(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forwards or backwards to the unit cube's boundary in a zero-mean random step."""

    def max_step_size(direction: np.ndarray) -> np.ndarray:
        distance_to_bound = np.where(direction > 0, 1 - probs, probs)
        with np.errstate(divide="ignore"):
            return (distance_to_bound / abs(direction)).min(axis=1)

    forward_step = max_step_size(directions)
    backward_step = max_step_size(-directions)
    go_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    new_probs = (
        probs + np.where(go_forward, forward_step, -backward_step)[:, None] * directions
    )
    return np.where(
        abs(new_probs - new_probs.round()) < _TOLERANCE,
        abs(new_probs.round()),
        new_probs,
    )
