"""Batched forward-backward algorithm for linear-chain conditional random fields (CRFs)."""

from itertools import pairwise

import numpy as np

from jobloom.llm.batches import lengths_to_offsets, offsets_to_parent_indices


class Posterior:
    """Posterior label distribution of a linear-chain CRF for a batch of chains.

    ``emissions`` has a row of label scores for each element, ``transitions[a, b]`` scores label
    ``b`` after label ``a``, and chain ``n`` runs from ``offsets[n]`` to ``offsets[n + 1]``.
    ``marginals`` holds the label probabilities for each element.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ):
        self._moves = np.exp(transitions - transitions.max())

        # Pack elements in time-major order, longest chain first, so each step is a single slice.
        chain_ids = offsets_to_parent_indices(offsets)
        timesteps = np.arange(len(chain_ids)) - offsets[chain_ids]
        length_ranks = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
        step_offsets = lengths_to_offsets(np.bincount(timesteps))
        packed_indices = step_offsets[timesteps] + length_ranks[chain_ids]
        step_slices = [
            slice(start, end) for start, end in pairwise(step_offsets.tolist())
        ]
        step_pairs = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(step_slices)
        ]
        potentials = np.empty(emissions.shape)
        potentials[packed_indices] = np.exp(
            emissions - emissions.max(axis=1, keepdims=True)
        )

        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev, curr in step_pairs:
            forward[curr] = _normalised(
                potentials[curr] * (forward[prev] @ self._moves)
            )
        for prev, curr in reversed(step_pairs):
            backward[prev] = _normalised(
                (potentials[curr] * backward[curr]) @ self._moves.T
            )

        self._forward = forward[packed_indices]
        self._followers = np.flatnonzero(timesteps)
        self.marginals = _normalised(self._forward * backward[packed_indices])

    def transition_counts(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        prev_forward = self._forward[self._followers - 1]
        posterior_ratio = self.marginals[self._followers] / (prev_forward @ self._moves)
        return self._moves * (prev_forward.T @ posterior_ratio)


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
